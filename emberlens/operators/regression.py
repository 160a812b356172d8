"""Least squares with several inputs from a single aggregate.

Spark sums the products of all pairs of columns; the normal equations over those
few sums are then solved in exact fractions. Decimals and integers have exact
sums, so whether a unique solution exists is decided without a tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for measures, levels and codes; products have 8 digits after the point.
_INPUT = T.DecimalType(12, 4)


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The inverse by Gauss-Jordan elimination; None for a singular matrix."""
    size = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(size))] for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def least_squares(rows: DataFrame, target: str, inputs: Mapping[str, str]) -> DataFrame:
    """(term, coefficient, std_error, n) of ``target`` on an intercept and ``inputs``.

    ``inputs`` maps each term's name to its column; all columns are integers or
    decimals with at most four digits after the point, and free of NULL. Standard
    errors are the classical ones. Coefficients and errors are NULL when the fit has
    no unique solution or no degree of freedom is left.
    """
    columns = {"_one": F.lit(1).cast(_INPUT)} | {f"_{i}": F.col(c).cast(_INPUT) for i, c in enumerate([*inputs.values(), target])}
    names = list(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.select([c.alias(name) for name, c in columns.items()]).agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).first()
    product = {}
    for (a, b), value in zip(pairs, sums):
        product[a, b] = product[b, a] = Fraction(value or 0)
    terms, goal = names[:-1], names[-1]
    n = int(product["_one", "_one"])
    inverse = _inverse([[product[a, b] for b in terms] for a in terms]) if n > len(terms) else None
    if inverse is None:
        solved = [(None, None)] * len(terms)
    else:
        beta = [sum(x * product[b, goal] for x, b in zip(row, terms)) for row in inverse]
        variance = (product[goal, goal] - sum(x * product[b, goal] for x, b in zip(beta, terms))) / (n - len(terms))
        solved = [(float(x), math.sqrt(variance * inverse[i][i])) for i, x in enumerate(beta)]
    schema = "term string, coefficient double, std_error double, n long"
    return rows.sparkSession.createDataFrame([(term, *values, n) for term, values in zip(["Intercept", *inputs], solved)], schema)
