"""Standard spellings for category values, learned from how often each one occurs.

A rare value one typing error away from a far more frequent one is taken for a typo.
Values are compared through their neighbours: two texts that differ by one inserted,
deleted or replaced character, or by two swapped neighbours, become equal when the
right character is left out of each. Joining on those shortened texts finds all such
pairs without comparing every value with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.operators.repair import comparable

MIN_LENGTH = 4
#: A value is only a typo of one that occurs this many times as often.
TIMES_AS_OFTEN = 100


def _shortened(text: str) -> Column:
    """``text`` and every text with one of its characters left out."""
    return F.expr(f"array_union(array({text}), transform(sequence(1, length({text})), i -> concat(left({text}, i - 1), substr({text}, i + 1))))")


def _one_error_apart(a: str, b: str) -> Column:
    swapped = f"exists(sequence(1, length({a}) - 1), i -> concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})"
    return F.expr(f"{a} <> {b} and (levenshtein({a}, {b}, 1) = 1 or (length({a}) = length({b}) and {swapped}))")


def suggest_spellings(values: DataFrame) -> DataFrame:
    """(column_name, value, n, suggestion) for stored ``values`` with columns
    column_name and value; each column's values are compared among themselves.

    Values that differ only in surrounding white space or the case of ASCII letters
    share a form. The suggestion is the most frequent value of the most frequent form
    that the value's form is a typo of and that isn't a typo itself; without one, of
    its own form. Ties go to the smaller text.
    """
    counted = values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("form", comparable("value"))
    forms = counted.groupBy("column_name", "form").agg(F.sum("n").alias("weight"), F.min(F.struct((-F.col("n")).alias("order"), "value")).alias("top"))
    forms = forms.select("column_name", "form", "weight", F.col("top.value").alias("usual"))
    long_forms = forms.where(F.length("form") >= MIN_LENGTH).withColumn("near", F.explode(_shortened("form")))
    common = long_forms.where(F.col("weight") >= TIMES_AS_OFTEN).select("column_name", "near", F.col("form").alias("other"), F.col("weight").alias("other_weight"), F.col("usual").alias("other_usual"))
    typos = long_forms.join(common, ["column_name", "near"]).where(F.col("other_weight") >= TIMES_AS_OFTEN * F.col("weight")).where(_one_error_apart("form", "other"))
    misspelt = typos.select("column_name", F.col("form").alias("other")).distinct()
    sound = typos.join(misspelt, ["column_name", "other"], "left_anti")
    best = sound.groupBy("column_name", "form").agg(F.min(F.struct((-F.col("other_weight")).alias("order"), "other_usual")).alias("best"))
    usual = forms.join(best, ["column_name", "form"], "left").select("column_name", "form", F.coalesce("best.other_usual", "usual").alias("suggestion"))
    return counted.join(usual, ["column_name", "form"]).select("column_name", "value", "n", "suggestion")
