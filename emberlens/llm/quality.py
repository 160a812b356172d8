"""Quality rules: documents whose statistics are outliers in their language and source.

Everything is DataFrame functions. Five transformed statistics describe a text;
each group's usual values are a minimum-covariance-determinant estimate, the mean
and covariance of the three quarters of its documents that lie closest together,
so junk doesn't shift what counts as normal. The fewer documents a source has, the
more its estimate leans on that of its language. A document is rejected when its
Mahalanobis distance from its group is too large.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
#: Share of a group's documents that its estimate rests on.
CORE = 0.75
CORE_STEPS = 4
#: A source's estimate weighs n / (n + LANGUAGE_WEIGHT) for n documents, its language's the rest.
LANGUAGE_WEIGHT = 200
#: Median of the chi-squared distribution with five degrees of freedom.
MEDIAN_DISTANCE = 4.351
#: Squared distance, in units of the group's covariance, beyond which a document is rejected.
MAX_DISTANCE = 40.0
#: Transformed statistics and the smallest standard deviation that each is given:
#: a source where a statistic never varies must not reject the first text in which it does.
FEATURES = {"x_length": 0.5, "x_word": 0.05, "x_symbols": 0.04, "x_lines": 0.3, "x_repeats": 0.15}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts over the whole text.

    n_words; word_chars (code points in words); n_symbols; n_capitals (A to Z);
    n_lines (lines with a word) and n_dup_lines (those equal to an earlier one);
    n_repeat_words (words inside runs of three words that occur at least twice).
    A null text has zeros. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c != text_col and c not in names]
    length = lambda drop: F.length(F.translate(text, drop, "")).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    out = docs.select(
        F.struct(*kept).alias("row"),
        F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "").alias("words"),
        length(_SPACES).alias("word_chars"),
        (F.length(text) - length(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - length("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        lines.alias("lines"),
    )
    counts = ["word_chars", "n_symbols", "n_capitals"]
    n_lines = F.size("lines").cast("long")
    # Runs of three words in the order of their hash: equal ones are neighbours.
    runs = F.transform("words", lambda x, i: F.struct(F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")))
    out = out.select("row", *counts, F.size("words").cast("long").alias("n_words"), n_lines.alias("n_lines"), (n_lines - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), runs.alias("runs"))
    counts += ["n_words", "n_lines", "n_dup_lines"]
    out = out.select("row", *counts, F.sort_array(F.slice("runs", F.lit(1), F.greatest(F.size("runs") - 2, F.lit(0)))).alias("runs"))
    again = F.filter("runs", lambda x, i: x["h"].eqNullSafe(F.get("runs", i - 1)["h"]) | x["h"].eqNullSafe(F.get("runs", i + 1)["h"]))
    out = out.select("row", *counts, F.sort_array(F.transform(again, lambda x: x["at"])).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")))["n"]
    return out.select("row.*", *counts, covered.cast("long").alias("n_repeat_words")).select(*kept, *names)


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(n.cast("double")).alias("x_length"),
        F.log((1 + F.col("word_chars")) / n).alias("x_word"),
        F.sqrt((F.col("n_symbols") + F.col("n_capitals")) / n).alias("x_symbols"),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("x_lines"),
        F.sqrt(F.col("n_repeat_words") / n).alias("x_repeats"),
    ]


def _share(n: str) -> Column:
    """Weight of a group's own estimate against its language's."""
    return F.col(n) / (F.col(n) + LANGUAGE_WEIGHT)


def _moments(core: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Size n, mean m_i and covariance c_i_j of each group."""
    x = list(FEATURES)
    size = range(len(x))
    return core.groupBy(*keys).agg(F.count("*").alias("n"), *(F.avg(x[i]).alias(f"m_{i}") for i in size), *(F.coalesce(F.covar_pop(x[i], x[j]), F.lit(0.0)).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)))


def _blended(own: DataFrame, language: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Moments of each group mixed with those of its language, the distance between both means included."""
    size, w = range(len(FEATURES)), _share("n")
    common = language.select("lang_key", *(F.col(f"m_{i}").alias(f"o_{i}") for i in size), *(F.col(f"c_{i}_{j}").alias(f"p_{i}_{j}") for i in size for j in range(i + 1)))
    apart = [F.col(f"m_{i}") - F.col(f"o_{i}") for i in size]
    return own.join(common, "lang_key").select(
        *keys,
        "n",
        *((F.col(f"o_{i}") + w * apart[i]).alias(f"m_{i}") for i in size),
        *((w * F.col(f"c_{i}_{j}") + (1 - w) * F.col(f"p_{i}_{j}") + w * (1 - w) * apart[i] * apart[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)),
    )


def _factored(fit: DataFrame) -> DataFrame:
    """``fit`` with the Cholesky factor l_i_j of each covariance in its place."""
    for i, floor in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - reduce(add, (F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            fit = fit.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor**2) if i == j else rest / F.col(f"l_{j}_{j}"))
    return fit.drop("n", *(c for c in fit.columns if c.startswith("c_")))


def _distances(points: DataFrame, fit: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``points`` with the squared Mahalanobis distance d2 from their group's estimate."""
    names, out = points.columns, points.join(_factored(fit), list(keys))
    for i, x in enumerate(FEATURES):
        rest = F.col(x) - F.col(f"m_{i}") - reduce(add, (F.col(f"l_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.select(*(c for c in names if c != "d2"), reduce(add, (F.col(f"y_{i}") ** 2 for i in range(len(FEATURES)))).alias("d2"))


def _core_estimate(points: DataFrame, keys: Sequence[str], language: DataFrame | None = None) -> DataFrame:
    """Mean and covariance of the closest three quarters of each group.

    Starts from medians and repeats: keep the closest three quarters, estimate, measure
    again. With the estimates of ``language``, each group's is blended with its language's.
    """
    x = list(FEATURES)
    middle = written(points.groupBy(*keys).agg(*(F.percentile_approx(c, 0.5).alias(f"q_{c}") for c in x), *(F.percentile_approx(c, [0.25, 0.75]).alias(f"r_{c}") for c in x)), "medians")
    spread = {c: F.greatest(F.col(f"r_{c}")[1] - F.col(f"r_{c}")[0], F.lit(FEATURES[c])) for c in x}
    near = points.join(middle, list(keys)).select(*points.columns, reduce(add, (((F.col(c) - F.col(f"q_{c}")) / spread[c]) ** 2 for c in x)).alias("d2"))
    for _ in range(CORE_STEPS):
        limit = written(near.groupBy(*keys).agg(F.percentile_approx("d2", CORE).alias("limit")), "core-limits")
        own = _moments(near.join(limit, list(keys)).where("d2 <= limit"), keys)
        fit = written(_blended(own, language, keys) if language else own, "core-estimates")
        near = _distances(points, fit, keys)
    return fit


def robust_distances(points: DataFrame) -> DataFrame:
    """``points`` (the five features, lang_key and source_key) with d2, the squared distance
    from the robust centre of their language and source, scaled so that the median of
    a group is what normal data have."""
    keys = ["lang_key", "source_key"]
    near = _distances(points, _core_estimate(points, keys, _core_estimate(points, keys[:1])), keys)
    own = near.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("d2", 0.5).alias("own"))
    language = near.groupBy("lang_key").agg(F.percentile_approx("d2", 0.5).alias("common"))
    middle = F.col("common") + _share("n") * (F.col("own") - F.col("common"))
    scale = written(own.join(language, "lang_key").select(*keys, middle.alias("middle")), "distance-medians")
    return near.join(scale, keys).withColumn("d2", F.col("d2") * MEDIAN_DISTANCE / F.greatest(F.col("middle"), F.lit(MEDIAN_DISTANCE))).drop("middle")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``id_col``, the counts of :func:`text_statistics`, base_failed (fewer than
    50 words, or more than half of them in repeated runs), distance and kept.
    Documents that failed have no distance and take no part in the estimates. Null
    languages and sources are groups like any other. Ids must be unique.
    """
    basis = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang_key"), F.col(source_col).cast("string").alias("source_key"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # A key is its value after a mark, so that null differs from every text and can be joined.
    mark = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    stats = written(text_statistics(basis).withColumn("base_failed", failed).withColumns({c: mark(c) for c in ("lang_key", "source_key")}), "text-statistics")
    points = stats.where("not base_failed").select("doc", "lang_key", "source_key", *_features())
    distance = robust_distances(written(points, "quality-points")).select("doc", F.col("d2").alias("distance"))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return stats.join(distance, "doc", "left").select(F.col("doc").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "n_lines", "n_capitals", "distance")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and the keep-or-reject verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
