"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks
of equal length. Training slots are points of the van der Corput sequence: mapped
through the cumulative weights, every stretch of the schedule holds each source
close to its share. A source's slots, ranked in time, take its blocks in turn; a
source that is wanted more than once starts over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written

BLOCK_WORDS = 1024
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a multiple of all words, and the most that a source may repeat.
TOTAL = 1.5
MOST = 2.0
_SPACES = " \t\n\x0b\x0c\r"
_ORDER_BITS = 48
_DIGIT_BITS = 8


def running_totals(rows: DataFrame, group: str, order: str, value: str, tie: str, n_rows: int) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the group's earlier rows.

    ``order`` must be spread evenly over 0 to 2**48. Its leading digits form a tree:
    sums move up it and offsets down, so that no task sees more than 256 sums or one
    leaf of rows, whatever a group holds. ``tie`` settles equal orders.
    """
    levels = max(1, math.ceil(math.log(max(n_rows, 2) / 256, 256)))
    prefix = lambda level: F.shiftright(order, _ORDER_BITS - _DIGIT_BITS * level)
    rows = rows.withColumn("leaf", prefix(levels))
    sums = written(rows.groupBy(group, "leaf").agg(F.sum(value).alias("total")), "leaf-totals")
    offsets = None
    for level in range(1, levels + 1):
        node = sums.groupBy(group, F.shiftright("leaf", _DIGIT_BITS * (levels - level)).alias("node")).agg(F.sum("total").alias("total")).withColumn("parent", F.shiftright("node", _DIGIT_BITS))
        earlier = F.coalesce(F.sum("total").over(Window.partitionBy(group, "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        node = node.select(group, "node", "parent", earlier.alias("start"))
        if offsets is not None:
            node = node.join(offsets.select(group, F.col("node").alias("parent"), F.col("start").alias("above")), [group, "parent"]).withColumn("start", F.col("start") + F.col("above"))
        offsets = node.select(group, "node", "start")
    here = Window.partitionBy(group, "leaf").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(offsets.withColumnRenamed("node", "leaf"), "leaf-offsets")
    return rows.withColumn("inside", F.coalesce(F.sum(value).over(here), F.lit(0))).join(offsets, [group, "leaf"]).withColumn("before", F.col("start") + F.col("inside")).drop("leaf", "inside", "start")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Target words of each source from a table of (source, source_size).

    Sources, by code point with null last, take ``weights`` in turn and share
    ``total`` times all words. None gets more than ``most`` times its own; what is
    above that goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)).withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in the order of cap by weight; one is capped if all fits at its level.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    sizes = sizes.withColumns({"wanted": total * F.sum("source_size").over(every), "caps": F.sum("cap").over(filling), "above": F.sum("weight").over(every) - F.sum("weight").over(filling)})
    sizes = sizes.withColumn("capped", F.col("caps") + F.col("cap") / F.col("weight") * F.col("above") <= F.col("wanted"))
    free = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(every)
    left = F.col("wanted") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(every)
    return sizes.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / free)).alias("target"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """(key, block, slot): when each block of a source's stream is due."""
    until = Window.orderBy("key")
    sources = written(sources.select("key", F.ceil(F.col("wanted") / block_words).alias("n")).where("n > 0").withColumn("past", F.sum("n").over(until)), "source-slots")
    n = sources.agg(F.max("past")).first()[0] or 0
    bits = max(1, (max(n, 2) - 1).bit_length())
    cell = max(1, n // 1024)
    point = sources.sparkSession.range(n).select(F.col("id").alias("point"), F.floor(F.col("id") / cell).alias("cell"))
    covers = sources.withColumn("cell", F.explode(F.sequence(F.floor((F.col("past") - F.col("n")) / cell), F.floor((F.col("past") - 1) / cell))))
    # The n-th van der Corput point is n with its bits reversed, and the reverse leads back to the time.
    time = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = point.join(covers, "cell").where("point >= past - n and point < past").select("key", time.alias("slot"), F.lit(1).alias("one"))
    slots = slots.withColumn("even", F.shiftleft("slot", _ORDER_BITS - bits))
    return running_totals(slots, "key", "even", "one", "slot", n).select("key", F.col("before").alias("block"), "slot")


def mixing_schedule(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST, block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and what each training slot takes.

    First table: ``id_col``, size, source_size, target. Second: slot, ``id_col``, pass
    (0, then 1 for repeats), from_word and past_word. The same documents and seed give
    the same schedule. Texts without words, null ones too, fill no slot. Ids must be
    unique; a null source is a source of its own.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), _SPACES, " " * len(_SPACES)), " "), "")
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null"))
    sized = written(docs.select(F.col(id_col).alias("doc"), key.alias("key"), F.col(source_col).alias("source"), F.size(words).cast("long").alias("size")), "document-sizes")
    sources = source_targets(sized.groupBy("source", "key").agg(F.sum("size").alias("source_size")).drop("key"), weights, total, most)
    sources = written(sources.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))).withColumn("wanted", F.round("target").cast("long")), "source-targets")
    shuffled = sized.where("size > 0").select("doc", "key", "size", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc"), 64 - _ORDER_BITS).alias("even"))
    placed = running_totals(shuffled, "key", "even", "size", "doc", sized.count()).join(sources.select("key", "source_size", "wanted"), "key")
    turns = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)))).withColumn("start", F.col("before") + F.col("pass") * F.col("source_size"))
    turns = turns.where("start < wanted").withColumn("past", F.least(F.col("start") + F.col("size"), "wanted"))
    pieces = turns.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("past") - 1) / block_words))))
    taken = pieces.join(written(_slots(sources, block_words), "slots"), ["key", "block"]).select(
        "slot", F.col("doc").alias(id_col), "pass",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("from_word"),
        (F.least("past", (F.col("block") + 1) * block_words) - F.col("start")).alias("past_word"),
    )
    return sized.join(sources, "key").select(F.col("doc").alias(id_col), "size", "source_size", "target"), taken


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as often as the mix takes them, in their own columns.

    A document is kept whole: one that a target cuts stays if at least half of it is
    taken. Documents that the mix leaves out are gone.
    """
    sizes, pieces = mixing_schedule(docs, id_col, **options)
    times = pieces.groupBy(id_col).agg(F.sum(F.col("past_word") - F.col("from_word")).alias("taken")).join(sizes, id_col)
    times = times.select(F.col(id_col).alias("mixed_id"), F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("times")).where("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("mixed_id"))
    return rows.join(times, "mixed_id").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's target, and the words that the mix takes of it."""
    sizes, pieces = mixing_schedule(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("past_word") - F.col("from_word")).alias("taken"))
    return sizes.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
