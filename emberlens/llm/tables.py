"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.session import new_run_dir
from emberlens.sources.tables import table_path

#: Rows of a side that may be sent to every executor.
BROADCAST_ROWS = 20_000
#: Bits for each key that rows are looked up by before they are shuffled.
BITS_A_KEY = 8
#: Where the tables that this process has written lie.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, step: str) -> DataFrame:
    """``df``, written once to the shared output folder and read back.

    Later steps read the files, so a lost executor costs only its own tasks and
    nothing upstream runs twice. The step's shuffle files are removed at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, step)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    out = spark.read.schema(df.schema).parquet(path)
    _PATHS[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Removes the files of tables that :func:`written` made and nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def _possible(rows: DataFrame, others: DataFrame, on: str, n: int) -> DataFrame:
    """``rows`` without most of those whose key isn't among the ``n`` of ``others``; no other row is lost.

    The hashed keys of ``others`` are marked in bitmaps, which take a byte for each key.
    """
    place = F.pmod(F.xxhash64(on), F.lit(BITS_A_KEY * n))
    marks = others.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("_bucket")) & marked, "left_semi")


def joined_with_few(rows: DataFrame, others: DataFrame, on: str, step: str) -> DataFrame:
    """Inner join of a large table with one that is written and counted first. If that has few
    rows it is broadcast; else only rows of the large table that may have a partner are shuffled."""
    others = written(others, step)
    n = others.count()
    if n <= BROADCAST_ROWS:
        return rows.join(F.broadcast(others), on)
    return _possible(rows, others, on, n).join(others, on)
