"""Exact top-k search by inner product with a vector-approximation file.

Every component is quantised to a cell, one byte. A scan of the cells bounds each
candidate's score from above and below; exact vectors are then read from the best
bound down, until no bound left can reach the k-th score. Queries and vectors meet
in blocks, and each block's results are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written

NEIGHBOURS = 5
SCALE = 256
CELLS = 256
#: Rows of a block while there are few blocks, and the most that one may have.
BLOCK_ROWS = 4096
MOST_BLOCK_ROWS = 4 * BLOCK_ROWS
#: From this many blocks on, blocks grow before their number does: every query goes to each of them.
FEW_BLOCKS = 64
QUERY_ROWS = 512
#: Exact vectors read at a time for each query.
READ_ROWS = 16


def _search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, vector, score) of the k best vectors of a block for each query, ties to smaller ids."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum(1, -(-(high - low + 1) // CELLS))
    cells = ((vectors - low) // width).astype(np.uint8)
    least = (low + cells * width).astype(np.float64)
    most = least + (width - 1)
    plus, minus = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    # Bounds are sums of integers below 2**53, so floating point holds them exactly.
    above = plus @ most.T + minus @ least.T
    below = plus @ least.T + minus @ most.T
    own = query_ids[:, None] == ids[None, :]
    above[own] = below[own] = -np.inf
    found = []
    for q in range(len(queries)):
        some = min(k, len(ids) - int(own[q].any()))
        if some <= 0:
            continue
        floor = np.partition(below[q], -some)[-some]
        order = np.flatnonzero((above[q] >= floor) & ~own[q])
        order = order[np.argsort(-above[q][order], kind="stable")]
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0, np.int64)
        for at in range(0, len(order), READ_ROWS):
            if len(best) == some and above[q][order[at]] < best[-1]:
                break
            read = order[at : at + READ_ROWS]
            best_ids, best = np.append(best_ids, ids[read]), np.append(best, vectors[read] @ queries[q])
            rank = np.lexsort((best_ids, -best))[:some]
            best_ids, best = best_ids[rank], best[rank]
        found.append((np.full(len(best), query_ids[q]), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Results of each block for its queries. A block's vectors come first, then lists of queries."""
    block = ids = vectors = None
    for batch in batches:
        for row in range(batch.num_rows):
            key = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            some_ids, values = (batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in (3, 4))
            values = values.reshape(len(some_ids), -1)
            if not batch.column(2)[row].as_py():
                block, ids, vectors = key, some_ids, values
            elif key == block:
                found = _search_block(ids, vectors, some_ids, values, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def _blocks(rows: DataFrame, n: int) -> DataFrame:
    """Rows packed into about ``n`` lists of ids and components for each vector length."""
    return (
        rows.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(n)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
        .select("dim", "block", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("values"))
    )


def _block_count(n_rows: int) -> int:
    return max(1, -(-n_rows // MOST_BLOCK_ROWS), min(FEW_BLOCKS, -(-n_rows // BLOCK_ROWS)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` best other vectors by the inner product of floor(256 x).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and
    a query with fewer candidates gets them all. Vectors that are null or empty, or
    hold null or non-finite components, take no part; only vectors of equal length
    are compared. Ids are longs, unique in each table; scores must stay below 2**53.
    """
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    whole = lambda rows: rows.where(sound).select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("v")).withColumn("dim", F.size("v"))
    vectors, queries = written(whole(vectors), "integer-vectors"), written(whole(queries), "integer-queries")
    n_blocks, n_lists = _block_count(vectors.count()), max(1, -(-queries.count() // QUERY_ROWS))
    stored = _blocks(vectors, n_blocks).select("dim", "block", F.lit(False).alias("asks"), "ids", "values")
    asked = written(_blocks(queries, n_lists), "query-lists")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
    # Queries travel to the blocks by a shuffle; a join could send all their copies through the driver.
    meetings = stored.unionByName(asked.select("dim", every_block.alias("block"), F.lit(True).alias("asks"), "ids", "values"))
    meetings = meetings.repartition(n_blocks, "dim", "block").sortWithinPartitions("dim", "block", "asks")
    found = meetings.mapInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
