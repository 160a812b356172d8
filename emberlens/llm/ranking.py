"""Ranked lexical search with the Best Position Algorithm.

A document's score for a query is a sum of impacts, one for each term. The
documents of a task form impact lists, one for each query term, best impact first.
All lists of a query are read from the top; every document met is looked up in the
other lists at once (direct access), which gives its whole score and its positions.
A list's best position is the end of the stretch from its top in which every
position has been seen, whether by reading or by direct access. The impacts just
after the best positions bound the score of any document not met yet, and the
search stops as soon as the k-th best score is strictly above that bound.

Lists never leave the task that scanned their documents: only each task's best k
matches are shuffled. The best scores found so far carry over to the task's next
documents, so later lists are mostly left unread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written
from emberlens.llm.words import byte_values, starts_in_rows, text_slices, words_of

MATCHES = 10
#: (query, term) pairs searched in one pass over the documents; more queries take more passes.
BLOCK_PAIRS = 1 << 20
#: Entries read from the top of each list before the first check of the bound.
FIRST_READ = 8
#: Terms end at every ASCII character that is neither a letter nor a digit.
_SEPARATORS = np.array([c for c in range(128) if not chr(c).isalnum()], np.uint8)


def _term_values() -> np.ndarray:
    """A value for each byte, the same for both cases of an ASCII letter."""
    values = byte_values(_SEPARATORS)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _counted(row: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, times) of every term of every row."""
    pair, times = np.unique(row * n_terms + term, return_counts=True)
    return pair // n_terms, pair % n_terms, times


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = _term_values()
    for batch in batches:
        for row, past, data, limits in text_slices(batch.column(1)):
            words = words_of(data, limits, values)
            known, term = np.unique(words.hash, return_inverse=True)
            of, term, times = _counted(np.repeat(np.arange(past - row), words.count), term, max(1, len(known)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, past - row).take(pa.array(of)), pa.array(known[term].view(np.int64)), pa.array(times)],
                ["query_id", "term", "times"],
            )


def _document_terms(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and how often it holds each known term."""
    values = _term_values()
    for batch in batches:
        for row, past, data, limits in text_slices(batch.column(1)):
            words = words_of(data, limits, values)
            term = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            use = known[term] == words.hash
            of, term, times = _counted(np.repeat(np.arange(past - row), words.count)[use], term[use], len(known))
            limit = pa.array(np.searchsorted(of, np.arange(past - row + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, past - row),
                    pa.array(words.count),
                    pa.ListArray.from_arrays(limit, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(limit, pa.array(times.astype(np.int32))),
                ],
                ["doc", "n", "terms", "times"],
            )


@dataclass
class ImpactLists:
    """Postings of some documents. ``begin`` and ``size`` give each document's own
    postings, ``first`` the limits of each term's list; ``place`` maps a posting to
    its position in the lists, where ``listed`` has the document and ``value`` the impact."""

    term: np.ndarray
    impact: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    first: np.ndarray
    place: np.ndarray
    listed: np.ndarray
    value: np.ndarray


def impact_lists(size: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> ImpactLists:
    """Lists of the postings of documents with ``size`` postings each."""
    order = np.lexsort((-impact, term))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = np.repeat(np.arange(len(size)), size)
    first = np.searchsorted(term[order], np.arange(n_terms + 1))
    return ImpactLists(term, impact, np.cumsum(size) - size, size, first, place, doc[order], impact[order])


def best_positions_search(lists: ImpactLists, ids: np.ndarray, terms: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids and scores, best first) after the documents of ``lists`` were searched too."""
    best_ids, best_scores = best
    first, end = lists.first[terms], lists.first[terms + 1]
    weight = np.zeros(len(lists.first), np.int64)
    weight[terms] = times
    seen, met = np.zeros(len(lists.value), bool), np.zeros(len(ids), bool)
    unseen, read, depth = first.copy(), first.copy(), FIRST_READ
    while (unseen < end).any():
        left = unseen < end
        if len(best_scores) == k and best_scores[-1] > (times[left] * lists.value[unseen[left]]).sum():
            break
        until = np.minimum(read + depth, end)
        docs = np.unique(lists.listed[starts_in_rows(read, until - read)[1]])
        read, depth = until, 2 * depth
        docs = docs[~met[docs]]
        if len(docs):
            met[docs] = True
            row, posting = starts_in_rows(lists.begin[docs], lists.size[docs])
            own = weight[lists.term[posting]] > 0
            row, posting = row[own], posting[own]
            seen[lists.place[posting]] = True
            scores = np.add.reduceat(weight[lists.term[posting]] * lists.impact[posting], np.searchsorted(row, np.arange(len(docs))))
            best_ids, best_scores = np.append(best_ids, ids[docs[scores > 0]]), np.append(best_scores, scores[scores > 0])
            rank = np.lexsort((best_ids, -best_scores))[:k]
            best_ids, best_scores = best_ids[rank], best_scores[rank]
        for i in np.flatnonzero(left):
            rest = seen[unseen[i] : end[i]]
            gap = int(rest.argmin())
            unseen[i] += len(rest) if rest[gap] else gap
    return best_ids, best_scores


def _search(batches: Iterator[pa.RecordBatch], queries: list[tuple], weight: np.ndarray, n_docs: int, n_all: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        ids, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        term, times = (batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
        size = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        length = np.repeat(25 + (75 * n * n_docs) // max(1, n_all), size)
        lists = impact_lists(size, term, weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length)), len(weight))
        best = [best_positions_search(lists, ids, terms, repeats, k, found) for (_, terms, repeats), found in zip(queries, best)]
    for (query, _, _), (ids, scores) in zip(queries, best):
        yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])


def _ranked_block(texts: DataFrame, pairs: list, k: int) -> DataFrame:
    """Each task's best matches for the queries whose (query_id, term, times) rows are given."""
    known = np.unique(np.array([p.term for p in pairs], np.int64).view(np.uint64))
    docs = written(texts.mapInArrow(partial(_document_terms, known=known), "doc long, n long, terms array<int>, times array<int>"), "query-terms-of-documents")
    n_docs, n_all = docs.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries: dict[int, list] = {}
    for p in pairs:
        queries.setdefault(p.query_id, []).append((p.term, p.times))
    terms = [(q, np.searchsorted(known, np.array([t for t, _ in found], np.int64).view(np.uint64)), np.array([n for _, n in found], np.int64)) for q, found in queries.items()]
    search = partial(_search, queries=terms, weight=weight, n_docs=n_docs, n_all=n_all, k=k)
    return docs.where("size(terms) > 0").mapInArrow(search, "query_id long, doc_id long, score long")


def ranked_matches(
    docs: DataFrame, queries: DataFrame, k: int = MATCHES, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each query best.

    Returns query_id, rank (from 1), doc_id and score. Scores are integers above 0;
    equal scores go by the smaller id, and a query with fewer matches gets them all.
    Terms are runs of ASCII letters, digits and all non-ASCII characters, whatever
    the case of ASCII letters; a term counts as often as the query repeats it. Null
    and empty texts have no terms. Ids are longs; rows without one take no part.
    Equal query rows count once, and the terms of different rows with one id add up.
    """
    asked = queries.select(F.col(query_id_col).cast("long").alias("query_id"), F.col(query_text_col).alias("text")).where("query_id is not null").distinct()
    pairs = written(asked.mapInArrow(_query_terms, "query_id long, term long, times long").groupBy("query_id", "term").agg(F.sum("times").alias("times")), "terms-of-queries")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    n_blocks = -(-pairs.count() // BLOCK_PAIRS)
    blocks = (pairs.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == b).orderBy("query_id", "term").collect() for b in range(n_blocks))
    found = [_ranked_block(texts, block, k) for block in blocks if block]
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    merged = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find leaked test material."""
    found = ranked_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
