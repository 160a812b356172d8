"""Removal of long passages that an earlier document already holds.

A window is ``size`` consecutive words. Every window of every text is hashed by
Rabin-Karp sums; a window repeats when the same words start in a document with
a smaller id, and overlapping repeated windows merge into maximal intervals of
words to remove.

Windows are not shipped one by one. Each belongs to the smallest hash among the
short word runs inside it, so equal windows belong to equal hashes, and windows
in a row with the same one form a stretch. Spark counts stretches first: an
equal stretch in an earlier document settles all of its windows. Only where
documents share a smallest hash but differ around it are single windows hashed
and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written
from emberlens.llm.words import byte_values, running, spans, starts_in_rows, text_slices, words_of

WINDOW_WORDS = 50
#: Words in the short runs whose smallest hash groups the windows.
RUN_WORDS = 10


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _window_stretches(words, size: int) -> tuple[np.ndarray, ...]:
    """(row, first start, last start, smallest hash) of windows in a row with one smallest run."""
    none = np.zeros(0, np.int64)
    if len(words.hash) < size:
        return none, none, none, none.astype(np.uint64)
    sums = running(words.hash)
    at = np.arange(len(words.hash) - RUN_WORDS + 1)
    runs = spans(sums, at, at + RUN_WORDS)
    smallest = _sliding_min(runs, size - RUN_WORDS + 1)
    row, start = starts_in_rows(words.first[:-1], np.maximum(0, words.count - size + 1))
    if not len(start):
        return none, none, none, none.astype(np.uint64)
    low = smallest[start]
    # A new stretch begins with a text, with another smallest hash, and when the run itself has been passed.
    new = np.ones(len(start), bool)
    new[1:] = (row[1:] != row[:-1]) | (low[1:] != low[:-1]) | (runs[start[:-1]] == low[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(start)) - 1
    return row[head], start[head], start[tail], low[head]


def _find_stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    values = byte_values()
    for batch in batches:
        ids = batch.column(0)
        for row, past, data, limits in text_slices(batch.column(1)):
            words = words_of(data, limits, values)
            of, head, tail, low = _window_stretches(words, size)
            whole = spans(running(words.hash), head, tail + size)
            base = words.first[of]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, past - row).take(pa.array(of)), pa.array((head - base).astype(np.int32)), pa.array((tail - base).astype(np.int32)), pa.array(low.view(np.int64)), pa.array(whole.view(np.int64))],
                ["doc", "head", "tail", "low", "whole"],
            )


def _hash_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the stretches listed with a text."""
    values = byte_values()
    for batch in batches:
        ids, listed = batch.column(0), batch.column(2)
        for row, past, data, limits in text_slices(batch.column(1)):
            words = words_of(data, limits, values)
            part = listed.slice(row, past - row)
            heads, tails, lows = (part.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("head", "tail", "low"))
            of = np.repeat(np.arange(past - row), part.value_lengths().to_numpy(zero_copy_only=False))
            which, start = starts_in_rows(heads + words.first[of], tails - heads + 1)
            window = spans(running(words.hash), start, start + size)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, past - row).take(pa.array(of[which])), pa.array((start - words.first[of[which]]).astype(np.int32)), pa.array(lows[which]), pa.array(window.view(np.int64))],
                ["doc", "head", "low", "window"],
            )


def repeated_intervals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Intervals of window starts that repeat an earlier document.

    Returns doc, head and tail: every window of ``size`` words that starts at
    word head, head + 1 ... tail of the document also starts in a document with
    a smaller id. Null and shorter texts have none. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    stretches = written(texts.mapInArrow(partial(_find_stretches, size=size), f"doc {kind}, head int, tail int, low long, whole long"), "window-stretches")
    # Aggregates are written before they are joined, so that Spark can split the rows of a passage that very many documents hold.
    lows = written(
        stretches.groupBy("low").agg((F.min("doc") < F.max("doc")).alias("several"), (F.min("whole") < F.max("whole")).alias("varied")).where("several").select("low", "varied"),
        "shared-runs",
    )
    near = written(stretches.join(lows, "low"), "shared-stretches")
    first = written(near.groupBy("low", "whole").agg(F.min("doc").alias("first_doc")), "first-stretches")
    hits = written(
        near.join(first, ["low", "whole"]).where("first_doc < doc or varied").select("doc", "head", "tail", "low", (F.col("first_doc") < F.col("doc")).alias("settled")),
        "stretches-to-cut",
    )
    open_stretches = hits.where("not settled").groupBy("doc").agg(F.collect_list(F.struct("head", "tail", "low")).alias("listed"))
    windows = written(
        texts.join(open_stretches, "doc").select("doc", "text", "listed").mapInArrow(partial(_hash_windows, size=size), f"doc {kind}, head int, low long, window long"),
        "open-windows",
    )
    earliest = written(
        windows.groupBy("low", "window").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc").drop("last_doc"),
        "first-windows",
    )
    single = windows.join(earliest, ["low", "window"]).where("first_doc < doc").select("doc", "head", F.col("head").alias("tail"))
    return hits.where("settled").select("doc", "head", "tail").unionByName(single)


def _keep_rest(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    values = byte_values()
    for batch in batches:
        out = {"n_words": [], "n_removed": [], "kept_text": []}
        for row, past, data, limits in text_slices(batch.column(1)):
            words = words_of(data, limits, values)
            part = batch.column(2).slice(row, past - row)
            inner = part.flatten()
            of = np.repeat(np.arange(past - row), np.diff(part.offsets.to_numpy()) if part.null_count == 0 else part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            change = np.zeros(len(words.hash) + 1, np.int64)
            if len(of):
                np.add.at(change, inner.field("head").to_numpy(zero_copy_only=False) + words.first[of], 1)
                np.add.at(change, inner.field("tail").to_numpy(zero_copy_only=False) + words.first[of] + size, -1)
            kept = np.cumsum(change[:-1]) == 0
            n_kept = np.add.reduceat(np.append(kept, False).astype(np.int64), words.first[:-1]) * (words.count > 0) if past > row else []
            text = data.tobytes()
            for r in range(past - row):
                a, b = words.first[r], words.first[r + 1]
                mine = text[limits[r] : limits[r + 1]]
                if n_kept[r] < b - a:
                    use = np.flatnonzero(kept[a:b]) + a
                    out["kept_text"].append(b" ".join([text[s:e] for s, e in zip(words.start[use].tolist(), words.end[use].tolist())]).decode())
                else:
                    out["kept_text"].append(b" ".join(mine.split()).decode())
            out["n_words"] += words.count.tolist()
            out["n_removed"] += (words.count - n_kept).tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.string())],
            ["doc", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words of windows that an earlier document holds.

    Returns ``id_col``, n_words, n_removed and kept_text (the kept words joined by
    single spaces). A null or empty text has no words and an empty kept_text. Of
    equal texts the one with the smallest id stays whole.
    """
    cut = repeated_intervals(docs, id_col, text_col, size).groupBy("doc").agg(F.collect_list(F.struct("head", "tail")).alias("cut"))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return (
        texts.join(cut, "doc", "left")
        .select("doc", "text", "cut")
        .mapInArrow(partial(_keep_rest, size=size), f"doc {kind}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("doc", id_col)
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without repeated 50-word passages: word counts and the digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
