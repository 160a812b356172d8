r"""Conversations as a prefix tree of training tokens.

Conversations that begin with the same turns share them: the tree is emitted depth
first in one stream of tokens, each shared turn once. Every turn carries the
position its tokens have in a conversation, and the stretches of the stream that it
may attend to, which are its ancestors. Loss counts on what assistants say.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. A control string inside
a text gets a backslash after its ``<``, which reading takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.llm.bpe import load
from emberlens.llm.tables import written

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
#: Bits of an order number that count the rows of one partition.
_ROW_BITS = 33


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` restores it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each turn the digest of the conversation up to it."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            key, path = b"", []
            for turn in turns:
                role, text = (turn["role"] or ""), (turn["text"] or "")
                key = blake2b(f"{len(role)} {role}{text}".encode(), key=key, digest_size=16).digest()
                path.append({"key": key, "role": role, "text": text})
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.list_(pa.struct([("key", pa.binary()), ("role", pa.string()), ("text", pa.string())])))], ["conv", "path"])


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """The token ids of each turn, and where the trained ones lie."""
    pairs = load(tokenizer)
    for batch in batches:
        ids, loss = [], []
        for role, text in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
            head, body, tail = (np.frombuffer(pairs.encode(x), "<i4") for x in (f"{START}{_escape_role(role)}\n", escape(text), f"{END}\n"))
            ids.append(np.concatenate([head, body, tail]))
            loss.append((len(head), len(head) + len(body) * (role == TRAINED_ROLE)))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64()), *(pa.array([x[i] for x in loss], pa.int32()) for i in (0, 1))],
            ["key", "depth", "order", "token_ids", "n", "loss_from", "loss_past"],
        )


def conversation_tree(turns: DataFrame, tokenizer: str, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Conversations as one depth-first token stream and the way to read each of them.

    First table, a row for every different turn after a different history: start (its
    place in the stream), token_ids, position (of its first token in a conversation),
    attention (stretches start to past of the stream that hold its ancestors, as few as
    possible), loss_from and loss_past
    (trained tokens within the row; equal if none). Second table: ``conv_col`` and
    turn_starts, the rows that make up the conversation in order.

    Rows are ordered by turn, then role and text; repeated rows are repeated turns.
    Null roles and texts are empty.
    """
    whole = turns.select(F.col(conv_col).alias("conv"), F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("row")).groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = whole.schema["conv"].dataType.simpleString()
    chains = written(whole.mapInArrow(_chain, f"conv {kind}, path array<struct<key: binary, role: string, text: string>>").withColumn("leaf", F.element_at("path", -1)["key"]), "conversation-chains")
    # Equal conversations are one; sorted by their keys, the rest are in depth-first order.
    one = chains.groupBy("leaf").agg(F.min("conv").alias("chosen"))
    ordered = chains.join(one, "leaf").where(F.col("conv").eqNullSafe(F.col("chosen"))).drop("chosen").withColumn("keys", F.col("path.key"))
    ordered = written(ordered.repartitionByRange("keys").sortWithinPartitions("keys").select(F.monotonically_increasing_id().alias("order"), "leaf", "path"), "ordered-conversations")
    steps = ordered.select("order", F.posexplode("path").alias("depth", "step"))
    different = steps.groupBy(F.col("step.key").alias("key"), "depth").agg(F.min("order").alias("order"), F.first("step.role").alias("role"), F.first("step.text").alias("text"))
    nodes = written(different.select("key", "depth", "order", "role", "text").mapInArrow(partial(_tokenise, tokenizer=tokenizer), "key binary, depth int, order long, token_ids array<int>, n long, loss_from int, loss_past int"), "tree-turns")
    # A turn starts after all earlier partitions, earlier conversations and earlier turns.
    before = lambda value, window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = nodes.groupBy("order").agg(F.sum("n").alias("new")).withColumn("part", F.shiftright("order", _ROW_BITS))
    parts = new.groupBy("part").agg(F.sum("new").alias("total")).select("part", before("total", Window.orderBy("part")).alias("base"))
    begun = new.withColumn("inside", before("new", Window.partitionBy("part").orderBy("order"))).join(parts, "part").select("order", (F.col("base") + F.col("inside")).alias("begun"))
    placed = written(nodes.select("key", "depth", "order", "n").withColumn("inner", before("n", Window.partitionBy("order").orderBy("depth"))).join(begun, "order").select("key", "order", "depth", "n", (F.col("begun") + F.col("inner")).alias("start")), "placed-turns")
    stretch = F.struct("depth", "start", (F.col("start") + F.col("n")).alias("past"))
    paths = written(steps.select("order", F.col("step.key").alias("key")).join(placed.select("key", stretch.alias("at")), "key").groupBy("order").agg(F.sort_array(F.collect_list("at")).alias("ats")), "conversation-paths")
    # Turns that follow each other in the stream are one run; a turn attends to what its conversation's runs hold before it.
    begins = F.filter("ats", lambda a, i: ~a["start"].eqNullSafe(F.get("ats", i - 1)["past"]))
    ends = F.filter("ats", lambda a, i: ~a["past"].eqNullSafe(F.get("ats", i + 1)["start"]))
    runs = paths.select("order", F.zip_with(begins, ends, lambda a, b: F.struct(a["start"].alias("start"), b["past"].alias("past"))).alias("runs"))
    above = F.transform(F.filter("runs", lambda a: a["start"] < F.col("start")), lambda a: F.struct(a["start"].alias("start"), F.least(a["past"], F.col("start")).alias("past")))
    tree = nodes.join(placed.select("key", "start"), "key").join(runs, "order").withColumn("attention", above).select(
        "start", "token_ids",
        F.aggregate("attention", F.lit(0).cast("long"), lambda s, a: s + a["past"] - a["start"]).alias("position"),
        "attention", "loss_from", "loss_past",
    )
    reading = chains.select(F.col("conv").alias(conv_col), "leaf").join(ordered.select("leaf", "order"), "leaf").join(paths, "order").select(conv_col, F.col("ats.start").alias("turn_starts"))
    return written(tree, "conversation-tree"), written(reading, "conversation-readings")


def _read(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    pairs = load(tokenizer)
    for batch in batches:
        turns, trained, formatted = [], [], []
        for parts in batch.column(1).to_pylist():
            decoded = pairs.decode_all(pa.array([x for p in parts for x in (p["token_ids"], p["token_ids"][p["loss_from"] : p["loss_past"]])], pa.list_(pa.int32()))).to_pylist()
            formatted.append("".join(decoded[::2]))
            trained.append("".join(map(unescape, decoded[1::2])))
            turns.append([{"role": _unescape_role(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(formatted[-1])])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(trained, pa.string()), pa.array(formatted, pa.string())], ["starts", "turns", "trained", "formatted"])


def read_conversations(tree: DataFrame, reading: DataFrame, tokenizer: str, conv_col: str = "conv_id") -> DataFrame:
    """Conversations read back from the tokens: ``conv_col``, turns (role and text),
    trained (the text under the loss mask) and formatted (all of its text)."""
    different = reading.select("turn_starts").distinct()
    part = F.struct("at", "token_ids", "loss_from", "loss_past")
    parts = different.select(F.col("turn_starts").alias("starts"), F.posexplode("turn_starts").alias("at", "start")).join(tree, "start").groupBy("starts").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    texts = parts.mapInArrow(partial(_read, tokenizer=tokenizer), "starts array<long>, turns array<struct<role: string, text: string>>, trained string, formatted string")
    return reading.join(texts, F.col("turn_starts") == F.col("starts")).select(conv_col, "turns", "trained", "formatted")


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation's turns and trained text, as read back from the token stream, as counts and digests."""
    read = read_conversations(*conversation_tree(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
