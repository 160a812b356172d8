"""Byte-pair encoding and decoding of whole texts, with exactly the tokenizer's ids.

Every prefix of a piece of text has one last token that byte-pair encoding can
give it. Going through the piece once, an automaton names the tokens that end at
each byte, and of these the one is right that can stand after the last token of
the prefix before it. Following the last tokens back gives the ids. The time is
linear in the piece, also for a piece of a million characters.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table

#: Pieces and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 200_000
_NEVER = 1 << 60
#: How byte-level tokenizers split a text into pieces that are encoded alone.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Ids of the pieces seen lately, each as the bytes of 32-bit integers."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


class BytePairs:
    """A byte-level BPE tokenizer read from a tokenizers JSON file."""

    def __init__(self, definition: dict) -> None:
        model, splitter = definition["model"], definition["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or definition["normalizer"] or model["ignore_merges"]:
            raise ValueError("only byte-level BPE without normalizer and added spaces is supported")
        vocab: dict[str, int] = model["vocab"]
        # Merge order of each pair, and for each token its order and its two parts.
        self.order: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.order[pair] = n
            if whole not in self.parts:
                self.made[whole], self.parts[whole] = n, pair
        letters = byte_letters()
        self.letters = {b: ord(c) for b, c in letters.items()}
        of_letter = {c: b for b, c in letters.items()}
        written = {i: bytes(of_letter[c] for c in t) for t, i in vocab.items() if all(c in of_letter for c in t)}
        # Tokens whose own text is encoded differently never occur.
        self.endings = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.parts and len(token) == 1 or i in self.parts and self._stay_apart(*self.parts[i], self.made[i]):
                self.endings.add_word(token, (i, len(token)))
        self.endings.make_automaton()
        self.added = {t["content"]: t["id"] for t in definition.get("added_tokens") or []}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition.get("added_tokens") or []):
            raise ValueError("added tokens that take white space or whole words aren't supported")
        written |= {i: t.encode() for t, i in self.added.items()}
        self.bytes = pa.array([written.get(i, b"") for i in range(max(written) + 1)], pa.large_binary())
        self.split_added = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)
        self.known = _Pieces(self._encode_piece)
        self.compatible: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before ``until`` joins the end of ``left`` to the start of ``right``.

        Goes back in time through the parts that met at the border: a merge across
        it happens if it comes before either part is used otherwise; of equal
        merges the one further left comes first.
        """
        left_used = right_used = until
        while True:
            across = self.order.get((left, right), _NEVER)
            if across < left_used and across <= right_used and across < until:
                return False
            if self.made[left] > self.made[right]:
                left_used, left = self.made[left], self.parts[left][1]
            elif right in self.parts:
                right_used, right = self.made[right], self.parts[right][0]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1").translate(self.letters)
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        compatible = self.compatible
        for end, token in self.endings.iter(text):
            end += 1
            if last[end]:
                continue
            if end > token[1]:
                pair = last[end - token[1]][0], token[0]
                if pair not in compatible:
                    if len(compatible) >= REMEMBERED:
                        compatible.clear()
                    compatible[pair] = self._stay_apart(*pair)
                if not compatible[pair]:
                    continue
            last[end] = token
        ids, end = [], len(text)
        while end:
            token, size = last[end]
            ids.append(token)
            end -= size
        ids.reverse()
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers; strings of added tokens become their ids."""
        if self.split_added is None or not any(t in text for t in self.added):
            return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))
        parts = self.split_added.split(text)
        return b"".join(struct.pack("<i", self.added[part]) if i % 2 else b"".join(map(self.known.__getitem__, self.pieces.findall(part))) for i, part in enumerate(parts))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Lists of ids for a column of texts; a null text has none."""
        ids = [self.encode(t or "") for t in texts.to_pylist()]
        limits = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """Texts for a column of ids; a null list gives an empty text, and bytes
        that aren't UTF-8 become the replacement character."""
        flat = self.bytes.take(lists.flatten())
        flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
        limits = np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        offsets = np.frombuffer(flat.buffers()[1], np.int64)[limits] if len(flat) else np.zeros(len(lists) + 1, np.int64)
        data = flat.buffers()[2] or pa.py_buffer(b"")
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(offsets), data)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.to_pybytes()
            texts = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])], pa.large_string())
        return texts.cast(pa.string())


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The tokenizer of a JSON file, built once in each process."""
    with open(path, encoding="utf-8") as f:
        return BytePairs(json.load(f))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none.

    ``tokenizer`` is the path of the JSON file on every executor.
    """

    def ids(texts: pa.Array) -> pa.Array:
        return load(tokenizer).encode_all(texts)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of token ids; null and empty arrays give an empty text."""

    def texts(lists: pa.Array) -> pa.Array:
        return load(tokenizer).decode_all(lists)

    return F.arrow_udf(texts, "string")(ids)


def round_trip(text: Column | str, tokenizer: str) -> Column:
    """A struct of a text's token ids and the text decoded from them, encoded once."""

    def both(texts: pa.Array) -> pa.Array:
        pairs = load(tokenizer)
        ids = pairs.encode_all(texts)
        return pa.StructArray.from_arrays([ids, pairs.decode_all(ids)], ["token_ids", "decoded"])

    return F.arrow_udf(both, "token_ids array<int>, decoded string")(text)


def encoded_documents(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its token ids in a column ``token_ids`` (one of that name is replaced)."""
    return docs.withColumn("token_ids", encode(text_col, tokenizer))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer or default_tokenizer()
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip("text", tokenizer).alias("both")).select("doc_id", "both.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
