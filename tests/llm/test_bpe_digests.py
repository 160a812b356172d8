"""Digests of token ids and decoded texts against the tokenizers library.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib

from tokenizers import Tokenizer

from emberlens.llm import bpe

TEXTS = ["Plain words, twice twice.", None, "", " \n\t ", "Ünïcödé 日本語 🙂", "a" * 3000, "<|endoftext|> x <|im_start|>", "tab\tand\r\nlines", "x" * 70 + " 12345 67"]


def test_digests_equal_the_library(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = bpe.bpe_round_trip(spark, str(tmp_path))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("both(text") == 1 and plan.count("ArrowEvalPython") == 1
    library = Tokenizer.from_file(bpe.default_tokenizer())
    library.no_truncation()
    library.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in result.collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
