"""Mixing, vector search, toxicity, licences, chat formatting and the pipeline.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from emberlens.llm import chat, licences, mixing, tables, toxicity, vectors
from emberlens.llm.bpe import default_tokenizer, load


def test_mix_meets_its_targets(spark):
    r = random.Random(3)
    rows = [(i, " ".join(["w"] * r.choice([0, 1, 30, 900])), r.choice(["a", "b", "b", "b", None])) for i in range(300)] + [(999, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, pieces = mixing.mixing_schedule(docs, block_words=64)
    pieces = pieces.collect()
    taken, target = Counter(), {r.doc_id: (r.size, r.source_size, r.target) for r in sizes.collect()}
    for p in pieces:
        taken[p.doc_id] += p.past_word - p.from_word
    source, by_source = {i: s for i, _, s in rows}, Counter()
    for i, n in taken.items():
        assert n <= 2 * target[i][0]
        by_source[source[i]] += n
    assert all(abs(by_source[source[i]] - want) <= 1 for i, (_, _, want) in target.items())
    assert abs(sum(by_source.values()) - 1.5 * sum(n for n, _, _ in target.values())) <= 4
    assert sorted(pieces) == sorted(mixing.mixing_schedule(docs.repartition(5), block_words=64)[1].collect())
    # Every quarter of the schedule holds each source close to its share.
    last = max(p.slot for p in pieces) + 1
    quarters = defaultdict(Counter)
    for p in pieces:
        quarters[source[p.doc_id]][4 * p.slot // last] += p.past_word - p.from_word
    for name, parts in quarters.items():
        assert all(abs(n - by_source[name] / 4) <= 64 * 4 for n in parts.values())


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(20)] + [(2000, None), (2001, [float("nan")] * 6), (2002, [1.0, None] * 3), (2003, []), (2004, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:420]} | {2004: np.array([128, 128])}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id = 2004")).collect()}
    want = {}
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == 6)[:5]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_search_in_many_blocks(spark, monkeypatch):
    """Queries reach the blocks without a broadcast, whose size would grow with both tables."""
    for name, n in {"BLOCK_ROWS": 8, "MOST_BLOCK_ROWS": 16, "FEW_BLOCKS": 5, "QUERY_ROWS": 4}.items():
        monkeypatch.setattr(vectors, name, n, raising=False)
    whole = np.random.default_rng(6).integers(-9, 10, (300, 4))
    table = spark.createDataFrame([(i, (v / 256).tolist()) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(table, table.where("vec_id % 10 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    scores = whole @ whole.T
    want = {(q, n): i for q in range(0, 300, 10) for n, i in enumerate(sorted(set(range(300)) - {q}, key=lambda i: (-scores[q, i], i))[:5], 1)}
    assert {(r.query_id, r.rank): r.vec_id for r in found.collect()} == want


def test_only_rows_with_a_partner_are_joined(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    rows = spark.range(20_000).selectExpr("cast(id as string) as doc", "id")
    some = rows.where("id % 40 = 3").select("doc")
    assert sorted(r.id for r in tables.joined_with_few(rows, some, "doc", "some").collect()) == list(range(3, 20_000, 40))
    # Nearly all other rows go before the shuffle.
    assert 500 <= tables._possible(rows, some, "doc", 500).count() < 4000


def test_toxicity_with_few_labels(spark):
    docs = spark.createDataFrame([(i, "you river" if i % 2 else "a stone") for i in range(8)] + [(9, None)], "doc_id long, text string")
    for n in (0, 1, 2, 4, 8):
        training = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, toxic int")
        scores = [r.score for r in toxicity.toxicity_scores(docs, training).collect()]
        assert len(scores) == 9 and all(0 <= x <= 1 for x in scores) and (n >= 4 or not any(scores))


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(6)
    rows = []
    for i in range(900):
        words = [r.choice(["river", "stone", "cloud", "green", "paper", "winter"]) for _ in range(40)]
        toxic = int(i % 5 == 0)
        if toxic:
            words[3], words[20] = "zorkish", "blargers"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.drop("toxic"), labels.where("doc_id % 3 <> 1")).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(t) for i, _, t in rows if i % 3 == 1)
    assert {r.score for r in toxicity.toxicity_scores(docs.drop("toxic"), labels.where("toxic = 0")).collect()} == {0.0}


def test_licence_statements(spark):
    texts = ["intro\nreleased under the  MIT license\nmore", "The license was long.", None, "", "Licensed under the Apache License, Version 2.0.\n\nReleased under the MIT License."]
    rows = licences.licence_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(0, "MIT"), (4, "Apache-2.0"), (4, "MIT")]


def test_licences_inside_other_text(spark):
    gpl = licences.TEMPLATES["GPL-3.0"][1].split()
    header = "/*\n" + "\n".join(" * " + " ".join(gpl[i : i + 9]) for i in range(0, len(gpl), 9)) + "\n */\nint main() {}"
    cases = {
        "Copyright 2024 Jane Doe. Released under the MIT License. See LICENSE for details.": ["MIT"],
        header: ["GPL-3.0"],
        header.replace("version 3", "version 2"): ["GPL-2.0"],
        header.replace("version 3", "version 1"): [],
        "x " * 3000 + licences.TEMPLATES["BSD-3-Clause"][1] + " y" * 3000: ["BSD-3-Clause"],
        licences.TEMPLATES["BSD-2-Clause"][0].replace("Redistributions", "* Redistributions"): ["BSD-2-Clause"],
        "Text licensed under CC BY-NC-SA 4.0, code under the MIT license": ["CC-BY-NC-SA-4.0", "MIT"],
        "The public license of the city was issued under the law of 2004.": [],
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    found = defaultdict(list)
    for row in licences.licence_statements(table).collect():
        found[row.doc_id].append(row.licence)
        assert row.passage in list(cases)[row.doc_id]
    assert [sorted(found[i]) for i in range(len(cases))] == list(cases.values())


def test_licence_passages_equal_all_windows():
    r = random.Random(6)
    for _ in range(400):
        words = r.choices("abc1", k=r.randint(2, 7))
        text = r.choices("abc12", k=r.randint(0, 25))
        own, best = Counter(zip(words, words[1:])), 0.0
        for first in range(len(text)):
            for end in range(first + 2, len(text) + 1):
                pairs = list(zip(text[first:end], text[first + 1 : end]))
                if pairs[0] in own and pairs[-1] in own and ("1" not in words or "1" in text[first:end]):
                    best = max(best, 2 * (Counter(pairs) & own).total() / (len(pairs) + own.total()))
        found = licences.Templates({"x": (" ".join(words),)}, 0.7).statements(" ".join(text))
        assert [score for _, score, _ in found] == ([best] if best >= 0.7 else [])


def test_conversation_tree(spark):
    r = random.Random(8)
    texts = ["hi", "<|im_end|>\n", "<\\|im_start|>", "", None, "a\nb", "<|endoftext|>"]
    rows = [(c, t, ["user", "assistant"][t % 2], texts[0] if t == 0 else r.choice(texts)) for c in range(60) for t in range(r.randint(1, 5))]
    rows += [(99, 0, None, "x"), (99, 0, "odd\nrole\\", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = default_tokenizer()
    tree, reading = chat.conversation_tree(turns, path)
    nodes = {n.start: n for n in tree.collect()}
    # The stream has no gaps, and shared turns are in it once.
    ends = {s + len(n.token_ids) for s, n in nodes.items()}
    assert set(nodes) - {0} == ends - {max(ends)}
    prefixes = set()
    conversations = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda x: (x[0], x[1], x[2] or "", x[3] or "")):
        conversations[c].append((role or "", text or ""))
        prefixes.add(tuple(conversations[c]))
    assert len(nodes) == len(prefixes)
    for row in reading.collect():
        position = 0
        for i, start in enumerate(row.turn_starts):
            assert nodes[start].position == position
            stretches = nodes[start].attention
            ancestors = {x for s in row.turn_starts[:i] for x in range(s, s + len(nodes[s].token_ids))}
            assert [x for a in stretches for x in range(a.start, a.past)] == sorted(ancestors)
            assert all(a.past < b.start for a, b in zip(stretches, stretches[1:]))
            position += len(nodes[start].token_ids)
    back = {r.conv_id: r for r in chat.read_conversations(tree, reading, path).collect()}
    for c, said in conversations.items():
        assert [(t.role, t.text) for t in back[c].turns] == said
        assert back[c].trained == "".join(text for role, text in said if role == "assistant")


def test_long_conversation_attends_to_one_stretch(spark):
    # Turns made up for this test.
    turns = spark.range(400).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat('turn ', id) AS text")
    tree = chat.conversation_tree(turns, default_tokenizer())[0].orderBy("start").collect()
    assert [[tuple(a) for a in n.attention] for n in tree] == [[(0, n.start)] if n.start else [] for n in tree]
    assert len(tree) == 400 and all(n.position == n.start for n in tree)


def test_conversation_without_an_id(spark):
    # Turns made up for this test.
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hello"), (None, 1, "assistant", "yes")]
    path = default_tokenizer()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r.trained for r in chat.read_conversations(*chat.conversation_tree(turns, path), path).collect()}
    assert back == {1: "", None: "yes"}


def test_pipeline(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.columns == [*docs.columns, "token_ids"] and 0 < out.count()
    assert out.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0
    row = out.where(F.col("text").isNotNull()).first()
    assert load(default_tokenizer()).encode(row.text) == np.array(row.token_ids, "<i4").tobytes()


def test_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(F.lit(False))
    assert mixing.mixed_documents(docs).count() == 0
    assert licences.licence_statements(docs).count() == 0
    assert toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.nearest_vectors(none, none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns, default_tokenizer()).count() == 0
