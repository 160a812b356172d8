"""Toxicity scores from boosted trees over dense features, with isotonic calibration.

The lexicon is learnt: word beginnings that toxic training documents hold far more
often than clean ones. Features are how dense the lexicon's words are, how close to
the second person they stand, and the rates of capitals, marks and obfuscated words.
The lexicon and the trees learn on three quarters of each label's training documents,
the calibration on the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table, written

#: Labelled documents that the lexicon and the trees learn from, at most.
MAX_TRAINING = 20_000
THRESHOLD = 0.7
#: Lengths of the word beginnings, and how many the lexicon holds at most.
STEM_LETTERS = (4, 5, 6)
LEXICON_SIZE = 500
#: A stem needs this many toxic documents, this share of them, and this ratio to its share of clean ones.
MIN_DOCUMENTS, MIN_SHARE, MIN_RATIO = 3, 0.01, 8.0
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine euch ihr tu te toi ton vous votre vos tú ti usted ustedes".split())
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][@$*!|0-9]+[^\W\d_]")
_CAPITALS = bytes(range(65, 91))
FEATURES = ("hits", "hit_density", "near_second_person", "second_person_density", "capitals", "marks", "obfuscated", "log_words")


def _beginning(n: int) -> Callable[[Column], Column]:
    return lambda word: F.substring(word, 1, n)


def toxic_stems(training: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents, strongest first, from (text, toxic)."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.array_distinct(F.flatten(F.array(*(F.transform(words, _beginning(n)) for n in STEM_LETTERS))))
    seen = training.select("toxic", F.explode(stems).alias("stem")).where(F.length("stem") >= min(STEM_LETTERS)).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    n_toxic, n = training.agg(F.sum("toxic"), F.count("*")).first()
    share = F.col("toxic") / n_toxic
    ratio = share / ((F.col("n") - F.col("toxic") + 0.5) / (n - n_toxic + 1))
    strong = seen.where((F.col("toxic") >= MIN_DOCUMENTS) & (share >= MIN_SHARE) & (ratio >= MIN_RATIO))
    return [r.stem for r in strong.orderBy(F.desc(F.col("toxic") * F.log(ratio)), "stem").limit(LEXICON_SIZE).collect()]


def _describe(text: str, stems: frozenset[str]) -> list[float]:
    words = _WORD.findall(text.lower())
    n = max(1, len(words))
    a, b, c = STEM_LETTERS
    hits = [i for i, w in enumerate(words) if w[:a] in stems or w[:b] in stems or w[:c] in stems]
    second = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
    near = 0.0
    if hits and len(second):
        at = np.searchsorted(second, hits)
        gap = np.minimum(np.abs(second[np.minimum(at, len(second) - 1)] - hits), np.abs(second[np.maximum(at - 1, 0)] - hits))
        near = float(np.mean(1 / (1 + gap)))
    raw = text.encode()
    size = max(1, len(raw))
    capitals = (len(raw) - len(raw.translate(None, _CAPITALS))) / size
    marks = (len(raw) - len(raw.translate(None, b"!?"))) / size
    return [float(len(hits)), len(hits) / n, near, len(second) / n, capitals, marks, len(_OBFUSCATED.findall(text)) / n, float(np.log1p(len(words)))]


def _describe_all(batches: Iterator[pa.RecordBatch], stems: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_describe(t or "", stems) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc", "features"])


def toxicity_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_training: int = MAX_TRAINING) -> DataFrame:
    """The calibrated probability that each document is toxic.

    ``training`` has ``id_col`` and ``label_col`` (1 toxic, 0 clean) of documents that
    may be learnt from; at most ``max_training`` of them are used, chosen by a hash of
    the id. Returns ``id_col`` and score, 0 to 1. Null and empty texts are scored as
    texts without words. All scores are 0 unless both labels have at least two examples:
    one to learn from and one to calibrate with.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    labels = training.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("toxic"))
    labels = written(labels.orderBy(F.xxhash64("doc"), "doc").limit(max_training), "training-labels")
    examples = written(texts.join(labels, "doc").where("text is not null"), "training-texts")
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc", F.lit("calibration")), "doc"))
    sides = written(examples.select("doc", "toxic", (place % 4 == 2).alias("calibrates")), "training-sides")
    by_label = dict(sides.groupBy("toxic").count().collect())
    if min(by_label.get(0, 0), by_label.get(1, 0)) < 2:
        return texts.select(F.col("doc").alias(id_col), F.lit(0.0).alias("score"))
    stems = frozenset(toxic_stems(examples.join(sides.where("not calibrates").select("doc"), "doc", "left_semi")))
    kind = texts.schema["doc"].dataType.simpleString()
    described = written(texts.mapInArrow(partial(_describe_all, stems=stems), f"doc {kind}, features array<double>"), "toxicity-features").withColumn("x", array_to_vector("features"))
    learnt = written(described.drop("features").join(sides, "doc"), "toxicity-training")
    # Rare labels weigh as much as common ones.
    total = sum(by_label.values())
    weight = F.when(F.col("toxic") == 1, total / (2 * by_label[1])).otherwise(total / (2 * by_label[0]))
    trees = GBTClassifier(featuresCol="x", labelCol="toxic", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(learnt.where("not calibrates").withColumn("weight", weight))
    raw = lambda rows: trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw(learnt.where("calibrates")).select("raw", F.col("toxic").cast("double").alias("toxic")))
    scored = steps.transform(raw(described).select("doc", "raw"))
    return scored.select(F.col("doc").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels; the others' third is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
