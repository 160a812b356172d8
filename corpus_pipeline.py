"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes all documents that the one before it kept, and is written as
Parquet on shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.llm.bpe import default_tokenizer, encoded_documents
from emberlens.llm.lines import remove_repeated_lines
from emberlens.llm.mixing import mixed_documents
from emberlens.llm.near_duplicates import near_duplicate_groups
from emberlens.llm.quality import quality_verdicts
from emberlens.llm.tables import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without text go."""
    return remove_repeated_lines(docs).where("n_lines_removed = 0 or trim(text) <> ''").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    return docs.join(near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encoded_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
