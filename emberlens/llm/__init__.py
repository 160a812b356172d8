"""Operators for preparing language-model training data on Spark.

Each module holds one operator as functions from DataFrame to DataFrame and the
job that applies it to the corpus tables: near-duplicate detection, line and
passage deduplication, quality rules, toxicity scores, licence scans, source
mixing, byte-pair encoding, chat formatting and exact vector search.
"""
