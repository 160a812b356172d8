"""Structured Streaming jobs that keep the batch figures current as rows arrive.

Every job reads its table with the file stream source, keeps its progress and
state in a checkpoint folder, and writes through an exactly-once sink, so it
can stop and restart at any point without losing or repeating rows.
"""
