"""Streaming jobs over tables that arrive in pieces, with stops and restarts,
end equal to their batch counterparts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from emberlens.operators.submissions import latest_submission_per_employee
from emberlens.plans import audit, explore, ingest, prepare, submissions
from emberlens.sources.tables import read_submissions
from emberlens.streaming import jobs, sinks
from tests.oracle import assert_same_rows


def _pieces(src_dir: str, table: str, n: int) -> list[str]:
    """Split a table into ``n`` Parquet files (in row order) in a scratch folder."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix=f"emberlens-{table}-")
    step = -(-data.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], upto: int, folder: str, table: str) -> None:
    dest = os.path.join(folder, f"{table}.parquet")
    os.makedirs(dest, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(dest, os.path.basename(p))
        if not os.path.exists(target):
            with open(p, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


CASES = [
    ("burnout_raw", jobs.stream_clean_table, prepare.PREPARE_CLEAN_TABLE_SQL),
    ("burnout_raw", jobs.stream_null_profile, audit.NULL_PROFILE_SQL),
    ("burnout_raw", jobs.stream_risk_counts, explore.RISK_CLASS_SHARE_SQL),
    ("burnout_raw", jobs.stream_duplicate_employee_ids, audit.DUPLICATE_EMPLOYEE_IDS_SQL),
    ("burnout_submissions", jobs.stream_monthly_burnout_kpis, submissions.MONTHLY_BURNOUT_KPIS_SQL),
    ("burnout_submissions", jobs.stream_submission_upsert, submissions.LATEST_SUBMISSION_PER_EMPLOYEE_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_with_restarts_equals_batch(spark, odd, table, job, sql):
    paths = _pieces(odd, table, 5)
    arrived = tempfile.mkdtemp(prefix="emberlens-arrivals-")
    out = tempfile.mkdtemp(prefix="emberlens-stream-")
    _arrive(paths, 2, arrived, table)
    job(spark, arrived, out_dir=out, max_files_per_trigger=1)
    _arrive(paths, 5, arrived, table)
    job(spark, arrived, out_dir=out, max_files_per_trigger=2)
    result = job(spark, arrived, out_dir=out)  # nothing new: no double counting
    assert_same_rows(result, sql, odd)


def test_stream_csv_lines_equals_batch(spark, odd):
    paths = _pieces(odd, "burnout_csv_lines", 4)
    arrived = tempfile.mkdtemp(prefix="emberlens-arrivals-")
    out = tempfile.mkdtemp(prefix="emberlens-stream-")
    _arrive(paths, 1, arrived, "burnout_csv_lines")
    jobs.stream_load_csv_lines(spark, arrived, out_dir=out, max_files_per_trigger=1)
    _arrive(paths, 4, arrived, "burnout_csv_lines")
    streamed = jobs.stream_load_csv_lines(spark, arrived, out_dir=out, max_files_per_trigger=1)
    batch = ingest.load_csv_lines(spark, odd, out_dir=tempfile.mkdtemp(prefix="emberlens-batch-"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    from emberlens.sources import csv_lines
    from emberlens.sources.tables import read_csv_lines
    expected = csv_lines.quarantined_lines(csv_lines.parse_csv_lines(read_csv_lines(spark, odd)))
    assert quarantine.exceptAll(expected).count() == 0 and expected.exceptAll(quarantine).count() == 0


def test_replayed_batches_count_once(spark):
    path = tempfile.mkdtemp(prefix="emberlens-batches-") + "/updates"
    keep = sinks.keep_batches(path)
    keep(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], "k string, n long"), 0)
    keep(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    keep(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    current = {r.k: r.n for r in sinks.current_rows(spark, path, ["k"], "k string, n long").collect()}
    assert current == {"a": 2, "b": 1, None: 5}


def test_each_batch_leaves_one_current_record_per_employee(spark, odd):
    target = tempfile.mkdtemp(prefix="emberlens-merge-") + "/current"
    responses = read_submissions(spark, odd)
    merge, seen = sinks.MergeLatest(target), None
    for number, part in enumerate([0, 1, 1, 0, 2]):  # batches 1 and 0 arrive again
        batch = responses.where(f"submission_id % 3 = {part}")
        merge(batch, number)
        seen = batch if seen is None else seen.unionByName(batch)
        got = spark.read.parquet(target)
        want = latest_submission_per_employee(seen)
        assert got.count() == got.select("employee_id").distinct().count() == want.count()
        assert got.exceptAll(want).count() == 0
    assert [name for name in os.listdir(os.path.dirname(target)) if "next" in name or "before" in name] == []


def test_streams_before_any_input_return_empty_tables(spark):
    empty_dir = tempfile.mkdtemp(prefix="emberlens-empty-")
    for table in ("burnout_raw", "burnout_submissions"):
        os.makedirs(os.path.join(empty_dir, f"{table}.parquet"))
    for job in (jobs.stream_null_profile, jobs.stream_risk_counts, jobs.stream_duplicate_employee_ids,
                jobs.stream_monthly_burnout_kpis, jobs.stream_submission_upsert):
        out = job(spark, empty_dir, out_dir=tempfile.mkdtemp(prefix="emberlens-stream-"))
        assert out.count() == 0, job.__name__
