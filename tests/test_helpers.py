"""Small helpers: targets, display names, stacking, preview, CSV inference,
and results that do not depend on partitioning."""

from __future__ import annotations

import math
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberlens.functions import binary_target, display_name
from emberlens.operators import cleaning, quality, sampling, stats
from emberlens.schemas import MEASURES
from emberlens.sources import csv_files
from tests.fixtures import raw_frame


def test_binary_target_and_display_name(spark):
    df = spark.createDataFrame([("High Risk", "burn_rate"), ("Low Risk", "mental_fatigue_score"), (None, "x")], "risk string, m string")
    got = [(r[0], r[1]) for r in df.select(binary_target("risk", "High Risk"), display_name("m")).collect()]
    assert got == [(1, "Burn Rate"), (0, "Mental Fatigue Score"), (0, "X")]


def test_stack_rows_and_head(spark):
    a = spark.createDataFrame([("x", 1)], "k string, n long")
    b = spark.createDataFrame([(2, "y")], "n long, k string")
    assert sorted(tuple(r) for r in cleaning.stack_rows(a, b).collect()) == [("x", 1), ("y", 2)]
    assert [r.k for r in sampling.head(cleaning.stack_rows(b, a), "k", 1).collect()] == ["x"]


def test_csv_inference(spark):
    df = spark.createDataFrame([("a", 1, 2.5)], "s string, i int, d double")
    out = tempfile.mkdtemp(prefix="emberlens-infer-")
    csv_files.write_csv(df, f"{out}/x")
    back = csv_files.read_csv(spark, f"{out}/x")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "double"]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=9))
def test_results_ignore_partitioning(spark, parts):
    raw = raw_frame(spark)
    shuffled = raw.repartition(parts).orderBy(F.rand(parts))
    clean_a, clean_b = cleaning.clean_table(raw), cleaning.clean_table(shuffled)
    for op in (
        lambda d: stats.describe(d, MEASURES),
        lambda d: stats.iqr_fences(d, MEASURES),
        lambda d: stats.corr_matrix(d, ["designation", *MEASURES]),
        lambda d: stats.histogram(spark, d, "burn_rate", 30),
        lambda d: quality.null_profile(d),
    ):
        a = sorted(map(tuple, op(clean_a).collect()), key=lambda r: repr(r[:2]))
        b = sorted(map(tuple, op(clean_b).collect()), key=lambda r: repr(r[:2]))
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                assert (math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float) and isinstance(y, float) else x == y)
    hist = stats.histogram(spark, clean_b, "burn_rate", 30).collect()
    assert sum(r.n for r in hist) == clean_b.count()


def test_command_line_writes_a_job_result(spark, sf001, capsys):
    from emberlens.__main__ import main
    from emberlens.plans import explore

    assert main(["--list"]) == 0
    assert "raw_to_watchlist" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="emberlens-cli-") + "/result"
    assert main(["mean_burn_by_wfh", sf001, "--output", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert written == sorted(map(tuple, explore.mean_burn_by_wfh(spark, sf001).collect()), key=repr)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(0, 10_000), min_size=1, max_size=6), st.data())
def test_quotas_are_proportional_and_exact(counts, data):
    n = sum(counts.values())
    total = data.draw(st.integers(0, n))
    quotas = sampling.largest_remainder_quotas(counts, total)
    assert sum(quotas.values()) == total
    for g, c in counts.items():
        exact = total * c / n if n else 0
        assert math.floor(exact) <= quotas[g] <= math.floor(exact) + 1
        assert quotas[g] <= c
