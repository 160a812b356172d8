"""Models: the logistic fit against a NumPy Newton solve, forest invariants,
and the modeling jobs' laws on the small tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from emberlens.operators import evaluation, features, models
from emberlens.operators.sampling import expand_counts
from emberlens.plans import modeling


def _newton_logistic(x, y, w, c=1.0, iters=50):
    """Minimise sum w*logloss + ||beta||^2 / (2c), intercept unpenalised."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=300) > 0.8).astype(float)
    w = np.where(y == 1, 2.0, 0.7)
    rows = [(float(a), float(b), float(c), float(t), float(u)) for (a, b, c), t, u in zip(x, y, w)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double, weight double")
    model = models.fit_logistic(models.assemble(df, ["a", "b", "c"]), "label", "weight", c=1.0)
    want = _newton_logistic(x, y, w)
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.allclose(got, want, atol=1e-4), (got, want)


def test_balanced_weights_law(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(1,)] * 3, "label int")
    rows = {r.label: (r.n, r.weight) for r in features.balanced_weights(df, "label").collect()}
    assert rows[0] == (9, 12 / 18) and rows[1] == (3, 2.0)
    assert math.isclose(rows[0][0] * rows[0][1], rows[1][0] * rows[1][1])


def test_scaling_stats_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {r.feature: (r.mean, r.stddev, r.scale) for r in features.scaling_stats(df, ["a", "b"]).collect()}
    assert rows["a"] == (2.0, 1.0, 1.0) and rows["b"] == (5.0, 0.0, 1.0)


def test_forest_jobs_laws(spark, sf001):
    trained = modeling.train_models(spark, sf001)
    comparison = {r.model: r for r in modeling.model_comparison(spark, sf001, trained).collect()}
    assert set(comparison) == {"Logistic Regression", "Decision Tree", "Random Forest"}
    assert all(r.roc_auc >= 0.9 for r in comparison.values())
    preds = modeling.forest_predictions_export(spark, sf001, trained=trained)
    split = trained.split
    n_test = split.where("split = 'test'").count()
    assert preds.count() == n_test
    assert preds.where((F.col("burnout_probability") > 0.5) != (F.col("predicted_risk") == 1)).count() == 0
    cells = {(r.actual, r.predicted): r.n for r in modeling.forest_confusion_matrix(spark, sf001, trained=trained).collect()}
    assert sum(cells.values()) == n_test
    tp, fp, fn, tn = cells[(1, 1)], cells[(0, 1)], cells[(1, 0)], cells[(0, 0)]
    assert round((tp + tn) / n_test, 4) == comparison["Random Forest"].accuracy
    watch = modeling.high_risk_watchlist(spark, sf001, trained=trained).collect()
    assert len(watch) == tp + fp
    probs = [r.burnout_probability for r in watch]
    assert probs == sorted(probs, reverse=True)
    assert all((r.actual_risk == 1) == (r.risk == "High Risk") for r in watch)
    imp = modeling.forest_feature_importance(spark, sf001, trained=trained).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    assert imp[0].feature == "MentalFatigueScore"
    summary = modeling.prediction_summary(spark, sf001, trained=trained).first()
    assert (summary.tn, summary.fp, summary.fn, summary.tp) == (tn, fp, fn, tp)
    sweep = {r.threshold: r for r in modeling.forest_threshold_sweep(spark, sf001, trained=trained).collect()}
    assert sweep[0.5].n_flagged == tp + fp and sweep[0.5].recall == comparison["Random Forest"].recall
    flagged = [sweep[t].n_flagged for t in sorted(sweep)]
    assert flagged == sorted(flagged, reverse=True)


def test_logistic_job_top_coefficient(spark, sf001):
    coef = {r.term: r.coefficient for r in modeling.logistic_regression_fit(spark, sf001).collect()}
    assert len(coef) == 7
    assert max((v, k) for k, v in coef.items() if k != "intercept")[1] == "MentalFatigueScore"


def test_feature_vectors_keep_null_designation(spark, odd):
    fv = modeling.feature_vectors(spark, odd)
    assert fv.schema["features"].dataType.simpleString() == "array<double>"
    n_null = fv.where(F.col("features")[3].isNull()).count()
    clean_null = modeling.labelled_clean_rows(spark, odd).where(F.col("designation").isNull()).count()
    assert n_null == clean_null


def test_forest_is_the_same_under_any_settings(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for n in ("8", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append(sorted(map(tuple, modeling.forest_predictions_export(spark, sf001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_forest_gets_every_training_row(spark):
    # Made-up rows: one feature combination held by many people.
    df = spark.createDataFrame([(1.0, 0, 1.0)] * 500 + [(float(i), 1, 2.0) for i in range(50)], "x double, label int, weight double")
    assert sorted(models.forest_rows(df, ["x"], "label", "weight").collect()) == sorted(df.collect())
    assert models.forest_rows(df, ["x"], "label", "weight", max_rows=100).count() == 100


def test_forest_weighs_rows_beyond_its_limit(spark):
    # Made-up rows: a frequent combination, a rarer one and many that occur once.
    rows = [(-1.0, 0, 1.0)] * 500 + [(-2.0, 0, 1.0)] * 100 + [(float(i), 1, 2.0) for i in range(50)]
    df = spark.createDataFrame(rows, "x double, label int, weight double")
    counted = df.groupBy("x", "label", "weight").agg(F.count("*").alias("n"))
    for limit in (100, 20):
        for table, n in ((df, None), (counted, "n")):
            blocks = models.forest_rows(table, ["x"], "label", "weight", max_rows=limit, count_col=n)
            weight = {r.x: round(r.w, 9) for r in blocks.groupBy("x").agg(F.sum("weight").alias("w")).collect()}
            assert weight == {-1.0: 500.0, -2.0: 100.0} | {float(i): 2.0 for i in range(50)}


def test_new_data_gives_new_predictions(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/burnout_raw.parquet")
    raw.limit(600).write.parquet(f"{tmp_path}/burnout_raw.parquet")
    first = modeling.forest_predictions_export(spark, str(tmp_path)).count()
    raw.write.mode("overwrite").parquet(f"{tmp_path}/burnout_raw.parquet")
    assert modeling.forest_predictions_export(spark, str(tmp_path)).count() > first


def test_pipeline_with_other_model_and_cutoff(spark, sf001):
    import os
    import tempfile
    from decimal import Decimal

    out = tempfile.mkdtemp(prefix="emberlens-pipeline-")
    rows = modeling.raw_to_watchlist(spark, sf001, model="Logistic Regression", cutoff="0.60", feature_names=modeling.FEATURE_NAMES[1:], enforce_checks=False, out_dir=out).collect()
    assert rows and all(r.predicted_risk == 1 and r.burnout_probability > 0.5 for r in rows)
    assert all((r.burn_rate >= Decimal("0.60")) == (r.risk == "High Risk") == (r.actual_risk == 1) for r in rows)
    for name in ("clean_table", "clean_table_csv", "checks", "model_comparison", "coefficients", "predictions_csv", "watchlist_csv"):
        assert os.path.isdir(os.path.join(out, name)), name
    checks = {r.check: r.passed for r in spark.read.parquet(os.path.join(out, "checks")).collect()}
    assert checks["unique_employee_id"] is False
    import pytest

    from emberlens.operators.quality import ChecksFailed
    with pytest.raises(ChecksFailed, match="unique_employee_id"):
        modeling.raw_to_watchlist(spark, sf001, out_dir=tempfile.mkdtemp(prefix="emberlens-pipeline-"))


def test_counts_stand_for_their_rows(spark):
    # Made-up rows: the counted table has one row for each different one of the whole table.
    rows = [(0.1, 3.0, 0)] * 7 + [(0.1, 1.0, 1)] * 3 + [(0.1, 2.5, 1)] * 2
    whole = spark.createDataFrame(rows, "a double, b double, label int")
    counted = whole.groupBy("a", "b", "label").agg(F.count("*").alias("n"))
    got = features.counted_scaling(counted, ["a", "b"], "n")
    want = features.collect_scaling(features.scaling_stats(whole, ["a", "b"]))
    assert got["a"] == (0.1, 1.0) and np.allclose(got["b"], want["b"], rtol=1e-12)
    assert sorted(features.balanced_weights(counted, "label", "n").collect()) == sorted(features.balanced_weights(whole, "label").collect())
    sample = [sorted(models.sample_n(df, 5, 1, n).collect()) for df, n in ((whole, None), (counted, "n"))]
    assert sample[0] == sample[1] and len(sample[0]) == 5
    scored = [df.withColumn("flag", (F.col("b") < 2.7).cast("int")) for df in (whole, counted)]
    assert evaluation.confusion_counts(scored[0], "label", "flag").first() == evaluation.confusion_counts(scored[1], "label", "flag", "n").first()
    assert evaluation.roc_auc(scored[0], "label", "b").first() == evaluation.roc_auc(scored[1], "label", "b", count_col="n").first()


def test_scores_reach_rows_with_missing_inputs(spark):
    rows = spark.createDataFrame([(1, "x", None), (2, None, 3), (3, None, 3), (4, None, None)], "id int, a string, b int")
    scores = rows.select("a", "b").distinct().withColumn("p", F.concat_ws("-", F.coalesce("a", F.lit("none")), F.coalesce(F.col("b").cast("string"), F.lit("none"))))
    got = {r.id: r.p for r in models.with_scores(rows, scores, ["a", "b"]).collect()}
    assert got == {1: "x-none", 2: "none-3", 3: "none-3", 4: "none-none"}


def test_models_are_fitted_and_tested_on_combinations(spark, tmp_path):
    # Made-up people: thousands of rows, but few different inputs.
    people = F.expr("id % 5")
    raw = spark.range(4000).select(
        F.format_string("EMP%09d", "id").alias("employee_id"), F.lit("2020-01-01").cast("date").alias("date_of_joining"), F.lit("Male").alias("gender"),
        F.lit("Service").alias("company_type"), F.lit("No").alias("wfh_setup_available"), people.cast("int").alias("designation"),
        people.cast("decimal(3,1)").alias("resource_allocation"), people.cast("decimal(3,1)").alias("mental_fatigue_score"), (people / 5).cast("decimal(3,2)").alias("burn_rate"),
    )
    raw.write.parquet(f"{tmp_path}/burnout_raw.parquet")
    trained = modeling.train_models(spark, str(tmp_path))
    assert trained.counts.count() == 10 and trained.test_counts("Decision Tree").count() == 5
    assert trained.test_scores("Decision Tree").count() == 1000


def test_many_copies_are_made_by_many_tasks(spark):
    few = spark.createDataFrame([(i, 1 << 18) for i in range(8)], "x int, n long")
    tasks = expand_counts(few, "n").select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in tasks) == 1 << 21 and len(tasks) >= 8
