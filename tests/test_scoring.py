"""Scores of people outside the training table."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emberlens.operators import evaluation
from emberlens.plans import forecast, modeling, scoring, submissions
from emberlens.plans.prepare import clean_rows
from emberlens.sources.tables import read_submissions

INPUTS = ("gender", "company_type", "wfh_setup_available", "designation", "resource_allocation", "mental_fatigue_score")


@pytest.fixture(scope="module")
def trained(spark, sf01):
    return modeling.train_models(spark, sf01)


def test_latest_responses_are_scored(spark, sf01, trained):
    scored = scoring.score_latest_submissions(spark, sf01, trained=trained).cache()
    latest = submissions.latest_submission_per_employee(spark, sf01)
    kept = ["employee_id", "submission_id", "submitted_at", "burn_rate"]
    assert scored.count() == latest.count() and scored.select(kept).exceptAll(latest.select(kept)).count() == 0
    known = {c: {r[0] for r in clean_rows(spark, sf01).select(c).distinct().collect()} for c in INPUTS[:3]}
    by_features = defaultdict(set)
    for r in scored.join(latest.drop("burn_rate", "submitted_at", "submission_id"), "employee_id").collect():
        usable = all(r[c] in known[c] for c in known) and all(r[c] is not None for c in INPUTS[3:])
        assert (r.burnout_probability is not None) == usable == (r.predicted_risk is not None)
        if usable:
            by_features[tuple(r[c] for c in INPUTS)].add(r.burnout_probability)
            assert r.predicted_risk == (r.burnout_probability > 0.5) and 0 <= r.burnout_probability <= 1
        assert r.actual_risk == (None if r.burn_rate is None else int(r.burn_rate >= modeling.RISK_CUTOFF))
    assert all(len(p) == 1 for p in by_features.values())
    judged = scored.dropna(subset=["burnout_probability", "actual_risk"])
    assert evaluation.roc_auc(judged, "actual_risk", "burnout_probability").first()[0] >= 0.90


def test_monthly_performance_adds_up(spark, sf01, trained):
    months = scoring.monthly_model_performance(spark, sf01, trained=trained).collect()
    assert months and len({m.month for m in months}) == len(months)
    for m in months:
        assert m.n_hit <= min(m.n_flagged, m.n_high_risk)
        assert m.accuracy == pytest.approx((m.n_scored - m.n_flagged - m.n_high_risk + 2 * m.n_hit) / m.n_scored)
        assert m.precision == pytest.approx(m.n_hit / m.n_flagged if m.n_flagged else 0)
        assert m.recall == pytest.approx(m.n_hit / m.n_high_risk if m.n_high_risk else 0)
    assert sum(m.n_hit for m in months) / sum(m.n_high_risk for m in months) >= 0.80


def test_what_would_help(spark, sf01, trained):
    rows = scoring.watchlist_what_if(spark, sf01, trained=trained).collect()
    assert len(rows) == trained.test_scores("Random Forest").where("predicted_risk = 1").count()
    low = clean_rows(spark, sf01).where("burn_rate < 0.70")
    load, fatigue = low.agg(F.median("resource_allocation"), F.median("mental_fatigue_score")).first()
    for r in rows:
        new = {"workload": r.p_workload, "fatigue": r.p_fatigue, "remote": r.p_remote}
        if r.resource_allocation <= load:
            assert r.p_workload == r.burnout_probability
        if r.mental_fatigue_score <= fatigue:
            assert r.p_fatigue == r.burnout_probability
        if r.wfh_setup_available == "Yes":
            assert r.p_remote == r.burnout_probability
        best = min(new, key=new.get)
        assert r.best_change == (best if new[best] < r.burnout_probability else None)
    assert any(r.best_change for r in rows)


def test_forecast_of_the_next_response(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.1"
    rows = forecast.next_response_risk_forecast(spark, data_dir).cache()
    judged = rows.where("actual_risk is not null")
    assert judged.count() >= 500 and rows.where("burnout_probability is null").count() == 0
    assert rows.count() == rows.select("employee_id").distinct().count()
    assert evaluation.roc_auc(judged, "actual_risk", "burnout_probability").first()[0] >= 0.75
    chance, actual = judged.agg(F.avg("burnout_probability"), F.avg("actual_risk")).first()
    assert abs(chance - actual) <= 0.05


def test_forecast_ignores_later_responses(spark, odd, tmp_path):
    all_rows = read_submissions(spark, odd)
    all_rows.where(F.col("submitted_at") < F.lit(forecast.AS_OF)).write.parquet(f"{tmp_path}/burnout_submissions.parquet")
    whole, known = ({r.employee_id: r.burnout_probability for r in forecast.next_response_risk_forecast(spark, d).collect()} for d in (odd, str(tmp_path)))
    assert whole.keys() == known.keys() and all(abs(whole[e] - known[e]) < 1e-6 for e in whole)
    few = all_rows.where("employee_id <> 'EMP000000000' and burn_rate < 0.7").limit(3)
    few.write.parquet(f"{tmp_path}/few/burnout_submissions.parquet")
    assert all(r.burnout_probability == 0 for r in forecast.next_response_risk_forecast(spark, f"{tmp_path}/few").collect())
