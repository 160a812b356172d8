"""Repaired records, one current record per employee, and their history.

The rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.operators import repair
from emberlens.operators.regression import least_squares
from emberlens.operators.spellings import suggest_spellings
from emberlens.operators.timelines import numbered, with_previous
from emberlens.plans import effects, records
from emberlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (records.repair_raw_table, records.REPAIR_RAW_TABLE_SQL),
    (records.consolidate_employee_sources, records.CONSOLIDATE_EMPLOYEE_SOURCES_SQL),
    (records.employee_record_history, records.EMPLOYEE_RECORD_HISTORY_SQL),
    (records.suggest_label_corrections, records.SUGGEST_LABEL_CORRECTIONS_SQL),
    (effects.workload_relief_effect, effects.WORKLOAD_RELIEF_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    got = job(spark, data_dir)
    assert_same_rows(got, f"SELECT {', '.join(got.columns)} FROM ({sql})", data_dir)


def test_history_repairs_every_record_once(spark, sf001, monkeypatch):
    read, dated = spark.sparkContext.accumulator(0), records.dated_records

    @F.udf("string")
    def seen(reason):
        read.add(1)
        return reason

    monkeypatch.setattr(records, "dated_records", lambda *args: dated(*args).withColumn("reason", seen.asNondeterministic()("reason")))
    records.employee_record_history(spark, sf001)
    assert read.value == dated(spark, sf001).count()


def test_consolidation_looks_ids_up_without_sorting_the_employees(spark, sf001, monkeypatch):
    plans, write = {}, records.sinks.replace_table

    def noted(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path)

    monkeypatch.setattr(records.sinks, "replace_table", noted)
    records.consolidate_employee_sources(spark, sf001)
    assert "ShuffledHashJoin" in plans["employees"]


def coded(text: str) -> str:
    return "fffe" + text.encode("utf-16-le").hex()


IDS = {
    "EMP000000007": "EMP000000007", " emp7\n": "EMP000000007", "EMP12345678901": "EMP12345678901", "EMP0": "EMP000000000",
    coded("EMP42"): "EMP000000042", coded(" emp42\n").upper(): "EMP000000042", coded("EMP4\U0001f600"): None, coded(coded("EMP42")): None,
    "fffe45": None, "fffe": None, "EMP": None, "EMP 7": None, "EMP٣": None, "XEMP7": None, "EMP7, see note": None, "": None, None: None,
}


def test_ids_and_labels(spark):
    rows = spark.createDataFrame(list(enumerate(IDS)), "i int, employee_id string")
    got = [r.id for r in rows.select("i", repair.repaired_id("employee_id").alias("id")).orderBy("i").collect()]
    assert got == list(IDS.values())
    labels = {"Servcie": "Service", " product\t": "Product", "": None, "Serv ice": None, None: None}
    rows = spark.createDataFrame(list(enumerate(labels)), "i int, company_type string")
    got = [r.label for r in rows.select("i", repair.repaired_label("company_type").alias("label")).orderBy("i").collect()]
    assert got == list(labels.values())


def employee(i, gender="Female", rate="0.50", designation=1):
    return (i, date(2018, 1, 2), gender, "Service", "Yes", designation, Decimal("3.0"), Decimal("4.5"), None if rate is None else Decimal(rate))


def test_each_row_is_repaired_or_quarantined_with_its_first_reason(spark, tmp_path):
    rows = [
        employee("EMP1"), employee("emp1 ", gender="F"), employee("EMP2"), employee("EMP2", rate=None), employee("EMP3", gender=None, rate=None),
        employee("EMP4", gender="x", rate="1.20"), employee("EMP5", designation=6), employee("EMP000000000", gender="x"), employee(None), employee("EMP2"),
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/in/burnout_raw.parquet")
    repaired = records.repair_raw_table(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert {r.employee_id for r in repaired.collect()} == {"EMP000000001", "EMP000000003"}
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert sorted((str(r.employee_id), r.reason) for r in quarantine.collect()) == [
        ("EMP000000000", "placeholder_id"), ("EMP2", "conflicting_id"), ("EMP2", "conflicting_id"), ("EMP2", "conflicting_id"),
        ("EMP4", "bad_label"), ("EMP5", "out_of_range"), ("None", "bad_id"),
    ]


def test_rows_are_reduced_to_records_without_sorting(spark):
    marked = repair.with_repairs(spark.createDataFrame([employee("EMP1"), employee("EMP1", rate=None)], RAW_SCHEMA))
    plan = repair.one_record_per_employee(marked)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_repairing_the_repaired_table_changes_nothing(spark, odd, tmp_path):
    once = records.repair_raw_table(spark, odd)
    once.write.parquet(f"{tmp_path}/burnout_raw.parquet")
    twice = records.repair_raw_table(spark, str(tmp_path))
    assert twice.columns == list(RAW_COLUMNS) and twice.schema == once.schema
    assert once.count() == twice.count() == once.intersect(twice).count()


def test_timelines_match_plain_windows(spark):
    r = np.random.default_rng(4)
    start = datetime(2026, 3, 1)
    rows = [(f"e{k}", start + timedelta(hours=int(h)), i, None if i % 7 == 0 else i) for i, (k, h) in enumerate(zip(r.zipf(1.8, 800) % 9, r.integers(0, 24 * 40, 800)))]
    df = spark.createDataFrame(rows, "k string, at timestamp, id int, v int")
    got = with_previous(df, "k", "at", ["id"], F.struct("v"), "before").collect()
    ordered, want = {}, {}
    for k, at, i, v in sorted(rows, key=lambda x: (x[0], x[1], x[2])):
        want[i] = ordered.get(k)
        ordered[k] = (v,)
    assert {x.id: x.before and tuple(x.before) for x in got} == want
    unique = df.dropDuplicates(["k", "at"])
    places = {}
    for x in numbered(unique, "k", "at", "n").orderBy("k", "at").collect():
        places.setdefault(x.k, []).append(x.n)
    assert all(n == list(range(1, len(n) + 1)) for n in places.values())


def test_regression_equals_numpy(spark, sf01):
    got = {r.term: r for r in effects.burn_rate_regression(spark, sf01).collect()}
    rows = records.read_raw(spark, sf01).dropna(subset=["burn_rate", "resource_allocation", "mental_fatigue_score", "designation"])
    code = {"Female": 0, "Male": 1, "Product": 0, "Service": 1, "No": 0, "Yes": 1}
    marked = rows.select(*[repair.repaired_label(c).alias(c) for c in repair.LABELS], "designation", "resource_allocation", "mental_fatigue_score", "burn_rate").dropna().collect()
    x = np.array([[1, *(code[v] for v in r[:3]), *map(float, r[3:6])] for r in marked])
    y = np.array([float(r.burn_rate) for r in marked])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(((y - x @ beta) ** 2).sum() / (len(y) - 7) * np.diag(np.linalg.inv(x.T @ x)))
    names = ["Intercept", "Gender", "CompanyType", "WFH_Setup", "Designation", "ResourceAllocation", "MentalFatigueScore"]
    assert list(got) == names and all(r.n == len(y) for r in got.values())
    assert np.allclose([got[n].coefficient for n in names], beta) and np.allclose([got[n].std_error for n in names], errors)


def test_regression_without_a_unique_solution(spark):
    rows = spark.createDataFrame([(i, 2 * i, i * i) for i in range(20)], "a int, b int, y int")
    for result in (least_squares(rows, "y", {"A": "a", "B": "b"}), least_squares(rows.limit(2), "y", {"A": "a"}), least_squares(rows.limit(0), "y", {"A": "a"})):
        assert all(r.coefficient is None and r.std_error is None for r in result.collect())
    line = {r.term: r.coefficient for r in least_squares(rows, "b", {"A": "a"}).collect()}
    assert line == {"Intercept": 0.0, "A": 2.0}


def test_typos_are_told_from_rare_values(spark):
    counts = {"Service": 900, "service": 40, "Servcie": 3, "Servce": 2, "Serviice ": 1, "Sirvice": 4, "Survey": 2, "Fe": 1, "Female": 500, "Male": 500, "Mole": 2, "Mol": 1, "Moles": 1, "Sarvcce": 1}
    values = spark.createDataFrame([("c", v) for v, n in counts.items() for _ in range(n)] + [("d", "Servcie"), ("c", None)], "column_name string, value string")
    got = {(r.column_name, r.value): r.suggestion for r in suggest_spellings(values).collect()}
    own = {v: v for v in ("Survey", "Fe", "Female", "Male", "Mol", "Moles")}
    service = {v: "Service" for v in ("Service", "service", "Servcie", "Servce", "Serviice ", "Sirvice", "Sarvcce")}
    service["Sarvcce"] = "Sarvcce"  # two errors away
    assert got == {("c", v): s for v, s in (own | service | {"Mole": "Male"}).items()} | {("d", "Servcie"): "Servcie"}


def test_sound_values_are_repaired_to_themselves(spark):
    # Made-up ids: sound, short, padded with white space, too long to pad, from the old system, broken and missing.
    coded = "FFFE" + "EMP000000007".encode("utf-16-le").hex().upper()
    ids = {"EMP000000012": "EMP000000012", "emp12": "EMP000000012", " EMP000000012\t": "EMP000000012", "EMP0000000000012": "EMP0000000000012",
           coded: "EMP000000007", "EMP": None, "EMP000000012\n": "EMP000000012", "x": None, None: None}
    rows = spark.createDataFrame([(k,) for k in ids], "id string")
    assert {r.id: r.repaired for r in rows.select("id", repair.repaired_id("id").alias("repaired")).collect()} == ids
    labels = {"Female": "Female", "f": "Female", " MALE ": "Male", "?": None, None: None}
    rows = spark.createDataFrame([(k,) for k in labels], "gender string")
    assert {r.gender: r.repaired for r in rows.select("gender", repair.repaired_label("gender").alias("repaired")).collect()} == labels
