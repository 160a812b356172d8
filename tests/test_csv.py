"""CSV line parsing rules and the CSV export round trip.

Every line and value below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from emberlens.schemas import CLEAN_SCHEMA, CSV_HEADER
from emberlens.sources import csv_files, csv_lines

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _parse(spark, lines):
    rows = [("f.csv", T0, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no long, line string")
    return {r.line_no: r for r in csv_lines.parse_csv_lines(df).collect()}


def test_line_rules(spark):
    good = "EMP000000001,2017-09-27,Male,Service,No,2,3.0,4.5,0.40"
    lines = [
        "﻿" + CSV_HEADER,                                             # 1 header with BOM: skipped
        "",                                                                # 2 blank: skipped
        "\r",                                                              # 3 blank with CR: skipped
        good + "\r",                                                       # 4 trailing CR dropped
        'EMP000000002,2018-01-02,"Female","Product","Yes",3,7,7.1,0.70',   # 5 quoted text, '7' is 7.0
        "EMP000000003 , 2018-01-02 ,Male,Service,No,NA,null,N/A,",         # 6 spaces, null tokens
        "EMP000000004,2018-01-02,Male,Service,No,2,3.0,4.5",               # 7 eight fields
        good + ",extra",                                                   # 8 ten fields
        "EMP000000005,27/09/2017,Male,Service,No,2,3.0,4.5,0.40",          # 9 bad date
        "EMP000000006,2017-02-30,Male,Service,No,2,3.0,4.5,0.40",          # 10 impossible date
        "EMP000000007,2017-09-27,Male,Service,No,2.0,3.0,4.5,0.40",        # 11 designation not integer
        "EMP000000008,2017-09-27,Male,Service,No,2,3.0,4.5,0.7O",          # 12 bad number
        "EMP000000009,2017-09-27,Male,Service,No,2,3.0,4.55,0.40",         # 13 would round: rejected
        "EMP000000010,2017-09-27,Male,Service,No,2,100,4.5,0.40",          # 14 overflows DECIMAL(3,1)
        "EMP000000011,bad,Male,Service,No,x,3.0,4.5,0.40",                 # 15 first failure decides
        "EMP000000012,2017-09-27,Female ,Service,No,2,3.0,4.5,1.20",  # 16 no-break space kept
        '"",2017-09-27,Male,Service,No,2,3.0,4.5,0.40',                    # 17 quoted empty is NULL
        'EMP000000013, "2017-09-27" ,Female ," NA ", "Yes ",2, 3.0,4.5,0.40',  # 18 quotes inside spaces
    ]
    got = _parse(spark, lines)
    status = {k: (v.status, v.reason) for k, v in got.items()}
    assert status[1] == status[2] == status[3] == ("skipped", None)
    assert status[4] == status[5] == status[6] == status[16] == status[17] == status[18] == ("accepted", None)
    assert status[7] == status[8] == ("rejected", "field_count")
    assert status[9] == status[10] == status[15] == ("rejected", "bad_date")
    assert status[11] == ("rejected", "bad_designation")
    assert status[12] == status[13] == status[14] == ("rejected", "bad_number")
    assert got[4].burn_rate == Decimal("0.40") and got[4].date_of_joining == dt.date(2017, 9, 27)
    assert got[5].gender == "Female" and got[5].resource_allocation == Decimal("7.0")
    r6 = got[6]
    assert r6.employee_id == "EMP000000003 " and r6.date_of_joining == dt.date(2018, 1, 2)
    assert (r6.designation, r6.resource_allocation, r6.mental_fatigue_score, r6.burn_rate) == (None, None, None, None)
    assert got[16].gender == "Female " and got[16].burn_rate == Decimal("1.20")
    assert got[17].employee_id is None
    assert (got[18].gender, got[18].company_type, got[18].wfh_setup_available, got[18].date_of_joining) == ("Female ", None, "Yes ", dt.date(2017, 9, 27))
    assert got[9].employee_id is None  # rejected lines carry no typed values


def test_every_number_of_a_line_is_read_once(spark):
    lines = spark.createDataFrame([("f.csv", T0, 1, "EMP1,2020-01-01,Male,Service,No,2,3.0,4.0,0.5")], "file_name string, received_at timestamp, line_no long, line string")
    limit = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = csv_lines.parse_csv_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", limit)
    assert plan.count(csv_lines._DECIMAL) == 3
    assert plan.count(csv_lines._INTEGER) == plan.count(csv_lines._ISO_DATE) == 1


def test_report_counts(spark):
    rows = [("a.csv", T0, 1, CSV_HEADER), ("a.csv", T0, 2, "x,y"), ("a.csv", T0, 3, "z"),
            ("a.csv", T0 + dt.timedelta(days=1), 2, "x,y")]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, line_no long, line string")
    report = sorted((r.received_at, r.reason, r.n_lines) for r in csv_lines.quarantine_report(csv_lines.parse_csv_lines(df)).collect())
    assert report == [(T0, "field_count", 2), (T0 + dt.timedelta(days=1), "field_count", 1)]


def test_export_round_trip(spark):
    odd_ids = ["EMP1\n", " EMP2 ", "EMP,3", 'EMP"4', "NA", "null", "", "Ünïcödé", None]
    rows = [
        (i, dt.date(1900, 1, 1), "January", "Female", "Service", "No", 2, Decimal("3.0"), Decimal("4.5"), Decimal("0.70"), "High Risk")
        for i in odd_ids
    ]
    rows.append(("EMP5", None, None, None, None, None, None, None, None, Decimal("0.00"), "Low Risk"))
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    out = tempfile.mkdtemp(prefix="emberlens-csv-")
    csv_files.write_csv(df, f"{out}/export", order_by=["employee_id"])
    back = csv_files.read_csv(spark, f"{out}/export", CLEAN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_ordered_export_splits_a_hot_key(spark):
    # Made-up rows: one id holds most rows, all identical copies.
    rows = [("HOT", 1)] * 3000 + [(f"E{i:04d}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "employee_id string, n int")
    out = tempfile.mkdtemp(prefix="emberlens-hot-")
    # Small data would be coalesced into one partition; keep the range split visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        csv_files.write_csv(df.repartition(8), f"{out}/export", order_by=["employee_id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    import glob

    parts = sorted(glob.glob(f"{out}/export/part-*.csv"))
    assert len(parts) > 1
    hot_files = [p for p in parts if "HOT" in open(p).read()]
    assert len(hot_files) > 1
    ids = []
    for p in parts:
        with open(p) as fh:
            ids += [line.split(",")[0] for line in fh.read().splitlines()[1:]]
    assert ids == sorted(ids) and len(ids) == 3100
