"""Daily features, labels and audits on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from driftwatch.operators.datasets import ProfileData
from driftwatch.operators.survey import survey_labels
from driftwatch.profiles import BASIC, EXTENDED
from tests.builders import SHEET, SITE_101, build_tables


def _features(data):
    rows = data.features_long.collect()
    return {(r["date"].isoformat(), r["feature"]): r["value"] for r in rows}


def test_extended_features_cross_daylight_saving_end(spark):
    t = build_tables(spark, "c1", {"site_101.csv": SITE_101}, SHEET)
    f = _features(ProfileData(t, EXTENDED))
    assert sorted({d for d, _ in f}) == ["2024-11-02", "2024-11-03", "2024-11-04"]
    assert f[("2024-11-02", "0 m_mean")] == -1 and f[("2024-11-02", "0 m_var")] is None
    assert f[("2024-11-03", "0 m_mean")] == -2 and f[("2024-11-03", "0 m_min")] == -4
    assert f[("2024-11-03", "0 m_max")] == 0 and f[("2024-11-03", "0 m_var")] == 4
    assert f[("2024-11-03", "2 m_mean")] == -5
    assert f[("2024-11-02", "grad_0 m_to_2 m")] == -2 and f[("2024-11-02", "grad_2 m_to_10 m")] == -3
    assert f[("2024-11-03", "grad_0 m_to_2 m")] == -4 and f[("2024-11-03", "grad_2 m_to_10 m")] == -5
    assert f[("2024-11-04", "grad_0 m_to_2 m")] == -1 and f[("2024-11-04", "grad_2 m_to_10 m")] == -3
    # Three probes give 5 * 3 - 1 features per day.
    assert len([k for k in f if k[0] == "2024-11-03"]) == 14


def test_basic_features_use_clock_dates(spark):
    t = build_tables(spark, "c1", {"site_101.csv": SITE_101}, SHEET)
    f = _features(ProfileData(t, BASIC))
    assert sorted({d for d, _ in f}) == ["2024-11-03", "2024-11-04"]
    assert abs(f[("2024-11-03", "0 m_mean")] - (-7 / 3)) < 1e-12
    assert f[("2024-11-04", "0 m_mean")] == -0.5
    assert not any(name.startswith("grad_") or name.endswith("_var") for _, name in f)


def test_survey_labels_first_line_wins(spark):
    t = build_tables(spark, "c1", {}, SHEET)
    got = sorted((r["site_key"], r["date"].isoformat(), r["true_snow_depth_cm"]) for r in survey_labels(t.survey).collect())
    assert got == [
        ("007", "2024-11-02", 5.0),
        ("101", "2024-11-02", 10.0),
        ("101", "2024-11-03", 12.5),
        ("101", "2024-11-07", 20.0),
        ("101", "2024-11-08", 0.0),
    ]


def test_training_and_scoring_rows(spark):
    t = build_tables(spark, "c1", {"site_101.csv": SITE_101}, SHEET)
    ext, basic = ProfileData(t, EXTENDED), ProfileData(t, BASIC)
    assert ext.training_rows.count() == 2 and ext.scoring_rows.count() == 3
    assert basic.training_rows.count() == 1 and basic.scoring_rows.count() == 2


def test_audit_statuses(spark):
    bad_ts = SITE_101.replace("2024-11-04 09:30:00", "junk")
    bad_cell = SITE_101.replace(",-5,-2,", ",ERR,-2,")
    air = SITE_101.replace("10 m", "air m")
    no_ts = SITE_101.replace("timestamp", "TIMESTAMP")
    no_probe = SITE_101.replace(" m", "_m")
    files = {
        "logger.csv": SITE_101, "my site101.csv": SITE_101, "site_7.csv": SITE_101, "site_007.csv": SITE_101,
        "site_101_bt.csv": bad_ts, "site_101_bc.csv": bad_cell, "site_101_air.csv": air,
        "site_101_nt.csv": no_ts, "site_101_np.csv": no_probe, "site_101.csv.bak": SITE_101,
    }
    t = build_tables(spark, "c1", files, SHEET)
    ext = {r["source_file"]: r["status"] for r in ProfileData(t, EXTENDED).audit.collect()}
    basic = {r["source_file"]: r["status"] for r in ProfileData(t, BASIC).audit.collect()}
    assert "site_101.csv.bak" not in ext
    assert ext["logger.csv"] == "no_site_id" and ext["site_7.csv"] == "no_labels"
    assert ext["my site101.csv"] == "ok" and ext["site_007.csv"] == "ok"
    assert ext["site_101_bt.csv"] == "bad_timestamp" and basic["site_101_bt.csv"] == "ok"
    assert ext["site_101_bc.csv"] == "bad_probe_value" and basic["site_101_bc.csv"] == "ok"
    assert ext["site_101_air.csv"] == "bad_probe_name" and basic["site_101_air.csv"] == "ok"
    assert ext["site_101_nt.csv"] == basic["site_101_nt.csv"] == "no_timestamp_column"
    assert ext["site_101_np.csv"] == basic["site_101_np.csv"] == "no_probe_columns"
    # Clock dates of site_007 (2024-11-03/04) miss its only label date under basic rules.
    assert basic["site_007.csv"] == "no_overlap"


def test_exact_median_averages_middle_pair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert df.agg(F.median("v")).first()[0] == 2.5


def test_dates_parse_strictly(spark):
    from driftwatch.functions.parsing import parse_survey_date, reading_time

    df = spark.createDataFrame([("2025-02-30 25:61:00",), ("2024-11-02 23:30:00-08:00",), ("",), ("11/14/2024 15:00",)], "s string")
    t = reading_time(F.col("s"))
    got = df.select(t["status"], t["utc"], t["clock"]).collect()
    assert [r[0] for r in got] == ["bad", "ok", "missing", "ok"]
    assert got[1][1] == dt.datetime(2024, 11, 3, 7, 30) and got[1][2] == dt.datetime(2024, 11, 2, 23, 30)
    d = spark.createDataFrame([(" 1/9/2025 ",), ("2/30/2025",), ("TBD",)], "s string").select(parse_survey_date(F.col("s")))
    assert [r[0] for r in d.collect()] == [dt.date(2025, 1, 9), None, None]
