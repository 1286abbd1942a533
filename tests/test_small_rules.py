"""Rules for texts, medians and reports on tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from driftwatch.functions.parsing import is_bad_cell, number_or_nan, parse_decimal, parse_survey_date, reading_time
from driftwatch.operators.datasets import ProfileData
from driftwatch.operators.validation import predicted_vs_actual
from driftwatch.profiles import BASIC
from tests.builders import build_tables


def test_a_final_line_break_is_not_part_of_a_value(spark):
    cells = spark.createDataFrame([("5",), ("5\n",), ("2025-01-02 03:04:05\n",), ("01/02/2025 03:04\n",), ("2025-01-02\n",)], "c string")
    c = F.col("c")
    found = cells.select(parse_decimal(c), is_bad_cell(c), F.isnan(number_or_nan(c)), reading_time(c)["status"]).collect()
    assert [tuple(r) for r in found] == [(5.0, False, False, "bad")] + [(None, True, True, "bad")] * 4
    # Survey cells are trimmed before they are read.
    assert cells.select(parse_survey_date(c)).collect()[4][0] == dt.date(2025, 1, 2)


def _tables(spark):
    days = [f"2024-11-{d:02d}" for d in range(1, 8)]
    logger = "\n".join(["timestamp,0 m,1 m", *(f"{day} 20:00:00,{i},{'' if i in (1, 4) else i * i}" for i, day in enumerate(days))])
    dates = ",,".join(f"11/{d}/2024" for d in range(1, 8))
    sheet = f"Area,Name,ID,Notes,{dates}\nA,Ridge,7,,10,,20,,30,,40,,50,,60,,70\nB,Creek,8,,1,,2,,3,,,,,,,,"
    return build_tables(spark, "c1", {"b_8.csv": logger, "a_7.csv": logger}, sheet)


def test_gaps_are_filled_with_medians_and_training_rows_are_counted_and_previewed(spark):
    data = ProfileData(_tables(spark), BASIC)
    filled = data.imputed_training_features.where("feature = '1 m_mean'").collect()
    # Site 7 has 0, 4, 9, 25 and 36 and two gaps, site 8 has 0 and 4 and one gap.
    assert sorted(r.value for r in filled) == [0, 0, 4, 4, 4, 4, 4, 9, 25, 36]
    summary = data.training_summary.first()
    assert (summary.n_rows, summary.n_sites) == (10, 2)
    preview = data.training_preview(8).orderBy("rank").collect()
    assert [(r.source_file, r.date.day) for r in preview] == [("a_7.csv", d) for d in range(1, 8)] + [("b_8.csv", 1)]
    data.release()


def test_predicted_against_actual_has_common_bounds(spark):
    rows = [("c1", 5.0, 7.0), ("c1", 9.0, 2.0), ("c2", 1.0, 1.0)]
    found = predicted_vs_actual(spark.createDataFrame(rows, "campaign string, true_snow_depth_cm double, cv_predicted_cm double")).collect()
    assert sorted(map(tuple, found)) == [("c1", 5.0, 7.0, 2.0, 9.0), ("c1", 9.0, 2.0, 2.0, 9.0), ("c2", 1.0, 1.0, 1.0, 1.0)]
