"""Small hand-built logger and survey tables for golden-case tests."""

from __future__ import annotations

import datetime as dt

from driftwatch.sources.tables import SensorTables

FILES_SCHEMA = "path string, campaign string, header array<string>, size_bytes bigint, modified_at timestamp"
LINES_SCHEMA = "path string, line_no int, cells array<string>"
SURVEY_SCHEMA = "campaign string, line_no int, cells array<string>"
REFERENCE_SCHEMA = "campaign string, obs_date date, depth_in double"


def csv_rows(text: str) -> list[list[str]]:
    return [line.split(",") for line in text.strip().splitlines()]


def build_tables(spark, campaign: str, sensor_files: dict[str, str], sheet: str | None,
                 reference: list[tuple[str, float]] = (), aux_csv: str | None = None) -> SensorTables:
    """``sensor_files`` maps a file name to its CSV text (header line first)."""
    files, lines = [], []
    landed = dt.datetime(2025, 4, 1)
    entries = {f"{campaign}/sensor_csvs/{name}": text for name, text in sensor_files.items()}
    if aux_csv is not None:
        entries[f"{campaign}/2024.csv"] = aux_csv
    for path, text in entries.items():
        rows = csv_rows(text) if text.strip() else []
        header = rows[0] if rows else None
        files.append((path, campaign, header, len(text), landed))
        lines += [(path, i, r) for i, r in enumerate(rows[1:], start=1)]
    survey = [(campaign, i, r) for i, r in enumerate(csv_rows(sheet))] if sheet else []
    refs = [(campaign, dt.date.fromisoformat(d), v) for d, v in reference]
    return SensorTables(
        files=spark.createDataFrame(files, FILES_SCHEMA),
        lines=spark.createDataFrame(lines, LINES_SCHEMA),
        survey=spark.createDataFrame(survey, SURVEY_SCHEMA),
        reference=spark.createDataFrame(refs, REFERENCE_SCHEMA),
    )


# A logger crossing the end of daylight saving, with a missing reading and
# probes out of height order (2 m must sort before 10 m).
SITE_101 = """
timestamp,0 m,10 m,2 m,battery
2024-11-03 07:30:00,-1,-6,-3,12.1
2024-11-03 08:30:00,-2,-8,-4,12.1
2024-11-03 20:00:00,-4,-10,,12.0
2024-11-04 08:30:00,0,-12,-6,12.0
2024-11-04 09:30:00,-1,-5,-2,12.0
"""

# A survey sheet: padded and zero-padded keys, a repeated key, a first line without depths.
SHEET = """
Area,Name,ID,Notes,11/2/2024,,11/3/2024,,11/4/2024,,TBD,,11/6/2024,,11/7/2024,,11/8/2024
A,Ridge, 101 ,,10,9,12.5,11,trace,,99,,,,20,,0
A,Ridge again,101,,1,,1,,1,,1,,1,,1,,1
B,Creek,007,,5,,,,,,,,,,,,
C,Flat,300,,,,,,,,,,,,,,
C,Flat again,300,,8,,,,,,,,,,,,
"""
