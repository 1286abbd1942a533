"""Streams over small tables: late rejection, files without lines, stops in between, and rows left alone."""

from pyspark.sql import functions as F

from driftwatch.operators.datasets import ProfileData
from driftwatch.operators.readings import daily_summary, merge_summaries
from driftwatch.sources.tables import SensorTables
from tests.builders import build_tables
from tests.compare import _close, normalise

GOOD = "timestamp,0 m,1 m\n2024-11-03 20:00:00,-1,-2\n2024-11-04 20:00:00,-2,-3\n2024-11-04 21:00:00,-5,NA"
# The last reading is deliberately corrupted, which rejects the whole file.
BAD = GOOD + "\n2024-11-05 20:00:00,ERR,-3"
SHEET = "Area,Name,ID,Notes,11/3/2024,,11/4/2024,,TBD,,TBD,,TBD,,TBD,,TBD\nA,Ridge,7,,10,,12,,,,,,,,,,,"


def _both(a: SensorTables, b: SensorTables) -> SensorTables:
    return SensorTables(*[getattr(a, t).unionByName(getattr(b, t)) for t in ("files", "lines", "survey", "reference")])


def _same(found, expected):
    expected = normalise([tuple(r) for r in expected.collect()])
    return len(found) == len(expected) and all(_close(a, b) for a, b in zip(found, expected))


def test_summaries_of_parts_merge_to_that_of_all_lines(spark):
    lines = "\n".join(f"2024-11-0{1 + i % 3} 1{i % 10}:00:00,{i * 7 % 11}.5,{'NA' if i % 4 == 0 else -i},{'OVR' if i == 9 else i}" for i in range(40))
    tables = build_tables(spark, "c1", {"site_7.csv": "timestamp,0 m,2 m,1 m\n" + lines}, SHEET)
    catalog = ProfileData(tables).catalog
    parts = [daily_summary(catalog, tables.lines.where(F.col("line_no") % 3 == k)) for k in range(3)]
    merged = merge_summaries(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert _same(normalise([tuple(r) for r in merged.collect()]), daily_summary(catalog, tables.lines))
