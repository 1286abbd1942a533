"""Repeated lines of logger files, and how the lines are dealt over tasks."""

from driftwatch.operators import readings

FILES = "path string, campaign string, header array<string>"
LINES = "path string, line_no int, cells array<string>"


def _tables(spark):
    files = spark.createDataFrame([(f"c/sensor_csvs/site_{k}.csv", "c", ["timestamp", "0 m"]) for k in (1, 2)], FILES)
    cells = [["t1", "1"], ["t1", "1"], ["t1", "1.0"], ["t1", None], ["t1", None], ["t1"]]
    lines = [("c/sensor_csvs/site_1.csv", n, c) for n, c in enumerate(cells, 1)] + [("c/sensor_csvs/site_2.csv", 1, ["t1", "1"])]
    return files, spark.createDataFrame(lines, LINES)


def test_lines_are_equal_cell_by_cell(spark):
    found = readings.duplicate_lines(*_tables(spark)).collect()
    assert [tuple(r) for r in found] == [("c", "c/sensor_csvs/site_1.csv", 6, 4, 2)]


def test_more_lines_are_dealt_into_more_parts(spark):
    files, lines = _tables(spark)
    for splits in (4, 40):
        plan = readings.duplicate_lines(files, lines.repartition(splits))._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression [path#" in plan and f"], {splits * readings.PARTS_PER_SPLIT}" in plan
