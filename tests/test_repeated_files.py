"""Files sent in again are recognised by their lines, whatever their names."""

from driftwatch.operators import repeats

FILES = "campaign string, path string, is_upload boolean, header array<string>, arrived_at int"
LINES = "path string, is_upload boolean, line_no int, cells array<string>"


def _statuses(spark, files):
    """``files``: path -> (arrival, header, first cells of its lines)."""
    listed = [("c", path, False, header, at) for path, (at, header, _) in files.items()]
    lines = [(path, False, i, [cell, None]) for path, (_, _, cells) in files.items() for i, cell in enumerate(cells, 1)]
    found = repeats.repeated_files(spark.createDataFrame(listed, FILES), spark.createDataFrame(lines, LINES))
    return {r.path: (r.status, r.match_path, r.n_lines) for r in found.collect()}


def test_each_way_to_repeat_a_file(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LINE_BLOCK", 2)  # several blocks in small files
    got = _statuses(spark, {
        "a": (1, ["t"], "pqrst"),
        "b": (2, ["t"], "pqrst"),
        "c": (3, ["t"], "pqr"),
        "d": (4, ["t"], "pqrstuv"),
        "e": (5, ["t"], "pqr"),  # equals c, which is only a part of a
        "f": (6, ["T"], "pqrst"),  # another header
        "g": (7, ["t"], "pqxst"),  # one cell changed
        "h": (8, ["t"], ""),
        "i": (9, None, "pq"),
        "k": (9, None, "pq"),  # same instant: the smaller path came first
        "l": (10, ["t"], "qrst"),  # the same cells at other positions
    })
    assert got == {
        "a": ("new", None, 5), "b": ("copy", "a", 5), "c": ("part", "a", 3), "d": ("longer", "a", 7),
        "e": ("copy", "c", 3), "f": ("new", None, 5), "g": ("new", None, 5), "h": ("empty", None, 0),
        "i": ("new", None, 2), "k": ("copy", "i", 2), "l": ("new", None, 4),
    }


def test_longer_names_the_earliest_file(spark):
    got = _statuses(spark, {"long": (2, ["t"], "pqr"), "mid": (1, ["t"], "pq"), "short": (0, ["t"], "p"), "full": (3, ["t"], "pqrs")})
    assert got["full"] == ("longer", "short", 4) and got["mid"] == ("longer", "short", 2)


def test_no_files(spark):
    assert _statuses(spark, {"only": (1, ["t"], "")}) == {"only": ("empty", None, 0)}
