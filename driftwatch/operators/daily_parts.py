"""Daily statistics of blocks of lines, the parts that the daily roll-up merges.

Spark hands a task's lines over in Arrow batches.  All cells of a batch are
handled by array operations, so the work per line does not depend on how lines
are ordered; only texts that differ within the batch are read as numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from driftwatch.functions.parsing import cell_numbers, local_times

PARTS_SCHEMA = (
    "path string, day date, place int, n_rows long, n_values long, t_mean double, t_min double, t_max double, t_var double, "
    "n_bad long, n_missing long, n_ts_bad long, first_local timestamp_ntz, last_local timestamp_ntz"
)

# The places of a file's probes and probe pairs in its lines.
PLACES = ("probe_at", "lower_at", "upper_at")

# Lines whose statistics are added up together: enough that few days of a file are cut in parts.
LINES_AT_ONCE = 40_000


def _entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a column of lists of places, the line of each, and the number of entries per line."""
    length = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), length), length


def _starts(length: np.ndarray) -> np.ndarray:
    return np.cumsum(length) - length


def _probe_numbers(cells: pa.Array, place: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers at the given places of lines, NaN where there is none, and whether the text there is bad."""
    length = cells.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    at = pa.array(_starts(length)[line] + place, mask=place >= length[line])
    texts = cells.flatten().take(at).dictionary_encode()
    # The last entry is for lines that end before the cell.
    numbers, bad = (np.append(v, end) for v, end in zip(cell_numbers(texts.dictionary), (np.nan, False)))
    which = texts.indices.fill_null(len(texts.dictionary)).to_numpy(zero_copy_only=False)
    return numbers[which], bad[which]


def _part(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per file, day and measure of the batch."""
    path, day = batch["path"].dictionary_encode(), batch["day"].dictionary_encode()
    days = day.indices.fill_null(len(day.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)
    keys = path.indices.to_numpy(zero_copy_only=False) * (len(day.dictionary) + 1) + days
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)

    # A line has one measure for itself, then its probes, then its probe pairs.
    place, line, n_probes = _entries(batch["probe_at"])
    value, bad = _probe_numbers(batch["cells"], place, line)
    (lower, pair_line, n_pairs), upper = _entries(batch["lower_at"]), _entries(batch["upper_at"])[0]
    probe_start = _starts(n_probes)
    difference = value[probe_start[pair_line] + upper] - value[probe_start[pair_line] + lower]

    width = (1 + n_probes + n_pairs)[first]
    start, n = _starts(width), int(width.sum())
    measure = start[group[line]] + 1 + np.arange(len(line)) - probe_start[line]
    pair = start[group[pair_line]] + 1 + n_probes[pair_line] + np.arange(len(pair_line)) - _starts(n_pairs)[pair_line]
    n_bad = np.bincount(measure[bad], minlength=n)
    n_cells = np.bincount(measure, minlength=n)
    n_known = np.bincount(measure[~np.isnan(value)], minlength=n)

    at, x = np.concatenate([measure, pair]), np.concatenate([value, difference])
    at, x = at[~np.isnan(x)], x[~np.isnan(x)]
    n_values = np.bincount(at, minlength=n)
    low, high = np.full(n, np.inf), np.full(n, -np.inf)
    np.minimum.at(low, at, x)
    np.maximum.at(high, at, x)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.bincount(at, weights=x, minlength=n) / n_values
        variance = np.bincount(at, weights=(x - mean[at]) ** 2, minlength=n) / (n_values - 1)

    of = np.repeat(np.arange(len(first)), width)
    times = batch["day_time"].to_numpy(zero_copy_only=False).astype("datetime64[us]")
    earliest, latest = times[first], times[first]
    np.minimum.at(earliest, group, times)
    np.maximum.at(latest, group, times)
    ts_bad = batch["ts_bad"].to_numpy(zero_copy_only=False).astype(bool)
    rows = pa.array(first[of])
    return pa.RecordBatch.from_pydict({
        "path": batch["path"].take(rows), "day": batch["day"].take(rows),
        "place": pa.array((np.arange(n) - start[of]).astype(np.int32)),
        "n_rows": np.bincount(group)[of], "n_values": n_values,
        "t_mean": pa.array(mean, mask=n_values == 0), "t_min": pa.array(low, mask=n_values == 0),
        "t_max": pa.array(high, mask=n_values == 0), "t_var": pa.array(variance, mask=n_values < 2),
        "n_bad": n_bad, "n_missing": n_cells - n_known - n_bad,
        "n_ts_bad": np.bincount(group[ts_bad], minlength=len(first))[of],
        "first_local": pa.array(earliest[of]), "last_local": pa.array(latest[of]),
    })


def in_large_batches(batches: Iterable[pa.RecordBatch], n_lines: int = LINES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same lines in the same order, at least ``n_lines`` in every batch but the last."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= n_lines:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def with_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the ``PLACES`` of their file, which come as one JSON text in ``places``.

    A text is much cheaper to send along with every line than three lists.
    """
    for batch in batches:
        texts = batch["places"].dictionary_encode()
        files = [json.loads(text) for text in texts.dictionary.to_pylist()]
        columns = dict(zip(batch.schema.names, batch.columns))
        for name in PLACES:
            columns[name] = pa.array([f.get(name) for f in files], pa.list_(pa.int32())).take(texts.indices)
        del columns["places"]
        yield pa.RecordBatch.from_pydict(columns)


def at_local_time(batches: Iterable[pa.RecordBatch], zone: str, local_days: bool) -> Iterator[pa.RecordBatch]:
    """Lines whose ``day_time`` is in UTC, with their time in ``zone`` and, with ``local_days``, its day as ``day``."""
    for batch in batches:
        times = local_times(batch["day_time"].to_numpy(zero_copy_only=False).astype("datetime64[us]"), zone)
        columns = dict(zip(batch.schema.names, batch.columns)) | {"day_time": pa.array(times)}
        if local_days:
            columns["day"] = pa.array(times.astype("datetime64[D]"))
        yield pa.RecordBatch.from_pydict(columns)


def daily_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics in ``PARTS_SCHEMA`` of lines given as Arrow batches.

    A line has ``path``, ``day``, ``day_time`` (its local time), ``ts_bad``, ``cells``, ``probe_at``
    (the places of its probes' cells) and ``lower_at`` and ``upper_at`` (the probes of each pair).
    """
    for batch in batches:
        if batch.num_rows:
            yield _part(batch)
