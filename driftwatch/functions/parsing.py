"""Column expressions for reading logger and survey text.

All but ``cell_numbers`` and ``local_times`` are built-in Spark expressions (regex match, ``try_cast``,
``convert_timezone``), so they run inside whole-stage code generation with no
Python in the per-row path.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import lru_cache
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as "no reading", matched exactly and case-sensitively.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Accepted reading timestamps: ISO date and time with a space or ``T``, with an
# optional ``Z`` or ``+HH:MM``/``-HH:MM`` suffix; or month-first ``MM/DD/YYYY HH:MM``.
ISO_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"

# Accepted survey dates: ``M/D/YYYY`` (one or two digit month and day) or ``YYYY-MM-DD``.
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Header fields ending in this suffix are temperature probes named by height.
PROBE_SUFFIX = " m"
TIMESTAMP_FIELD = "timestamp"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal(c: Column) -> Column:
    """True when the text is a decimal number; False for null."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """The text as a double when it is a decimal number, else null."""
    return F.when(is_decimal(c), c.try_cast("double"))


def is_missing_cell(c: Column) -> Column:
    """A null cell or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_bad_cell(c: Column) -> Column:
    """Text that is neither a number nor a missing token (``ERR``, ``OVR``)."""
    return ~is_missing_cell(c) & ~is_decimal(c)


def number_or_nan(c: Column) -> Column:
    """A cell as a number: null for a missing one, NaN for text that is neither."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")).when(~is_missing_cell(c), F.lit(float("nan")))


def cell_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of cells, NaN where there is none, and which cells are bad, for tasks that work on Arrow batches."""
    decimal = pc.match_substring_regex(texts, DECIMAL_PATTERN)
    numbers = pc.if_else(decimal, texts, pa.scalar(None, texts.type)).cast(pa.float64())
    bad = pc.and_not(pc.invert(decimal), pc.is_in(texts, pa.array(MISSING_TOKENS, texts.type)))
    return numbers.fill_null(np.nan).to_numpy(), bad.fill_null(False).to_numpy(zero_copy_only=False)


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def site_key_from_name(name: Column) -> Column:
    """First maximal run of ASCII digits in a file name, leading zeros kept; null if none."""
    return F.nullif(F.regexp_extract(name, r"([0-9]+)", 1), F.lit(""))


def site_id_from_key(key: Column) -> Column:
    """The site key read as a base-10 integer."""
    return key.try_cast("bigint")


def probe_height(name: Column) -> Column:
    """Height in metres from the first whitespace-separated token of a probe name."""
    return parse_decimal(F.regexp_extract(name, r"^\s*(\S+)", 1))


def written_clock(text: Column) -> Column:
    """The written date and time of a reading, any zone suffix dropped; null for text that is no timestamp."""
    # Both forms have fixed field widths once matched, so fields are cut by position.
    iso = text.rlike(ISO_TIME_PATTERN)
    us = text.rlike(US_TIME_PATTERN)
    clock_text = F.when(iso, F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))).when(
        us,
        F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2),
                 F.lit(" "), F.substring(text, 12, 5), F.lit(":00")),
    )
    return clock_text.try_cast("timestamp_ntz")


def reading_time(text: Column, clock: Column | None = None) -> dict[str, Column]:
    """Parse a reading timestamp.

    Returns ``status`` (``ok``, ``missing`` for null or empty text, ``bad``
    otherwise, impossible dates included), ``clock`` (see ``written_clock``)
    and ``utc`` (the instant as UTC wall time; text without a suffix is UTC).
    A column that already holds the text's ``clock`` saves parsing it for each of them.
    """
    clock = written_clock(text) if clock is None else clock
    # Only the longer form has a suffix, which starts here.
    sign = F.substring(text, 20, 1)
    offset_minutes = F.when(
        clock.isNotNull() & sign.isin("+", "-"),
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(text, 21, 2).cast("int") * 60 + F.substring(text, 24, 2).cast("int")),
    ).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, clock)
    status = (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(clock.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    return {"status": status, "clock": clock, "utc": utc}


def to_local(utc: Column, zone: str) -> Column:
    """UTC wall time to wall time in ``zone``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Since 1970, zones change their offset from UTC at quarters of an hour only.
_QUARTER = 15 * 60
_EARLIEST, _LATEST = (np.datetime64(day, "s").astype(np.int64) for day in ("0001-01-02", "9999-12-30"))


@lru_cache(maxsize=1 << 16)
def _utc_offset(second: int, zone: str) -> int:
    """Seconds that ``zone`` is ahead of UTC at a second since 1970."""
    return int((EPOCH + timedelta(seconds=second)).astimezone(ZoneInfo(zone)).utcoffset().total_seconds())


def local_times(utc: np.ndarray, zone: str) -> np.ndarray:
    """``to_local`` of an array of times in microseconds, for tasks that work on Arrow batches."""
    local, known = utc.copy(), ~np.isnat(utc)
    second = np.clip(utc[known].astype("datetime64[s]").astype(np.int64), _EARLIEST, _LATEST)
    distinct, which = np.unique(np.where(second < 0, second, second // _QUARTER * _QUARTER), return_inverse=True)
    offsets = np.array([_utc_offset(s, zone) for s in distinct.tolist()], dtype="timedelta64[s]")
    local[known] += offsets[which]
    return local


def parse_survey_date(cell: Column) -> Column:
    """A survey sheet date, ``M/D/YYYY`` or ``YYYY-MM-DD`` after trimming; null otherwise."""
    t = strip_whitespace(cell)
    us_text = F.concat(
        F.regexp_extract(t, US_DATE_PATTERN, 3), F.lit("-"),
        F.lpad(F.regexp_extract(t, US_DATE_PATTERN, 1), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(t, US_DATE_PATTERN, 2), 2, "0"),
    )
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date")).when(
        t.rlike(US_DATE_PATTERN), us_text.try_cast("date")
    )
