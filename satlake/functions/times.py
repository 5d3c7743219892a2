"""Block header times as UTC timestamps and text.

Header time is unsigned 32-bit seconds since 1970-01-01 UTC.  The timestamp is
built as zoneless epoch plus an interval, so the session time zone never
changes a value, daylight-saving gaps included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_timestamp(seconds, time_mode: str = "utc") -> Column:
    """Epoch seconds to a ``timestamp_ntz`` holding UTC.

    ``time_mode="doubled"`` reproduces the time column of older exports of this
    ledger format, which added the time of day twice: ``t + t mod 86400``.
    """
    t = _col(seconds).cast("long")
    if time_mode == "doubled":
        t = t + F.pmod(t, F.lit(86400))
    elif time_mode != "utc":
        raise ValueError(f"unknown time_mode {time_mode!r}")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=t)


def iso_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a zoneless whole-second timestamp.

    Built from the timestamp's own text: ``date_format`` would shift a time
    that falls in a daylight-saving gap of the session zone.
    """
    return F.replace(_col(ts).cast("string"), F.lit(" "), F.lit("T"))


def day_text(ts) -> Column:
    """``dd-MM-yyyy`` text of a zoneless timestamp's date."""
    d = F.to_date(_col(ts))
    return F.concat_ws("-", F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
                       F.lpad(F.month(d).cast("string"), 2, "0"),
                       F.lpad(F.year(d).cast("string"), 4, "0"))


def with_block_time(df, seconds_col: str = "time_seconds", time_mode: str = "utc",
                    prefix: str = "block_") -> "DataFrame":
    """Add ``{prefix}time``, ``iso_text`` and ``day_text`` columns for a seconds column."""
    ts = seconds_to_timestamp(seconds_col, time_mode)
    return (df.withColumn(f"{prefix}time", ts)
            .withColumn("iso_text", iso_text(f"{prefix}time"))
            .withColumn("day_text", day_text(f"{prefix}time")))
