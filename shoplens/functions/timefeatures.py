"""Calendar parts and elapsed time on zone-free timestamps.

All parts are read from the timestamp as written. Weekdays count from
Monday = 0. Elapsed days are whole 24-hour periods, not midnights crossed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = {
    "hour": lambda c: F.hour(c),
    "weekday": lambda c: F.weekday(c),
    "month": lambda c: F.month(c),
    "date": lambda c: F.to_date(c),
}


def add_time_parts(df: DataFrame, time_col: str = "created_at", prefix: str = "order",
                   parts: Sequence[str] = ("hour", "weekday", "month", "date")) -> DataFrame:
    """Add ``{prefix}_{part}`` columns; a null time gives null parts."""
    cols = {}
    for part in parts:
        expr = PARTS[part](F.col(time_col))
        cols[f"{prefix}_{part}"] = expr if part == "date" else expr.cast("int")
    return df.withColumns(cols)


def elapsed_days(earlier: Column, later: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down.

    Computed on the microsecond difference, so calendar days of unequal
    length (daylight-saving shifts) never enter.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
