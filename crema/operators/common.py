"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast on our say-so.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unmarked and Spark picks a shuffle join (adaptive execution may
    still broadcast it if its measured size is small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def day_start(day: dt.date, offset_days: int = 0) -> Column:
    """Midnight of ``day + offset_days`` as a TIMESTAMP_NTZ literal.

    Comparing the raw timestamp column with this literal lets the filter reach
    the Parquet scan.
    """
    d = day + dt.timedelta(days=offset_days)
    return ntz_lit(dt.datetime(d.year, d.month, d.day))


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal. Built from text, so the session time zone plays no part."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(day: dt.date, offset_days: int = 0) -> Column:
    return F.lit(day + dt.timedelta(days=offset_days))


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier).

    Each time is taken to its whole second and the two are subtracted, on the
    calendar fields of the TIMESTAMP_NTZ values, so no time zone (and no
    daylight-saving gap) plays a part.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86400 + (_second_of_day(end) - _second_of_day(start)).cast("bigint")




_WIDE = "decimal(38,0)"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, as decimal(38,0).

    Built from calendar fields, so no time zone plays a part.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast(_WIDE)
    within = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(38,6)") + F.date_part(
        F.lit("SECOND"), ts
    ).cast("decimal(38,6)")
    return (days * F.lit(86_400_000_000).cast(_WIDE) + within * F.lit(1_000_000)).cast(_WIDE)


def latest_first_key(first: Column, second: Column) -> Column:
    """One exact ordering key for "greatest ``first``, then greatest ``second``".

    ``epoch_micros(first) * 10^17 + epoch_micros(second) + 5 * 10^16`` fits in
    decimal(38,0) for years 385 to 3550, and a fixed-width key lets ``max_by``
    run as a hash aggregate (a struct key would force a sort-based one).
    """
    return (
        epoch_micros(first) * F.lit(10**17).cast(_WIDE) + epoch_micros(second) + F.lit(5 * 10**16).cast(_WIDE)
    ).cast(_WIDE)
