"""Time handling that does not depend on the session time zone.

Trip times travel as text in UTC.  A valid spelling is ``yyyy-MM-dd HH:mm:ss``
with a space or ``T`` before the time and an optional fraction of seconds,
after trimming spaces, and it must name a real calendar instant.  Instants are
built with ``try_make_timestamp(..., 'UTC')`` and cut with integer arithmetic
on epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "ten_minutes": 600_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """UTC instant of a trip time string, or null when it is not valid."""
    t = F.trim(_col(text))
    sec = F.substring(t, 18, 2)
    frac = F.substring(t, 20, 7)  # "." and at most six digits: microseconds
    seconds = F.concat(sec, frac).try_cast("decimal(8,6)")
    ts = F.call_function(
        "try_make_timestamp",
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        F.substring(t, 12, 2).try_cast("int"),
        F.substring(t, 15, 2).try_cast("int"),
        seconds,
        F.lit("UTC"),
    )
    # make_timestamp rolls second 60 into the next minute; a real time never has it.
    return F.when(t.rlike(TIME_SHAPE) & (sec.try_cast("int") < 60), ts)




def floor_to(ts: Column | str, grain: str) -> Column:
    """Cut an instant down to a multiple of ``grain`` since the epoch (UTC)."""
    step = MICROS[grain]
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    us = F.unix_micros(_col(ts))
    days = ((us - F.pmod(us, F.lit(MICROS["day"]))) / F.lit(MICROS["day"])).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    us = F.unix_micros(_col(ts))
    return (F.pmod(us, F.lit(MICROS["day"])) / F.lit(MICROS["hour"])).cast("int")


def cut(ts: Column | str, grain: str | None) -> Column:
    """Cut an instant to a cube grain: None keeps it, else minute, hour or day."""
    if grain is None:
        return _col(ts)
    return floor_to(ts, grain)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
