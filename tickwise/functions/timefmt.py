"""Date and instant parsing, local clocks and trading calendars.

Expressions here never depend on the Spark session time zone: zones are always
named explicitly, so results are the same on any cluster configuration.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Europe/Skopje"
EXCHANGE_TZ = "America/New_York"

# ISO-8601 zone designator at the end of a date-time text: Z, +hh, +hhmm or +hh:mm
_ZONE_SUFFIX = r"[T ][0-9:.,]+([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"


def leading_date(text: Column) -> Column:
    """The leading ``yyyy-MM-dd`` of a text when it is a real calendar date, else null."""
    head = F.substring(text, 1, 10)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        F.call_function("try_to_date", head, F.lit("yyyy-MM-dd")),
    )


def parse_instant(text: Column, tz: str = LOCAL_TZ) -> Column:
    """Read an ISO-8601 instant; a text without offset is wall-clock time in ``tz``.

    Unreadable or null text, and a time without a date, give null; nothing raises.
    """
    with_zone = text.try_cast("timestamp")
    # read the wall clock as if it were UTC, then shift it from ``tz`` to UTC
    wall_as_utc = F.concat(text, F.lit("Z")).try_cast("timestamp")
    instant = F.when(text.rlike(_ZONE_SUFFIX), with_zone).otherwise(F.to_utc_timestamp(wall_as_utc, tz))
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), instant)


def local_clock(ts: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(None, F.lit(tz), ts)


def time_of_day(ts: Column, tz: str) -> Column:
    """Local time of day in ``tz`` as fixed-width text ``HH:mm:ss.SSSSSS`` (sortable)."""
    return F.date_format(local_clock(ts, tz), "HH:mm:ss.SSSSSS")


def local_midnight(d: Column, tz: str = LOCAL_TZ) -> Column:
    """The instant of local midnight of date ``d`` in ``tz``."""
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit(tz))


def day_bounds(as_of: date, tz: str = LOCAL_TZ) -> tuple[datetime, datetime]:
    """UTC instants [start, end) of the local day ``as_of`` in ``tz``."""
    zone = ZoneInfo(tz)
    start = datetime.combine(as_of, time(0), zone).astimezone(timezone.utc)
    end = datetime.combine(as_of + timedelta(days=1), time(0), zone).astimezone(timezone.utc)
    return start, end


def local_date_of(now: datetime, tz: str = LOCAL_TZ) -> date:
    """The local calendar date of an aware instant in ``tz``."""
    return now.astimezone(ZoneInfo(tz)).date()


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` from the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def nth_weekday_after(d: Column, k: Column) -> Column:
    """The k-th Monday-to-Friday date strictly after ``d`` (k >= 1, no holidays)."""
    w = F.weekday(d)  # 0 = Monday ... 6 = Sunday
    shift = k + F.lit(2) * F.floor((F.least(w, F.lit(4)) + k) / F.lit(5)) - F.greatest(w - F.lit(4), F.lit(0))
    return F.date_add(d, shift.cast("int"))
