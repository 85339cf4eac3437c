"""Time helpers that do not depend on the session time zone.

The business day is a local calendar day (Hong Kong by default) while stored
instants are UTC.  These helpers take the zone as an argument and compute
local dates and midnights on the JVM side.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Hong_Kong"

# Device clocks can be wildly wrong; epoch milliseconds outside this range
# (years 0001 to 9999) cannot be represented as a timestamp at all.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def local_date(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))
    return F.to_date(wall)


def local_hour(ts: Column, tz: str = "UTC") -> Column:
    """Start of the hour of ``ts`` in zone ``tz``, as an instant."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))
    hour = F.date_trunc("hour", wall)
    return F.convert_timezone(F.lit(tz), F.current_timezone(), hour).cast("timestamp")


def local_midnight(day: Column, tz: str = BUSINESS_TZ) -> Column:
    """Instant of 00:00 in zone ``tz`` on date ``day``."""
    wall = F.to_timestamp_ntz(day.cast("string"))
    return F.convert_timezone(F.lit(tz), F.current_timezone(), wall).cast("timestamp")


def parse_instant(value) -> dt.datetime | None:
    """Parse an ISO-8601 text (``Z`` or an offset) or a datetime into an aware UTC datetime."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        parsed = value
    else:
        text = str(value).strip().replace("Z", "+00:00")
        parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def today_midnight(as_of, tz: str = BUSINESS_TZ) -> dt.datetime:
    """00:00 local time of ``as_of``'s local date, as an aware UTC datetime."""
    instant = parse_instant(as_of)
    zone = ZoneInfo(tz)
    local = instant.astimezone(zone)
    midnight = dt.datetime(local.year, local.month, local.day, tzinfo=zone)
    return midnight.astimezone(dt.timezone.utc)


def local_day_of(as_of, tz: str = BUSINESS_TZ) -> dt.date:
    return parse_instant(as_of).astimezone(ZoneInfo(tz)).date()


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Timestamp for epoch milliseconds; null outside the representable range."""
    ok = ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    return F.when(ok, F.timestamp_millis(ms))


def truncate_seconds(ts: Column) -> Column:
    """Drop the fraction of a second (floor, also before 1970)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))
