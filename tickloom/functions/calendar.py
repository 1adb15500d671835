"""Date and time expressions. All use epoch time, so they are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3600
_DAY = 24 * _HOUR
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))


def local_date(ts: Column, tz: Column) -> Column:
    """Return the date of ``ts`` in the IANA time zone ``tz``."""
    return utc_date(F.from_utc_timestamp(ts, tz))


def calendar_features(ts: Column, tz: Column) -> dict[str, Column]:
    """Return ``local_date``, ``hour`` (0 to 23) and ``day_of_week`` (Monday is 0) in the IANA time zone ``tz``."""
    local_ts = F.from_utc_timestamp(ts, tz)
    date = utc_date(local_ts)
    hour = F.pmod(F.unix_seconds(local_ts), F.lit(_DAY)) / _HOUR
    return {
        "local_date": date,
        "hour": hour.cast("int"),
        "day_of_week": F.weekday(date),
    }


def interval_start(ts: Column, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC-aligned interval."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval // timedelta(microseconds=1)))
    )


def months_before(ts: Column, months: int) -> Column:
    """Subtract calendar months, preserving the UTC time of day and clamping to the target month's last day."""
    date = utc_date(ts)
    days = F.datediff(date, F.add_months(date, -months))
    return F.timestamp_micros(F.unix_micros(ts) - days * (_DAY * 1_000_000))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a ``Z`` or an offset; return null for any other text."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
