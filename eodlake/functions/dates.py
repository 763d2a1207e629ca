"""Date and timestamp expressions that are independent of the session time zone."""

import zoneinfo
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_make_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

UNDATED = "undated"

# Maps the provider's weekly and monthly interval codes to calendar units.
PERIODS = {"1wk": "week", "1mo": "month"}

_DAY_SECONDS = 86_400
_DAY_MILLIS = 1000 * _DAY_SECONDS
_EPOCH = date(1970, 1, 1)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / _DAY_SECONDS).cast("int"))


def local_day(instant: Column | str, time_zone: Column) -> Column:
    """Return the date of a timestamp in ``time_zone``, using the daylight saving rules in effect at that time."""
    return utc_day(from_utc_timestamp(instant, time_zone))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_millis(day_to_millis(day))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def period_starts(day: Column | str = "date") -> Column:
    """Map each interval in ``PERIODS`` to the start date of the period containing ``day``. Weeks start on Monday."""
    return map_from_arrays(
        lit(list(PERIODS)), array(*(trunc(day, unit) for unit in PERIODS.values()))
    )


def cut_to_millis(instant: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(instant))


def day_to_millis(day: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(day).cast("bigint") * _DAY_MILLIS


def day_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if outside the years 1 to 9999."""
    epoch_days = floor(millis / _DAY_MILLIS)
    in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(epoch_days.try_cast("int")))


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast would also accept ``2015-3``."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset, in extended or basic format, returning null if invalid."""
    pattern = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
    normalized = replace(
        regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6.$7$8"), lit(":."), lit(":00.")
    )
    return when(text.rlike(pattern), normalized.try_cast("timestamp"))


def load_stamp(instant: Column | str) -> Column:
    """A run's instant as ``2015-12-14T06:01:02.123456+00:00``, without a fraction that is zero."""
    seconds = pmod(unix_seconds(instant), lit(_DAY_SECONDS))
    micros = pmod(unix_micros(instant), lit(1_000_000))
    return concat(
        utc_day(instant).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor(seconds / 3600),
            floor(seconds / 60) % 60,
            seconds % 60,
        ),
        when(micros > 0, format_string(".%06d", micros)).otherwise(""),
        lit("+00:00"),
    )


def extract_load_day(load_ts: Column | str = "load_ts") -> Column:
    """Extract the date part of a load timestamp as an unvalidated string."""
    return substring(load_ts, 1, 10)


def load_day_partition(load_ts: Column | str = "load_ts") -> Column:
    """Return a load timestamp's date if valid, else ``UNDATED``, giving at most one partition per calendar day."""
    day = extract_load_day(load_ts)
    return when(iso_date(day).isNotNull(), day).otherwise(UNDATED)


def is_zone_name(text: Column) -> Column:
    """Check whether ``text`` exactly matches an IANA time zone name that the JVM supports."""
    zone_names = ",".join(sorted(zoneinfo.available_timezones()))
    sample_ts_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return (find_in_set(text, lit(zone_names)) > 0) & try_make_timestamp(
        *sample_ts_parts, text
    ).isNotNull()
