"""Date and time parsing for the landed exports and the live feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.config import SERVICE_TIME_ZONE
from transitlens.functions.text import col_of, strip_bom

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(\z| 00:00:00$)"
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_CLOCK = r"[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"


def parse_service_date(c: Column | str) -> Column:
    """Service date from ``YYYY-MM-DD``, ``YYYY-MM-DD 00:00:00`` or ``M/D/YYYY``; anything else is null."""
    s = strip_bom(c)
    # A cast reads a date many times faster than a parser with a pattern; the patterns here keep out what else it reads.
    iso = F.when(s.rlike(_ISO_DATE), F.substring(s, 1, 10)).when(s.rlike(_US_DATE), F.regexp_replace(s, _US_DATE, "$3-$1-$2"))
    return iso.try_cast("date")


def clock_seconds(c: Column | str) -> Column:
    """Seconds after midnight of the ``HH:MM:SS`` that follows ``T`` or a blank; the date part is ignored."""
    clock = F.regexp_extract(col_of(c), _CLOCK, 1)  # empty without a match, and so are its parts, which then become null
    h, m, sec = (F.substring(clock, start, 2).try_cast("int") for start in (1, 4, 7))
    return h * 3600 + m * 60 + sec


def on_service_date(service_date: Column | str, seconds: Column | str) -> Column:
    """Wall-clock timestamp (no zone) of a time of day placed on the service date."""
    return F.timestamp_add("SECOND", col_of(seconds), col_of(service_date).cast("timestamp_ntz"))


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall clock of an instant, independent of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(col_of(instant)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def local_wall_clock(instant: Column | str, zone: str = SERVICE_TIME_ZONE) -> Column:
    """An instant as wall-clock time (no zone) in the service time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset as an instant; unparseable text is null."""
    return col_of(c).try_cast("timestamp")


_TIMED = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}"
_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})\s*$"


def parse_local_time(c: Column | str, zone: str = SERVICE_TIME_ZONE) -> Column:
    """ISO-8601 text as wall-clock time in ``zone``: text with an offset or ``Z`` is an instant, other text already local.

    Text without a date and a time of day, or with impossible ones, is null.
    """
    s = F.trim(col_of(c))
    instant = local_wall_clock(s.try_cast("timestamp"), zone)
    return F.when(s.rlike(_TIMED), F.when(s.rlike(_OFFSET), instant).otherwise(s.try_cast("timestamp_ntz")))
