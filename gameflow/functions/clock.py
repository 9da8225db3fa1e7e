"""UTC time arithmetic that gives the same answer whatever the session's time zone is."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. A datetime without a zone is taken to be in UTC."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))


def min_timestamp() -> Column:
    """A timestamp before every real one, for state that existed before a log began."""
    return F.expr("TIMESTAMP '0001-01-01 00:00:00Z'")


def is_within(ts: str, first_micros: int, last_micros: int | None = None) -> Column:
    """Whether the column ``ts`` lies in a closed period, in a form that a Parquet scan can use."""
    first, last = (
        F.timestamp_micros(F.lit(end)) for end in (first_micros, last_micros)
    )
    return F.col(ts) >= first if last_micros is None else F.col(ts).between(first, last)


def floor_to_multiple(value: Column, step: int) -> Column:
    """The greatest multiple of ``step`` that does not exceed the integer ``value``."""
    return value - F.pmod(value, F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY))


def utc_week(ts: Column | str) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def utc_hour(ts: Column | str) -> Column:
    """A timestamp cut to its UTC hour."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(ts), SECONDS_PER_HOUR))


def truncate_to_second(ts: Column | str) -> Column:
    """A timestamp without its fraction of a second."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, followed by any fraction without trailing zeros."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")


def parse_utc_text(text: Column) -> Column:
    """The UTC time written exactly as ``yyyy-MM-dd HH:mm:ss``; null for anything else."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.try_to_timestamp(F.concat(text, F.lit("Z")))
    )
