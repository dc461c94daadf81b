"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value.cast("long"), F.lit(divisor)) - (
        value % divisor < 0
    ).cast("long")


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite; never null."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
