"""Format and parse the duration strings used in run reports, such as ``1m2s30ms7µs``."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nanoseconds per unit, in the order the units appear in a duration string.
NANOS_PER_UNIT = {
    "h": 3_600_000_000_000,
    "m": 60_000_000_000,
    "s": 1_000_000_000,
    "ms": 1_000_000,
    "µs": 1_000,
    "ns": 1,
}

_DURATION_PATTERN = (
    r"\A(?=[0-9])" + "".join(f"(?:([0-9]++){unit})?" for unit in NANOS_PER_UNIT) + r"\z"
)


def format_duration(micros: Column) -> Column:
    """Format whole, non-negative microseconds using their non-zero units, largest first; zero is ``0s``."""
    parts, remainder = [], micros
    for unit, nanos in NANOS_PER_UNIT.items():
        if unit_micros := nanos // NANOS_PER_UNIT["µs"]:
            amount = F.call_function("div", remainder, F.lit(unit_micros))
            parts.append(
                F.when(amount > 0, F.concat(amount.cast("string"), F.lit(unit)))
            )
            remainder = micros % unit_micros
    return F.when(micros == 0, "0s").when(micros > 0, F.concat_ws("", *parts))


def parse_duration_nanos(text: Column) -> Column:
    """Parse a duration string into nanoseconds; null if it is malformed or overflows 64 bits."""
    amounts = (
        F.try_multiply(
            F.concat(
                F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)
            ).try_cast("long"),
            F.lit(nanos),
        )
        for group, nanos in enumerate(NANOS_PER_UNIT.values(), start=1)
    )
    return F.when(text.rlike(_DURATION_PATTERN), reduce(F.try_add, amounts))
