"""Typing of feed text: flags, feed timestamps and decimals.

Every function returns a native Column expression, so typing runs inside
whole-stage code generation. Malformed text becomes NULL, never an error,
so one bad cell cannot stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.util import as_col

# Feed time text: weekday, month, day, year, wall time and a GMT offset, for example
# "Mon Feb 09 2026 14:30:00 GMT+0000 (Greenwich Mean Time)". Anything after the offset is ignored.
FEED_TIME_PATTERN = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}"

# A plain decimal numeral: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_flag(c) -> Column:
    """'true' / 'false' in any letter case → boolean; anything else → NULL.

    Deliberately not a cast: a cast would also accept 'yes', '1' and padded text.
    """
    low = F.lower(as_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_feed_timestamp(c) -> Column:
    """Feed time text → UTC timestamp (wall time minus the GMT offset); else NULL.

    The pattern fixes every position, so after one regular-expression test the
    wall time is parsed from a fixed substring and the offset is plain integer
    arithmetic on microseconds.
    """
    text = as_col(c)
    wall = F.try_to_timestamp(F.substring(text, 5, 20), F.lit("MMM dd yyyy HH:mm:ss"))
    sign = F.when(F.substring(text, 29, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (F.substring(text, 30, 2).cast("int") * 60 + F.substring(text, 32, 2).cast("int")) * sign
    utc = F.timestamp_micros(F.unix_micros(wall) - minutes.cast("bigint") * F.lit(60_000_000))
    return F.when(text.rlike(FEED_TIME_PATTERN), utc)


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal numeral → decimal(precision, scale), rounded half up; else NULL."""
    text = as_col(c)
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def unreadable(text, typed) -> Column:
    """True when a source text is present but its typed value is NULL."""
    return as_col(text).isNotNull() & as_col(typed).isNull()
