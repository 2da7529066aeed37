"""Strict text-to-type conversion for raw exports.

Each parser returns NULL for text it cannot convert; a caller detects a failed
conversion as ``raw.isNotNull() & parsed.isNull()``.  Conversions never raise,
so one bad value cannot abort a job running with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a $ would also match before a final line feed.
# Decimal text: optional sign, digits, optional point followed by digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer text for a bit: zero is false, any other integer is true.
ZERO_PATTERN = r"^[+-]?0+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Calendar date text, ISO order only.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Time of day: H:mm, HH:mm, H:mm:ss or HH:mm:ss, optionally a point and 1-7 digits.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?\z"
# Fraction digits kept by the declared time type (100 ns precision).
TIME_FRACTION_DIGITS = 7


def parse_amount(raw: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal amount, rounded half away from zero to ``scale`` places.

    Fails on any other form (comma, exponent, letters, empty) and when the
    rounded value needs more than ``precision - scale`` integer digits.
    """
    text = F.trim(raw)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_bit(raw: Column) -> Column:
    """A bit: ``true``/``false`` in any case, or an integer (0 false, else true)."""
    text = F.trim(raw)
    low = F.lower(text)
    return (
        F.when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(text.rlike(ZERO_PATTERN), F.lit(False))
        .when(text.rlike(INTEGER_PATTERN), F.lit(True))
    )


def parse_iso_date(raw: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar date in years 0001-9999."""
    text = F.trim(raw)
    ok = text.rlike(DATE_PATTERN) & ~text.startswith("0000")
    return F.when(ok, text.try_cast("date"))


def parse_time(raw: Column) -> Column:
    """Time text in the fixed-width form ``HH:mm:ss.fffffff``; NULL when invalid.

    The fixed width keeps the declared seven fraction digits losslessly and
    sorts in time order.  One anchored pattern match validates the form; the
    parts are then cut with plain string functions.
    """
    text = F.trim(raw)
    main = F.substring_index(text, ".", 1)
    fraction = F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    parts = F.split(main, ":")
    hour = F.get(parts, 0)
    minute = F.get(parts, 1)
    second = F.coalesce(F.get(parts, 2), F.lit("00"))
    valid = (
        text.rlike(TIME_PATTERN)
        & (hour.try_cast("int") <= 23)
        & (minute.try_cast("int") <= 59)
        & (second.try_cast("int") <= 59)
    )
    canonical = F.concat(
        F.lpad(hour, 2, "0"),
        F.lit(":"),
        minute,
        F.lit(":"),
        second,
        F.lit("."),
        F.rpad(fraction, TIME_FRACTION_DIGITS, "0"),
    )
    return F.when(valid, canonical)


def time_is_valid(raw: Column) -> Column:
    """True for a valid time text, NULL for NULL input, false otherwise."""
    return F.when(raw.isNotNull(), parse_time(raw).isNotNull())
