"""Three-valued rule logic, key normalisation and flag labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def violates(passes: Column) -> Column:
    """A row breaks a CHECK only when the condition is FALSE; NULL passes.

    ``filter(passes)`` would wrongly drop rows whose condition is NULL, so every
    rule is evaluated through this helper.
    """
    return F.coalesce(~passes, F.lit(False))


def norm_key(c: Column) -> Column:
    """Text as the server compares it: case-insensitive, trailing spaces ignored.

    Leading spaces and accents still count.
    """
    return F.lower(F.rtrim(c))


def norm_label(c: Column) -> Column:
    """Free-text label grouping: surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(c))


def text_length(c: Column) -> Column:
    """Length in characters, ignoring trailing spaces (the server's LEN)."""
    return F.length(F.rtrim(c))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, ignoring trailing spaces.

    National character columns bound their length in UTF-16 units, so a
    character outside the Basic Multilingual Plane (an emoji) counts two.
    """
    return (F.octet_length(F.encode(F.rtrim(c), "UTF-16LE")) / 2).cast("int")


def flag_label(flags: Sequence[tuple[str, Column]]) -> Column:
    """Name of the one true flag, ``'none'`` if none is true, ``'multiple'`` otherwise.

    NULL counts as not true.
    """
    names = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in flags]))
    return (
        F.when(F.size(names) == 0, F.lit("none"))
        .when(F.size(names) == 1, names.getItem(0))
        .otherwise(F.lit("multiple"))
    )
