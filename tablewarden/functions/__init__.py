"""Column expressions shared by every rule and report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from tablewarden.functions.convert import (
    parse_amount,
    parse_bit,
    parse_iso_date,
    parse_time,
    time_is_valid,
)
from tablewarden.functions.text import (
    flag_label,
    norm_key,
    norm_label,
    text_length,
    utf16_length,
    violates,
)

__all__ = [
    "flag_label",
    "norm_key",
    "norm_label",
    "parse_amount",
    "parse_bit",
    "parse_iso_date",
    "parse_time",
    "text_length",
    "time_is_valid",
    "utf16_length",
    "violates",
]
