"""Boundary cases of conversion and rule expressions, on rows built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from tablewarden.functions import (
    flag_label,
    norm_key,
    parse_amount,
    parse_bit,
    parse_iso_date,
    parse_time,
    text_length,
    utf16_length,
    violates,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_amount_rounds_half_away_from_zero_and_rejects_other_forms(spark):
    values = ["0.004", "0.005", "-0.005", " 12.5 ", "99999999.99", "99999999.995", "12,50", "1e3", "abc", "", None]
    got = [r[0] for r in one_col(spark, values).select(parse_amount(F.col("v"))).collect()]
    assert got == [
        Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("12.50"), Decimal("99999999.99"),
        None, None, None, None, None, None,
    ]


def test_bit_accepts_integers_and_true_false_only(spark):
    values = ["0", "1", "2", "-1", "TRUE", "false", " 1 ", "yes", "Y", "", None]
    got = [r[0] for r in one_col(spark, values).select(parse_bit(F.col("v"))).collect()]
    assert got == [False, True, True, True, True, False, True, None, None, None, None]


def test_date_is_iso_and_real(spark):
    values = ["2024-02-29", "2024-02-30", "2024", "29/02/2024", "0000-01-01", " 2024-01-05 "]
    got = [r[0] for r in one_col(spark, values).select(parse_iso_date(F.col("v")).cast("string")).collect()]
    assert got == ["2024-02-29", None, None, None, None, "2024-01-05"]


def test_time_is_fixed_width_with_seven_fraction_digits(spark):
    values = ["09:30:00", "9:30", "23:59:59.9999999", "12:00:00.5", "25:00:00", "12:60:00", "noon", "",
              "10:00:00.123456789", None]
    got = [r[0] for r in one_col(spark, values).select(parse_time(F.col("v"))).collect()]
    assert got == [
        "09:30:00.0000000", "09:30:00.0000000", "23:59:59.9999999", "12:00:00.5000000",
        None, None, None, None, None, None,
    ]


def test_lengths_ignore_trailing_spaces_and_count_utf16_units(spark):
    df = one_col(spark, ["ab  ", "\U0001F600" * 3 + " ", "é"])
    got = df.select(text_length(F.col("v")), utf16_length(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(2, 2), (3, 6), (1, 1)]


def test_violates_only_when_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "p boolean")
    assert [r[0] for r in df.select(violates(F.col("p"))).collect()] == [False, True, False]


def test_norm_key_keeps_leading_spaces(spark):
    df = one_col(spark, ["East ", "EAST", " east"])
    assert [r[0] for r in df.select(norm_key(F.col("v"))).collect()] == ["east", "east", " east"]


def test_flag_label(spark):
    df = spark.createDataFrame(
        [(True, False, None), (None, None, None), (True, True, False), (False, None, True)], "a boolean, b boolean, c boolean"
    )
    label = flag_label([(c, F.col(c)) for c in "abc"])
    assert [r[0] for r in df.select(label).collect()] == ["a", "none", "multiple", "c"]
