"""Text column functions: values to display text, case and space normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.temporal import SECOND_FORMAT
from tallyworks.operators.aggregates import bind


def upper_trim(col: Column) -> Column:
    return F.upper(F.trim(col))


def contains_ignore_case(col: Column, text: str) -> Column:
    return F.upper(col).contains(text.upper())


def concat_text(*cols: Column) -> Column:
    """Concatenation in which NULL counts as empty text."""
    return F.concat_ws("", *cols)


def plain_decimal_text(text: Column) -> Column:
    """Rewrite a number printed in scientific notation (``1.25E-5``) as plain decimal text.

    Text without an exponent passes through. The digits are moved, never re-rounded.
    """
    pattern = r"^(-?)(\d)(?:\.(\d+))?[eE]([+-]?\d+)$"

    def rewrite(s: Column) -> Column:
        digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""))
        point = F.lit(1) + F.regexp_extract(s, pattern, 4).cast("int")
        n = F.length(digits)
        shifted = (
            F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
            .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
        )
        return F.when(s.rlike(pattern), F.concat(F.regexp_extract(s, pattern, 1), shifted)).otherwise(s)

    return bind(text, rewrite)


def double_text(col: Column) -> Column:
    """A double as its shortest round-trip decimal text, without exponent or a trailing ``.0``.

    The value is written with 15, then 16, then 17 significant digits and the first that reads back as
    the same double is kept (trailing zeros dropped), so the digits do not depend on how the JVM
    prints doubles (older JVMs sometimes print one digit too many). Subnormal values, whose printed
    digits can be off in the last place, try every length from 1 digit up. NaN gives NULL.

    Where the JVM prints at most 15 digits without an exponent, these are that text already; most numbers need no more than this.
    """
    printed = col.cast("string")
    short = (F.length(printed) <= 16) & ~printed.contains("E")
    def digits(n: int) -> Column:
        return F.format_string(f"%.{n - 1}e", col)

    def first_fit(n: int) -> Column:
        if n == 17:
            return digits(17)
        return bind(digits(n), lambda text: F.when(text.cast("double") == col, text).otherwise(first_fit(n + 1)))

    any_length = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(16)),
                    lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), col)),
        lambda text: text.cast("double") == col)[0]
    subnormal = (col != 0) & (F.abs(col) < F.lit(2.2250738585072014e-308))
    finite = ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return (F.when(F.isnan(col), F.lit(None).cast("string"))
            .when(short & printed.endswith(".0"), F.substr(printed, F.lit(1), F.length(printed) - 2))
            .when(short & ~printed.endswith("0"), printed)
            .when(subnormal, plain_decimal_text(any_length))
            .when(finite, plain_decimal_text(first_fit(15)))
            .otherwise(col.cast("string")))


def decimal_text(col: Column) -> Column:
    """A decimal as text without trailing fraction zeros."""
    text = col.cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def id_text(col: Column) -> Column:
    """An identifier written as text or as a number (``123.0``, ``1.23E5``) given as plain digits.

    Text that is not a number is kept as written.
    """
    text = F.trim(col.cast("string"))
    number = text.try_cast(T.DecimalType(38, 10))
    return (
        F.when(text.rlike(r"^-?\d+$"), text)
        .when(text.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$") & number.isNotNull(),
              decimal_text(number))
        .otherwise(col.cast("string"))
    )


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Any value as text, the form published extracts use.

    Integers print as digits, doubles in shortest plain form, decimals without trailing zeros, timestamps
    as ``yyyy-MM-dd HH:mm:ss`` and dates as ``yyyy-MM-dd``; NULL stays NULL.
    """
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(col.cast("double"))
    if isinstance(data_type, T.DecimalType):
        return decimal_text(col)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, SECOND_FORMAT)
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, T.BinaryType):
        return F.base64(col)
    return col.cast("string")
