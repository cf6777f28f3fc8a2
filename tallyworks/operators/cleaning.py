"""Cleaning steps that incremental extracts apply before publishing a table.

All steps are one ``select`` of native expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.names import dedupe_names, normalize_name
from tallyworks.functions.text import value_text

# Text values that pandas-based extracts print for missing cells; they become NULL.
PLACEHOLDER_TEXT = ["nan", "None", "NaT"]
# Empty or only white space: Unicode white space (tab, no-break space, ...) and the information separators.
BLANK_TEXT = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def blank_to_null(col: Column) -> Column:
    """NULL for blank text and the placeholders ``nan``, ``None``, ``NaT``; other text is not trimmed.

    Text that begins with a visible ASCII character is not blank; comparing it is far cheaper than matching the pattern.
    """
    blank = ~((col >= "!") & (col < "\x7f")) & col.rlike(BLANK_TEXT)
    return F.when(blank | col.isin(PLACEHOLDER_TEXT), F.lit(None).cast("string")).otherwise(col)


@lru_cache(maxsize=10_000)
def published_text(name: str, data_type: T.DataType) -> Column:
    """A column as refresh extracts publish it: text with blanks nulled, any other value as its text, NaN as NULL.

    Kept for the next extract of the same column: building these expressions takes longer than a small extract runs.
    """
    column = F.col(f"`{name}`")
    text = blank_to_null(column) if isinstance(data_type, T.StringType) else value_text(column, data_type)
    return text.alias(name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalised, then de-duplicated column names (a positional rename)."""
    return df.toDF(*dedupe_names([normalize_name(n) for n in df.columns]))


def clean_extract(df: DataFrame, rename: bool = True) -> DataFrame:
    """Name cleaning, blank nulling and text conversion, as refresh extracts publish tables.

    One projection: text columns get blank nulling, every other column its text form (a converted
    number or time is never blank; NaN becomes NULL). Applying it twice changes nothing.
    """
    out = normalize_columns(df) if rename else df
    return out.select(*[published_text(field.name, field.dataType) for field in out.schema.fields])


# Reference SQL (DuckDB) pieces for cleaned text: Unicode white space (as Java's \s in Unicode mode)
# plus the information separators, and numbers in plain form.
SQL_BLANK_CLASS = r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*"


def sql_clean_text(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '{SQL_BLANK_CLASS}') OR {column} IN ('nan', 'None', 'NaT') "
            f"THEN NULL ELSE {column} END")


def sql_clean_number(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE regexp_replace(CAST({column} AS VARCHAR), '\\.0$', '') END"


def sql_clean_time(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
