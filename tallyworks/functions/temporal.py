"""Date and time column functions. Inputs are ``timestamp_ntz`` holding UTC wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_ZONE = "Asia/Jakarta"
DISPLAY_FORMAT = "yy/MM/dd HH:mm"
DAY_FORMAT = "yyyy-MM-dd"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no session zone is applied."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value) if not isinstance(value, dt.date) else value.isoformat()).cast("date")


def local_time_text(col: Column, zone: str = DISPLAY_ZONE, fmt: str = DISPLAY_FORMAT) -> Column:
    """UTC time shown as text in ``zone``; NULL stays NULL."""
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), col), fmt)


def format_datetime(col: Column, fmt: str = SECOND_FORMAT) -> Column:
    return F.date_format(col, fmt)


def trunc_day(col: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(col)


def trunc_month(col: Column) -> Column:
    return F.trunc(F.to_date(col), "MM")


def hours_between(start: Column, end: Column) -> Column:
    """Signed, fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def days_between(start: Column, end: Column) -> Column:
    """Signed, fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400e6)


def parse_strict(col: Column, fmt: str) -> Column:
    """Text to ``timestamp_ntz``; text that does not parse fails the job."""
    return F.to_timestamp_ntz(col, F.lit(fmt))


def parse_or_null(col: Column, fmt: str) -> Column:
    """Text to ``timestamp_ntz``; text that does not parse gives NULL."""
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def parse_date_or_null(col: Column, fmt: str = DAY_FORMAT) -> Column:
    """Text to ``date`` with one format; text that does not parse gives NULL."""
    return F.try_to_date(col, fmt)


def parse_any_date(col: Column) -> Column:
    """Free-form date text: a leading ISO day (anything after it ignored), else month-first, else NULL."""
    iso = F.regexp_extract(col, r"^\s*(\d{4}-\d{2}-\d{2})", 1)
    month_first = F.regexp_extract(col, r"^\s*(\d{1,2}/\d{1,2}/\d{4})", 1)
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.nullif(month_first, F.lit("")), "M/d/yyyy"),
    )


def shift_months(col: Column, months: int) -> Column:
    """Calendar month shift of a date, clamped to the month end."""
    return F.add_months(col, months)


def as_of_clock(as_of: str | dt.date | dt.datetime | None = None) -> Column:
    """The reference time of a report: the given time as ``timestamp_ntz``, else the session's local
    time now. Pass it explicitly, in the same zone as the data, for repeatable results."""
    return F.localtimestamp() if as_of is None else ntz_literal(as_of)
