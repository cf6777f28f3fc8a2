"""Row predicates: date windows and optional report filters.

Windows are plain range predicates on the bare column, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.temporal import ntz_literal

# How the upper end of a window is treated; the start is always inclusive and a bare day means midnight.
BOUNDS = ("half_open", "closed", "whole_day", "closed_plus_day")


def _as_day_start(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text + "T00:00:00")


def date_window(col: Column, start, end, bounds: str = "closed") -> Column:
    """``start <= col`` and an upper limit by ``bounds``.

    ``half_open``: ``col < end``; ``closed``: ``col <= end`` (only the first instant of a bare end day);
    ``whole_day``: ``col < end + 1 day``; ``closed_plus_day``: ``col <= end + 1 day``.
    """
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}")
    lo = _as_day_start(start)
    hi = _as_day_start(end)
    if bounds in ("whole_day", "closed_plus_day"):
        hi = hi + dt.timedelta(days=1)
    lower = col >= ntz_literal(lo)
    upper = (col < ntz_literal(hi)) if bounds in ("half_open", "whole_day") else (col <= ntz_literal(hi))
    return lower & upper


def like_pattern(text: str) -> str:
    """A SQL LIKE pattern whose backslashes are literal (Spark treats a backslash as the escape)."""
    return text.replace("\\", "\\\\")


@dataclass(frozen=True)
class OptionalFilter:
    """One report filter that is skipped when its value is NULL or empty.

    ``op`` is one of ``like``, ``not_like``, ``eq``, ``in``. LIKE is case-sensitive; a NULL column value
    fails every kind, NOT LIKE included.
    """

    column: str
    op: str
    value: Any

    def is_set(self) -> bool:
        if self.value is None:
            return False
        if isinstance(self.value, str):
            return self.value != ""
        if isinstance(self.value, Iterable):
            return len([v for v in self.value if v is not None and v != ""]) > 0
        return True

    def predicate(self, col: Column) -> Column:
        if self.op == "like":
            return col.like(like_pattern(self.value))
        if self.op == "not_like":
            return ~col.like(like_pattern(self.value))
        if self.op == "eq":
            return col == F.lit(self.value)
        if self.op == "in":
            values = [self.value] if isinstance(self.value, str) else list(self.value)
            return col.isin([v for v in values if v is not None and v != ""])
        raise ValueError(f"unknown filter op {self.op!r}")


def optional_filters(filters: Iterable[OptionalFilter], columns: dict[str, Column] | None = None) -> Column:
    """AND of every filter whose value is set; TRUE when none is."""
    columns = columns or {}
    preds = [f.predicate(columns.get(f.column, F.col(f.column))) for f in filters if f.is_set()]
    if not preds:
        return F.lit(True)
    # A NULL predicate drops the row, as a SQL WHERE does.
    return F.coalesce(reduce(lambda a, b: a & b, preds), F.lit(False))
