"""Column-level steps of shaping pipelines: rename, drop, reorder and lower-case names.

Unlike Spark's own ``drop`` and ``withColumnsRenamed``, a missing column is an error here: a shaping
step naming a column the extract lacks means the extract changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    _require(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    _require(df, names)
    return df.drop(*names)


def reorder_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Put the listed columns in the given order in the slots they occupy together; unlisted columns
    keep their positions."""
    _require(df, order)
    listed = set(order)
    queue = iter(order)
    return df.select(*[F.col(f"`{next(queue) if c in listed else c}`") for c in df.columns])


def lowercase_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])
