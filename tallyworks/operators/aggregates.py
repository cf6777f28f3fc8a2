"""Aggregation and join helpers that keep work partial and skew-tolerant."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_text(df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[Column], sep: str,
                 buckets: Sequence[Column], distinct_on: Sequence[Column] = ()) -> DataFrame:
    """Per key, the values joined by ``sep`` in ``order``, assembled bottom-up through ``buckets``.

    ``buckets`` go from finest to coarsest (for example hour, then day); each must be non-decreasing in
    ``order`` and determined by the finer ones. Raw rows are only collected per (key, finest bucket),
    which spreads a hot key over many small tasks; each coarser level joins the short texts of the
    level below in bucket order. With ``distinct_on`` rows equal in the order columns and those columns
    count once. Returns ``keys``, ``text``, ``items`` (rows counted) and ``first_order``/``last_order``
    (least and greatest first order column).
    """
    names = [f"__bucket{i}" for i in range(len(buckets))]
    fields = [c.alias(f"__ord{i}") for i, c in enumerate(order)]
    fields += [c.alias(f"__tie{i}") for i, c in enumerate(distinct_on)]
    row = F.struct(*fields, value.alias("__value"))
    rows = F.array_sort(F.collect_set(row) if distinct_on else F.collect_list(row))
    level = (
        df.groupBy(*keys, *[b.alias(n) for b, n in zip(buckets, names)])
        .agg(rows.alias("__rows"), F.min(order[0]).alias("__lo"), F.max(order[0]).alias("__hi"))
        .select(*keys, *names, "__lo", "__hi",
                F.array_join(F.transform("__rows", lambda s: s["__value"]), sep).alias("__part"),
                F.size("__rows").cast("bigint").alias("__n"))
    )
    for i, name in enumerate(names):
        parts = F.array_sort(F.collect_list(F.struct(name, "__part")))
        level = (level.groupBy(*keys, *names[i + 1:])
                 .agg(F.array_join(F.transform(parts, lambda s: s["__part"]), sep).alias("__part"),
                      F.sum("__n").alias("__n"), F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi")))
    return level.select(*keys, F.col("__part").alias("text"), F.col("__n").cast("bigint").alias("items"),
                        F.col("__lo").alias("first_order"), F.col("__hi").alias("last_order"))


def join_spreading_hot_keys(rows: DataFrame, keyed: DataFrame, key: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Inner join of many ``rows`` to ``keyed`` on ``key``, with a hot key's rows spread over several tasks.

    A key with more than ``rows_per_part`` rows is cut into parts by a hash of the row, and its ``keyed`` row is
    repeated once per part. The list of such keys is broadcast: it has at most one entry per ``rows_per_part`` rows.
    Adaptive execution can't split such a join itself when ``keyed`` is computed by the same key.
    """
    hot = (rows.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") > rows_per_part)
           .select(key, F.ceil(F.col("__n") / rows_per_part).cast("int").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    spread = (rows.withColumn("__hash", F.xxhash64(*rows.columns)).join(F.broadcast(hot), key, "left")
              .withColumn("__part", F.pmod("__hash", parts).cast("int")).drop("__hash", "__parts"))
    repeated = (keyed.join(F.broadcast(hot), key, "left")
                .withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts"))
    return spread.join(repeated, [key, "__part"]).drop("__part")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Catalyst does not share a subexpression between the branches of a CASE, and a filter pushed below
    a projection inlines the projected expressions. A value that several branches use (a located XML
    element, decoded bytes) is therefore bound once: ``transform(array(value), v -> body(v))[0]``.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
