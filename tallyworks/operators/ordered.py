"""Running totals, next rows and exact percentiles within keys, without sorting a whole key in one task.

Each key's rows are cut into buckets of their order. Buckets are summed first; only these sums are looked at in order
per key, and rows are only sorted within their bucket. A key with very many rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, keys: Sequence[str], place: str, amount: str, width: int) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over the key's rows with a smaller ``place``.

    ``place`` is a whole number that a key holds once, and buckets are ``width`` wide. Keys must not be NULL.
    """
    bucketed = rows.withColumn("__bucket", F.floor(F.col(place) / width))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (bucketed.groupBy(*keys, "__bucket").agg(F.sum(amount).alias("__sum"))
               .select(*keys, "__bucket", F.sum("__sum").over(earlier).alias("__outside")))
    within = Window.partitionBy(*keys, "__bucket").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    inside = bucketed.withColumn("__inside", F.sum(amount).over(within))
    before = F.coalesce("__inside", F.lit(0)) + F.coalesce("__outside", F.lit(0))
    return inside.join(buckets, [*keys, "__bucket"]).withColumn("before", before).drop("__bucket", "__inside", "__outside")


def with_next(rows: DataFrame, key: str, order: Sequence[str], bucket: Column) -> DataFrame:
    """Adds ``next``: the first order column of the key's next row, NULL for its last. ``bucket`` must not fall in that order."""
    bucketed = rows.withColumn("__bucket", bucket)
    firsts = (bucketed.groupBy(key, "__bucket").agg(F.min(order[0]).alias("__first"))
              .select(key, "__bucket", F.lead("__first").over(Window.partitionBy(key).orderBy("__bucket")).alias("__following")))
    within = F.lead(order[0]).over(Window.partitionBy(key, "__bucket").orderBy(*order))
    return (bucketed.withColumn("__next", within).join(firsts, [key, "__bucket"])
            .withColumn("next", F.coalesce("__next", "__following")).drop("__bucket", "__next", "__following"))


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, fractions: dict[str, float], width: int) -> DataFrame:
    """Per key one column for each named fraction: the percentile of a whole-number column, interpolated between neighbours."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("__n"))
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias("__total"))
    placed = total_before(counts, keys, value, "__n", width).join(totals, list(keys))
    columns = []
    for name, fraction in fractions.items():
        place = F.lit(fraction) * (F.col("__total") - 1)

        def at(position: Column) -> Column:
            return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("__n")), F.col(value)))

        low, high = at(F.floor(place)), at(F.ceil(place))
        columns.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return placed.groupBy(*keys).agg(*columns)
