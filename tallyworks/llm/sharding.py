"""Dividing documents into shards of nearly equal bytes, with equal texts always in one shard.

Texts are dealt over a fixed number of units by their hash, so copies share a unit, and a unit is never cut. In the order of
units, the smallest capacity with which the shards hold them all is found by binary search; each try fills one shard after
the other (minimax contiguous partition), and the shards are cut there. A unit larger than an equal share, as a text with
very many copies makes it, gets a shard of its own first.

Only the units' sizes reach the driver, however many documents there are. A row's slot counts the rows before it in its
shard: those of earlier units are summed from the units' counts, so no task numbers a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import read_table, written

UNITS = 65_536


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """How many of the ordered sizes lie before the end of each shard, for the smallest possible largest shard."""
    ends = list(accumulate(sizes, initial=0))

    def filled(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
        return cuts[1:]

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if filled(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return filled(high)


def shard_units(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of every unit."""
    placed: dict[int, int] = {}
    rest = sum(sizes.values())
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        left = shards - len(placed)
        if left == 1 or sizes[unit] * left <= rest:
            break
        placed[unit] = len(placed)
        rest -= sizes[unit]
    own = len(placed)
    ordered = sorted(sizes.keys() - placed.keys())
    cuts = minimax_cuts([sizes[unit] for unit in ordered], shards - own)
    return placed | {unit: own + bisect_right(cuts, at) for at, unit in enumerate(ordered)}


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its end; 1 for a null text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def text_unit(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(UNITS)).cast("int")


def unit_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Rows (unit, shard, rows) for rows with their ``unit`` and ``size``; at most one for each of the units."""
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    shard = shard_units({u.unit: u.size for u in units}, shards)
    return rows.sparkSession.createDataFrame([(u.unit, shard[u.unit], u.rows) for u in units], "unit int, shard int, unit_rows bigint")


def shard_rows(documents: DataFrame, shards: int = 16, id_column: str = "doc_id", rows_per_task: int = 1000) -> DataFrame:
    """Rows (id, size, text_crc32, shard, slot) for every document; slots count from 0 in each shard without gaps.

    Null texts count as empty. Repeated rows keep their own slots. An empty table gives no rows. Units of more than
    ``rows_per_task`` rows are numbered in several tasks.
    """
    text = F.col("text")
    rows = written(documents.select(F.col(id_column).alias("id"), text_bytes(text).alias("size"),
                                    F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), text_unit(text).alias("unit")), "shard-rows")
    parts = F.ceil(F.col("unit_rows") / rows_per_task)
    placed = (rows.join(F.broadcast(unit_shards(rows, shards)), "unit")
              .withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), parts)).drop("unit_rows"))
    group = ["shard", "unit", "part"]
    earlier = Window.partitionBy("shard").orderBy("unit", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy(*group).agg(F.count("*").alias("n"))
             .select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("id", "text_crc32")) - 1
    return (placed.withColumn("number", number).join(first, group)
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot")))


def write_shards(documents: DataFrame, folder: str, shards: int = 16) -> None:
    """Write whole documents as Parquet, one folder ``shard=<number>`` each; all columns stay, but one named ``shard`` is replaced."""
    units = written(documents.select(text_bytes(F.col("text")).alias("size"), text_unit(F.col("text")).alias("unit")), "shard-units")
    shard = unit_shards(units, shards).select("unit", "shard")
    rows = documents.select(F.struct("*").alias("document"), text_unit(F.col("text")).alias("unit")).join(F.broadcast(shard), "unit")
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c != "shard"]
    rows.select(*columns, "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder in one of 16 shards of nearly equal bytes."""
    return shard_rows(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
