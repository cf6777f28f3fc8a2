"""Reading the corpus, and small helpers for its tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.tables import ParquetTables, written

__all__ = ["field_type", "in_chunks", "in_files", "places", "read_table", "repeated_in_place", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ParquetTables(spark, folder)(name)


def field_type(frame: DataFrame, column: str) -> str:
    return frame.select(column).schema[0].dataType.simpleString()


def in_chunks(texts: Iterable[bytes], most_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive texts holding up to ``most_bytes`` together; a longer text comes alone. Texts are taken as they are needed."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > most_bytes:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def places(documents: DataFrame) -> list[Column]:
    """``file`` and ``at``: the Parquet file that holds a row, as a hash of its path, and the row's number in it."""
    source = documents.metadataColumn("_metadata")
    return [F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("at")]


def in_files(documents: DataFrame) -> DataFrame:
    """The documents with a place of their own for every row: as they are if read from Parquet files, else written first.

    Joins can repeat a file's rows, and ``distinct`` no longer drops any once places are asked for; the counts tell.
    """
    try:
        placed = documents.select(*places(documents))
    except AnalysisException:
        return written(documents, "documents")
    return documents if placed.distinct().count() == documents.count() else written(documents, "documents")


def repeated_in_place(documents: DataFrame, copies: DataFrame, most: int = 1) -> DataFrame:
    """Every document as often as ``copies`` (file, at, copies) says, at most ``most`` times; others are left out.

    ``documents`` come from ``in_files``. For each number of copies 64 rows of a file share one long, a bit for each. That
    table is thousands of times smaller than the texts, so the planner can send it to them instead of shuffling them.
    """
    bit = F.expr("shiftleft(1L, CAST(at & 63 AS INT))")
    levels = [f"copies_{k}" for k in range(1, most + 1)]
    marks = written(copies.groupBy("file", F.shiftright("at", 6).alias("block"))
                    .agg(*[F.bit_or(F.when(F.col("copies") >= k, bit).otherwise(0)).alias(c) for k, c in enumerate(levels, 1)]), "row-marks")
    times = sum((F.getbit(c, F.col("at").bitwiseAND(63)).cast("int") for c in levels), F.lit(0))
    rows = documents.select(F.struct("*").alias("document"), *places(documents)).withColumn("block", F.shiftright("at", 6))
    return (rows.join(marks, ["file", "block"]).select("document", F.explode(F.array_repeat(F.lit(0), times)))
            .select(*[F.col("document")[c].alias(c) for c in documents.columns]))
