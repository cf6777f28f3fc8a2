"""File sources and sinks: CSV exports and typed reading, the refresh registry, grouped partition writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.temporal import SECOND_FORMAT

REGISTRY_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("sql_url", T.StringType()),
    T.StructField("date_filter_pattern", T.StringType()),
    T.StructField("date_column", T.StringType()),
    T.StructField("cursor_date", T.StringType()),
    T.StructField("lookback_days", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
])

# CSV dialect of exports: header row, double-quote quoting with doubled quotes inside, no trimming,
# NULL written as nothing (so empty text also reads back as NULL), timestamps to the second.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampFormat": SECOND_FORMAT,
    "timestampNTZFormat": SECOND_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header row and no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_scan_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read quoted UTF-8 CSV with a header row; every column is text, quoted newlines stay in values."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false")
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def registry_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a registry. ``multi_line`` is for a seed file holding one JSON array; written versions are
    JSON Lines and must be read without it (a JSON Lines file read as multi-line keeps one record)."""
    return spark.read.schema(REGISTRY_SCHEMA).option("multiLine", str(multi_line).lower()).json(path)


def active_targets(registry: DataFrame) -> DataFrame:
    """Registry rows whose ``is_active`` is boolean true (NULL and false are inactive)."""
    return registry.where(F.coalesce(F.col("is_active"), F.lit(False)))


def registry_sink(registry: DataFrame, path: str) -> None:
    """Write every registry row, inactive ones included, as JSON Lines to a new version folder."""
    registry.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]).coalesce(1) \
        .write.mode("errorifexists").json(path)


def clustered_for_partitions(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows grouped by output partition before a partitioned write, instead of a small file from every task.

    Adaptive execution sizes the writers by the data: it joins small partitions and splits a large one over as
    many tasks as it needs.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


# Cell texts read as missing when types are inferred from CSV files.
CSV_NA_TOKENS = ["", "NA", "N/A", "NULL", "null", "nan", "NaN", "None", "#N/A", "n/a", "<NA>", "#N/A N/A", "#NA",
                 "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]


WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"
POINT_NUMBER = r"^-?(0|[1-9][0-9]*)\.[0-9]+\z"


def plain_type_counts(cell: Column, suffix: str = "") -> list[Column]:
    """Aggregates over a column's cells that ``plain_type`` turns into its type; NULL cells don't count."""
    whole = cell.isNull() | (cell.rlike(WHOLE_NUMBER) & cell.try_cast("bigint").isNotNull())
    return [F.count(cell).alias(f"values{suffix}"), F.count_if(~whole).alias(f"not_int{suffix}"),
            F.count_if(~whole & ~cell.rlike(POINT_NUMBER)).alias(f"not_num{suffix}")]


def plain_type(values: int, not_int: int, not_num: int) -> str | None:
    """``bigint`` if every value is a whole number of 64 bits, ``double`` if every value is such or has a point, else
    ``string``; None without values.

    Numbers are written plainly: a minus at most, no plus, no leading zeros, no exponent. Codes such as ``007`` thus stay
    text, and one odd value never costs the others their form.
    """
    return None if not values else "bigint" if not not_int else "double" if not not_num else "string"


def csv_scan_infer(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder and give each column a type inferred from all of its values.

    NA-like tokens are missing. The types are those of ``plain_type``; a column without values is text. The inference is
    one aggregation over the data, then one cast per column.
    """
    text = csv_scan_text(spark, path)
    names = text.columns
    cells = text.toDF(*[f"c{i}" for i in range(len(names))])
    cells = cells.select(*[F.when(~F.col(c).isin(CSV_NA_TOKENS), F.col(c)).alias(c) for c in cells.columns])
    counts = cells.agg(*[n for i, c in enumerate(cells.columns) for n in plain_type_counts(F.col(c), str(i))]).first()
    return cells.select(*[F.col(c).cast(plain_type(*counts[3 * i:3 * i + 3]) or "string").alias(names[i])
                          for i, c in enumerate(cells.columns)])
