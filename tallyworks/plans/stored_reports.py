"""Stored report extraction: landed responses to rows per report, an error table, outcomes and typed tables.

Outputs under one folder:

* ``rows``: every CSV record of every good payload (header line 0 included), partitioned by batch and report path;
* ``quarantine``: responses that cannot become rows, with the reason and the service's message;
* ``outcomes``: one row per response with ``outcome``, ``reason`` and the number of data rows;
* ``tables``: one typed published table per report path (see ``report_table``).

The first three are partitioned by ``batch``, and a batch replaces only its own partitions, so a repeated batch (a stream
restarted after a failure) leaves no duplicates.

A typed table grows batch by batch. Its column types are saved with its rows. A batch adds only its own rows, unless it
holds a value that a column's type can't take: then the type widens (bigint, double, string) and the table is written
anew from the text kept in ``rows``, so that every value keeps its text. A batch that a table has already is skipped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.names import dedupe_names, normalize_name
from tallyworks.sources.files import CSV_NA_TOKENS, plain_type, plain_type_counts
from tallyworks.sources.payloads import RECORD_SCHEMA, decode_responses, payload_records
from tallyworks.sources.published import PublishedTable

ROWS_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("report", T.StringType())])
WIDTH = {None: 0, "bigint": 1, "double": 2, "string": 3}


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*partitions).parquet(path))


def extract_batch(responses: DataFrame, folder: str, batch: int = 0) -> None:
    """Decode one batch of responses, write its rows, quarantine and outcomes, and add its rows to the typed tables."""
    spark = responses.sparkSession
    # The decoded batch feeds three writes; keep it, without the bodies, rather than decode every body three times.
    decoded = (decode_responses(responses).drop("body", "params").withColumn("batch", F.lit(batch).cast("bigint"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_rows(decoded, F.lit(batch), folder)
        _write(decoded.where(F.col("reason").isNotNull())
               .select("response_id", "report_path", "status", "reason", "message", "batch"),
               f"{folder}/quarantine", ["batch"])
        counts = (_rows(spark, folder).where((F.col("batch") == batch) & (F.col("line_no") == 0))
                  .select("response_id", F.col("records").alias("data_rows")))
        outcomes = (decoded.select("response_id", "report_path", "outcome", "reason", "batch")
                    .join(counts, "response_id", "left"))
        _write(outcomes, f"{folder}/outcomes", ["batch"])
    finally:
        decoded.unpersist()
    add_to_tables(spark, folder, batch)


def write_rows(decoded: DataFrame, batch: Column, folder: str) -> None:
    """Write the CSV records of the good payloads under the batch that ``batch`` gives for each."""
    records = payload_records(decoded.withColumn("batch", batch.cast("bigint")))
    _write(records.withColumn("report", F.col("report_path")), f"{folder}/rows", ["batch", "report"])


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/rows")


def report_table(spark: SparkSession, folder: str, report_path: str | None) -> PublishedTable:
    """A report path's typed table. Its whole path names the folder, so equal file names stay apart."""
    return PublishedTable(spark, f"{folder}/tables/{quote(report_path, safe='') if report_path else 'unnamed'}")


def read_report(spark: SparkSession, folder: str, report_path: str | None) -> DataFrame:
    """The rows of a typed table. A column that has had no value yet is text."""
    table = report_table(spark, folder, report_path)
    return table.read(_schema(table.state().notes["columns"]))


def _schema(columns: dict[str, str | None]) -> T.StructType:
    types = {"bigint": T.LongType(), "double": T.DoubleType()}
    return T.StructType([T.StructField(name, types.get(kind, T.StringType())) for name, kind in columns.items()])


def _typed(rows: DataFrame, headers: list[list[str]], columns: dict[str, str | None]) -> DataFrame:
    """Data records as typed columns. A record gives NULL for a column that its own header lacks."""
    places = [{name: place for place, name in enumerate(clean_names(header))} for header in headers]
    cells = F.col("fields")
    if len(headers) > 1:  # bring every record into the same order, once per record
        cells = F.coalesce(*[
            F.when(F.col("header") == F.array(*map(F.lit, header)),
                   F.array(*[F.get("fields", F.lit(own[n])) if n in own else F.lit(None).cast("string") for n in columns]))
            for header, own in zip(headers, places)])
        places = [{name: place for place, name in enumerate(columns)}]
    values = F.transform(cells, lambda v: F.when(~v.isin(CSV_NA_TOKENS), v))
    # Columns without a value are left out of the files: whatever type they get later, nothing needs rewriting for it.
    typed = [F.get("cells", F.lit(places[0][name])).cast(kind).alias(name)
             for name, kind in columns.items() if kind and name in places[0]]
    return rows.where(F.col("line_no") > 0).select(values.alias("cells")).select(*(typed or [F.lit(True).alias("no_values")]))


def clean_names(header: list[str]) -> list[str]:
    return dedupe_names([normalize_name(h) for h in header])


def batch_columns(rows: DataFrame) -> dict[str | None, list[tuple[list[str], list[str | None]]]]:
    """For every report in these rows its different headers, each with the type that its cells show per column.

    One row per header column reaches the driver, whatever the number of records.
    """
    cells = rows.select("report", "header", "line_no", F.posexplode("header").alias("pos", "name"), "fields")
    cell = F.when(F.col("line_no") > 0, F.get("fields", "pos"))
    stats = (cells.select("report", "header", "pos", F.when(~cell.isin(CSV_NA_TOKENS), cell).alias("cell"))
             .groupBy("report", "header", "pos").agg(*plain_type_counts(F.col("cell"))).collect())
    found: dict[str | None, dict[tuple, list[str | None]]] = {}
    for row in sorted(stats, key=lambda r: (r.header, r.pos)):
        found.setdefault(row.report, {}).setdefault(tuple(row.header), []).append(plain_type(row.values, row.not_int, row.not_num))
    return {report: [(list(header), kinds) for header, kinds in headers.items()] for report, headers in found.items()}


def add_to_tables(spark: SparkSession, folder: str, batch: int, parallel: int = 8) -> None:
    """Add a batch's rows to the typed tables of its reports."""
    rows = _rows(spark, folder)
    new = rows.where(F.col("batch") == batch)

    def add(report: str | None, headers: list[tuple[list[str], list[str | None]]]) -> None:
        table = report_table(spark, folder, report)
        before = table.state()
        if batch in before.notes.get("batches", []):
            return
        old = before.notes.get("columns", {})
        columns = dict(old)
        for header, kinds in headers:
            for name, kind in zip(clean_names(header), kinds):
                columns[name] = max(columns.get(name), kind, key=WIDTH.get)
        changes = [[name, batch, old.get(name), kind] for name, kind in columns.items() if kind != old.get(name)]
        known = before.notes.get("headers", [])
        seen = known + [header for header, _ in headers if header not in known]
        notes = {"columns": columns, "headers": seen, "batches": [*before.notes.get("batches", []), batch],
                 "changes": before.notes.get("changes", []) + changes}
        own = F.col("report").eqNullSafe(report)
        if any(narrower for _, _, narrower, _ in changes):
            source = rows.where(own & F.col("batch").isin(notes["batches"]))
            parts = table.write(_typed(source, seen, columns), name=f"up to {batch}").parts
        else:
            done = table.write(_typed(new.where(own), [header for header, _ in headers], columns), name=f"batch {batch}")
            parts = before.parts | (done.parts if done.rows else {})
        table.save(before, parts, notes)
        table.merge_small_parts(_schema({name: kind for name, kind in columns.items() if kind}))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda item: add(*item), batch_columns(new).items()))


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/outcomes").select("response_id", "report_path", "outcome", "reason",
                                                           F.col("data_rows").cast("bigint"))


def extract_reports(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Whole-table extraction in one batch, typed tables included; returns the outcomes read back."""
    extract_batch(responses, folder, 0)
    return read_outcomes(spark, folder)


TYPE_HISTORY_SCHEMA = T.StructType([
    T.StructField("report_path", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("batch_month", T.DateType()),
    T.StructField("old_type", T.StringType()),
    T.StructField("new_type", T.StringType()),
])


def report_type_history(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Typed tables built month by month from landed responses; returns when each column got or changed its type.

    Every payload is decoded once. The months then join the tables in order, as monthly batches would have.
    """
    month = (F.year("received_at") * 100 + F.month("received_at")).cast("bigint")
    write_rows(decode_responses(responses), month, folder)
    landed = _rows(spark, folder)
    for row in landed.select("batch").distinct().orderBy("batch").collect():
        add_to_tables(spark, folder, row.batch)
    history = []
    for row in landed.select("report").distinct().collect():
        for name, batch, old, new in report_table(spark, folder, row.report).state().notes.get("changes", []):
            history.append((row.report, name, date(batch // 100, batch % 100, 1), old, new))
    return spark.createDataFrame(history, TYPE_HISTORY_SCHEMA)
