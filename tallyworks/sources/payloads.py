"""Landed report-service responses: locate, decode and classify each payload, then split its CSV.

A response row holds an HTTP status and a body. A good body is SOAP XML whose ``<ns2:reportBytes>``
(else ``<reportBytes>``) element holds a base64 file; a good file is UTF-8 CSV with a header line.
Locating, decoding and sniffing are native column expressions. Splitting a CSV into records needs a
sequential scan of the whole file (a quoted field may hold newlines), so that one step runs in
Arrow-batched ``mapInPandas`` with Python's csv reader: one payload is one unit of work and scale
comes from many payloads spread over partitions. Everything after the split (cells, header names,
type inference, typed tables) is again native expressions over the records.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.names import dedupe_names, dedupe_names_col, normalize_name_col
from tallyworks.operators.aggregates import bind

NS2_TAG = "ns2:reportBytes"
PLAIN_TAG = "reportBytes"
SPREADSHEET_MAGIC = "D0CF11E0"
ZIP_MAGIC = "504B0304"
UNKNOWN_ERROR = "Unknown Extraction Error"
ERROR_PREFIX = "API Error Details: "

# Cell texts that the typed tables read as missing (besides the empty cell).
NA_TOKENS = ["NA", "N/A", "NULL", "null", "nan", "NaN", "None", "#N/A", "n/a", "<NA>"]
# Further missing-value tokens that type inference also honours.
NA_TOKENS_INFER = NA_TOKENS + ["#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]

RECORD_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("report_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("records", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def spread(responses: DataFrame) -> DataFrame:
    """Responses spread over at least as many partitions as the cluster has cores.

    A payload cannot be split, so parallelism comes from spreading payloads over tasks. Input read from
    many files already is; input from a few large files arrives in few partitions and only then are
    its rows redistributed.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < cores:
        return responses.repartition(cores)
    return responses


def _element_pattern(tag: str) -> str:
    return rf"(?s)<{tag}(?:\s[^>]*)?>.*?</{tag}>"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Adds ``tag``, ``payload`` (bytes), ``payload_bytes``, ``kind``, ``reason``, ``outcome``, ``message``.

    ``reason`` is the first of ``http_error``, ``no_payload_tag``, ``bad_base64``, ``zip_payload``,
    ``spreadsheet_payload`` that applies, NULL for a good response. The base64 text must be strict:
    white space is removed, then only the base64 alphabet, padding at the end and a length that is a
    multiple of four are accepted.

    Every intermediate value (the located element, the base64 text, the decoded bytes, their first
    four bytes) is bound once (``bind``), so each body is scanned once for each tag however the
    optimizer places the expression.
    """
    body = F.col("body")

    def classify(tag: Column, payload: Column) -> Column:
        return bind(F.hex(F.substring(payload, 1, 4)), lambda magic: F.struct(
            tag.alias("tag"),
            payload.alias("payload"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
            F.when(payload.isNull(), F.lit(None).cast("string"))
            .when(magic == SPREADSHEET_MAGIC, F.lit("spreadsheet"))
            .when(magic == ZIP_MAGIC, F.lit("zip"))
            .otherwise(F.lit("csv")).alias("kind"),
            F.when(F.col("status") != 200, F.lit("http_error"))
            .when(tag.isNull(), F.lit("no_payload_tag"))
            .when(payload.isNull(), F.lit("bad_base64"))
            .when(magic == ZIP_MAGIC, F.lit("zip_payload"))
            .when(magic == SPREADSHEET_MAGIC, F.lit("spreadsheet_payload")).alias("reason"),
        ))

    def decode_text(tag: Column, element: Column) -> Column:
        compact = F.regexp_replace(F.regexp_replace(element, r"^<[^>]*>|</[^>]*>$", ""), r"\s+", "")
        return bind(compact, lambda b64: classify(tag, F.when(
            b64.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(b64) % 4 == 0),
            F.try_to_binary(b64, F.lit("base64")))))

    def locate(ns2: Column) -> Column:
        element = F.coalesce(ns2, F.regexp_substr(body, F.lit(_element_pattern(PLAIN_TAG))))
        return bind(element, lambda found: decode_text(
            F.when(ns2.isNotNull(), F.lit(NS2_TAG)).when(found.isNotNull(), F.lit(PLAIN_TAG)), found))

    decoded = bind(F.regexp_substr(body, F.lit(_element_pattern(NS2_TAG))), locate)
    return (spread(responses).withColumn("__decoded", decoded)
            .select("*", "__decoded.*").drop("__decoded")
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")))
            .withColumn("message", F.when(F.col("reason") == "http_error", F.concat(
                F.lit(ERROR_PREFIX), F.coalesce(F.get_json_object(body, "$.detail"), F.lit(UNKNOWN_ERROR))))))


def payload_decode(responses: DataFrame) -> DataFrame:
    """Tag, decoded size and kind of the file inside each response with status 200."""
    return (decode_responses(responses.where(F.col("status") == 200))
            .select("response_id", "tag", "payload_bytes", "kind"))


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that cannot become rows, with the reason and, for HTTP errors, the service's message."""
    return (decode_responses(responses).where(F.col("reason").isNotNull())
            .select("response_id", "report_path", "status", "reason", "message"))


RECORDS_PER_CHUNK = 50_000


def _chunk(payload: tuple, header: list, first_line: int, fields: list, records: int | None) -> pd.DataFrame:
    """Rows ``first_line``, ``first_line + 1``, ... of one payload; ``records`` is set on the header row."""
    n = len(fields)
    counts = [records if first_line + i == 0 else None for i in range(n)]
    return pd.DataFrame({"response_id": [payload[0]] * n, "report_path": [payload[1]] * n,
                         "line_no": list(range(first_line, first_line + n)), "header": [header] * n,
                         "fields": fields, "records": counts, "batch": [payload[2]] * n})


def _split_csv(needed: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One header row (``line_no`` 0, with the record count) and one row per record of every payload.

    Records are emitted in chunks, so a large payload never sits in memory as one frame of rows; the
    header row comes last, once its record count is known. A payload whose header lacks a ``needed`` column gives
    its header row only.
    """
    csv.field_size_limit(sys.maxsize)  # a cell may hold a whole document
    for batch in batches:
        for *payload, data in zip(batch["response_id"], batch["report_path"], batch["batch"], batch["payload"]):
            text = bytes(data).decode("utf-8-sig", errors="replace")
            rows = (row for row in csv.reader(io.StringIO(text, newline=""), quotechar='"', doublequote=True,
                                              strict=False) if row)
            header = next(rows, [])
            complete = set(needed) <= set(dedupe_names(header))
            count, pending = 0, []
            for row in rows:
                pending.append(row)
                if len(pending) == RECORDS_PER_CHUNK:
                    if complete:
                        yield _chunk(payload, header, count + 1, pending, None)
                    count += len(pending)
                    pending = []
            if pending and complete:
                yield _chunk(payload, header, count + 1, pending, None)
            # The header row carries no fields: whatever order filters run in, no typed parse of a data
            # column ever sees header text.
            yield _chunk(payload, header, 0, [None], count + len(pending))


def payload_records(decoded: DataFrame, needed: Sequence[str] = ()) -> DataFrame:
    """CSV records of every good payload: ``line_no`` 0 is the header (with ``records`` and no
    ``fields``), then 1, 2, ...

    ``fields`` holds the field texts after unquoting, nothing trimmed; a CR before a line end is not
    part of a value. ``batch`` is carried along where the responses have it. A payload whose header (repeats made unique)
    lacks one of the ``needed`` columns gives no records but its header; the header is checked once per payload.
    """
    batch = F.col("batch") if "batch" in decoded.columns else F.lit(None).cast("bigint")
    good = decoded.where(F.col("reason").isNull()).select("response_id", "report_path", batch.alias("batch"), "payload")
    return good.mapInPandas(partial(_split_csv, list(needed)), RECORD_SCHEMA)


def records_of(responses: DataFrame, report_files: list[str] | None = None, needed: Sequence[str] = ()) -> DataFrame:
    """CSV records of the good responses, only of the named report files when given (filtered before
    anything is decoded)."""
    if report_files:
        responses = responses.where(report_name(F.col("report_path")).isin(report_files))
    return payload_records(decode_responses(responses), needed)


def payload_cells(records: DataFrame) -> DataFrame:
    """One row per data record and header column; an empty or missing field is NULL."""
    rows = records.where(F.col("line_no") > 0)
    cells = rows.select("response_id", "line_no", "fields", F.posexplode("header").alias("pos", "column_name"))
    value = F.get(F.col("fields"), F.col("pos"))
    return cells.select("response_id", "line_no", (F.col("pos") + 1).cast("bigint").alias("column_no"),
                        "column_name", F.when(value == "", F.lit(None).cast("string")).otherwise(value).alias("value"))


def payload_header_names(records: DataFrame) -> DataFrame:
    """Clean, unique column names of every good payload's header, as refresh extracts name columns."""
    headers = records.where(F.col("line_no") == 0).select(
        "response_id", "header", dedupe_names_col(F.transform("header", normalize_name_col)).alias("clean"))
    return headers.select("response_id", F.posexplode("header").alias("pos", "raw_name"), "clean").select(
        "response_id", (F.col("pos") + 1).cast("bigint").alias("position"), "raw_name",
        F.get(F.col("clean"), F.col("pos")).alias("clean_name"))


INTEGER_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def csv_infer_types(records: DataFrame) -> DataFrame:
    """A type per column of every good payload: ``bigint``, ``double`` or ``string``.

    NA-like tokens and empty cells are missing. ``bigint``: every cell is a signed integer fitting 64
    bits and none is missing; ``double``: every present cell is a number (so integers with gaps, or a
    column of only missing cells); otherwise ``string``, also for a header without records. One pass:
    the header line contributes each column's name and no cells.
    """
    cells = records.select("response_id", "line_no", "fields", F.posexplode("header").alias("pos", "column_name"))
    raw = F.get(F.col("fields"), F.col("pos"))
    v = F.when((F.col("line_no") > 0) & (raw != ""), raw)
    data = F.col("line_no") > 0
    missing = data & (v.isNull() | v.isin(NA_TOKENS_INFER))
    present = data & ~missing
    is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
    is_num = v.rlike(NUMBER_TEXT)
    # Only numbers are aggregated over cells: a text among the results would have every cell sorted first. The name is part of
    # the key instead, and the few rows left are then put together by position.
    counts = {"cells": data, "null_cells": missing, "not_int": present & ~F.coalesce(is_int, F.lit(False)),
              "not_num": present & ~F.coalesce(is_num, F.lit(False))}
    named = cells.groupBy("response_id", "pos", "column_name").agg(
        *[F.sum(count.cast("int")).alias(name) for name, count in counts.items()],
        F.max(~data).alias("has_header"))
    stats = named.groupBy("response_id", "pos").agg(
        F.max(F.when(F.col("has_header"), F.col("column_name"))).alias("column_name"), *[F.sum(name).alias(name) for name in counts])
    kinds = (F.when(F.col("cells") == 0, F.lit("string"))
             .when((F.col("not_int") == 0) & (F.col("null_cells") == 0), F.lit("bigint"))
             .when(F.col("not_num") == 0, F.lit("double"))
             .otherwise(F.lit("string")))
    return stats.select("response_id", (F.col("pos") + 1).cast("bigint").alias("position"), "column_name",
                        kinds.alias("inferred_type"), F.col("null_cells").cast("bigint").alias("null_cells"))


def stored_report_outcomes(decoded: DataFrame, records: DataFrame) -> DataFrame:
    """One row per response: outcome, reason and (for good ones) the number of CSV records."""
    counts = records.where(F.col("line_no") == 0).select("response_id", F.col("records").alias("data_rows"))
    return decoded.select("response_id", "report_path", "outcome", "reason").join(counts, "response_id", "left")


def record_values(records: DataFrame, na_tokens: list[str] | None = None) -> DataFrame:
    """Data records as a map from header name (repeats made unique with ``_1``, ``_2``) to cell text.

    Empty cells and ``na_tokens`` become NULL; a record shorter than the header gets NULLs.
    """
    tokens = NA_TOKENS if na_tokens is None else na_tokens
    unique = F.size(F.array_distinct("header")) == F.size("header")  # renaming costs far more than this test
    names = F.when(unique, F.col("header")).otherwise(dedupe_names_col(F.col("header")))
    values = F.transform("header", lambda _, i: F.get(F.col("fields"), i))
    values = F.transform(values, lambda x: F.when((x == "") | x.isin(tokens), F.lit(None).cast("string"))
                         .otherwise(x))
    return records.where(F.col("line_no") > 0).select(
        "response_id", "report_path", "line_no", F.map_from_arrays(names, values).alias("cells"))


def report_name(path: Column) -> Column:
    """The report's file name, such as ``PO_DRAFT_EXTRACT.xdo``."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


# Reference SQL (DuckDB): the same location, strict base64 and sniffing rules, over report_responses.
_DECODED_SQL = r"""
WITH located AS (
  SELECT response_id, report_path, status, body,
    regexp_extract(body, '(?s)<ns2:reportBytes(?:\s[^>]*)?>.*?</ns2:reportBytes>') AS ns2,
    regexp_extract(body, '(?s)<reportBytes(?:\s[^>]*)?>.*?</reportBytes>') AS plain
  FROM report_responses
), texts AS (
  SELECT *, CASE WHEN ns2 <> '' THEN 'ns2:reportBytes' WHEN plain <> '' THEN 'reportBytes' END AS tag,
    regexp_replace(regexp_replace(CASE WHEN ns2 <> '' THEN ns2 WHEN plain <> '' THEN plain END,
                                  '^<[^>]*>|</[^>]*>$', '', 'g'), '\s+', '', 'g') AS b64
  FROM located
), decoded AS (
  SELECT *, CASE WHEN regexp_full_match(b64, '[A-Za-z0-9+/]*={0,2}') AND length(b64) % 4 = 0
                 THEN TRY(from_base64(b64)) END AS payload
  FROM texts
), sniffed AS (
  SELECT *, upper(hex(payload[1:4])) AS magic FROM decoded
)
"""

PAYLOAD_DECODE_SQL = _DECODED_SQL + """
SELECT response_id, tag, CAST(octet_length(payload) AS BIGINT) AS payload_bytes,
  CASE WHEN payload IS NULL THEN NULL WHEN magic = 'D0CF11E0' THEN 'spreadsheet' WHEN magic = '504B0304' THEN 'zip'
       ELSE 'csv' END AS kind
FROM sniffed WHERE status = 200"""

RESPONSE_QUARANTINE_SQL = _DECODED_SQL + """
, reasons AS (
  SELECT *, CASE WHEN status <> 200 THEN 'http_error' WHEN tag IS NULL THEN 'no_payload_tag'
                 WHEN payload IS NULL THEN 'bad_base64' WHEN magic = '504B0304' THEN 'zip_payload'
                 WHEN magic = 'D0CF11E0' THEN 'spreadsheet_payload' END AS reason
  FROM sniffed
)
SELECT response_id, report_path, status, reason,
  CASE WHEN reason = 'http_error' THEN 'API Error Details: ' || coalesce(
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.detail') = 'VARCHAR' THEN body ->> '$.detail'
                                         WHEN json_type(body, '$.detail') = 'NULL' THEN NULL
                                         ELSE CAST(json(body -> '$.detail') AS VARCHAR) END END,
    'Unknown Extraction Error') END AS message
FROM reasons WHERE reason IS NOT NULL"""
