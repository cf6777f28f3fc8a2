"""Registry-driven incremental refresh of published tables.

A registry row names a target, its source (``sql/<source>.sql``), the source's date column and a date
cursor. Each run gives every active target a window:

* lookback is ``lookback_days``, or 30 when NULL or 0;
* the start is the cursor (strict ``yyyy-MM-dd``; other text fails the target), else today - lookback;
* a start at most 30 days old (or in the future) is ``caught_up``: window ``[today - 30, today]``;
* otherwise ``catch_up``: window ``[start, min(start + 14, today)]``.

The extract is the source rows with ``window_start <= date_column <= window_end`` (midnight, closed),
or all rows without a date column, cleaned to text. ``snapshot`` targets are replaced by each extract;
``accumulate`` targets are kept by day and only the window's days are replaced, so catch-up
slices build history. Every target is a published table: an extract that breaks halfway leaves the rows that readers
had. Cursors move to the window end only for catch-up targets with a date column
whose extract did not fail, empty windows included, and are saved after the data is published.

Window planning is a Spark expression over the registry; the registry itself (one row per target)
is the only data that reaches the driver. Each target's extract is one lazy plan ending in a write;
independent targets run as concurrent Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.temporal import date_literal
from tallyworks.operators.cleaning import clean_extract, sql_clean_number, sql_clean_text, sql_clean_time
from tallyworks.operators.predicates import date_window
from tallyworks.sources.files import (REGISTRY_SCHEMA, active_targets, clustered_for_partitions, registry_scan,
                                      registry_sink)
from tallyworks.sources.published import PublishedTable, Written
from tallyworks.tables import TableProvider

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK_DAYS = 30
CAUGHT_UP_DAYS = 30
CATCH_UP_STEP_DAYS = 14

RUN_STATUS_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("new_cursor", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bytes_written", T.LongType()),
    T.StructField("elapsed_seconds", T.DoubleType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    *RUN_STATUS_SCHEMA.fields,
    T.StructField("reason", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("bytes_written", T.LongType()),
    T.StructField("elapsed_seconds", T.DoubleType()),
])


class RefreshError(ValueError):
    """A target that cannot be refreshed, with a short code for the reason."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def _today(today) -> dt.date:
    if isinstance(today, dt.datetime):
        return today.date()
    if isinstance(today, dt.date):
        return today
    return dt.date.fromisoformat(str(today))


def window_columns(today) -> dict[str, Column]:
    """``mode``, ``window_start`` and ``window_end`` of a registry row, as column expressions."""
    today_c = date_literal(_today(today))
    lookback = F.when(F.col("lookback_days").isNull() | (F.col("lookback_days") == 0),
                      F.lit(DEFAULT_LOOKBACK_DAYS)).otherwise(F.col("lookback_days")).cast("int")
    cursor = F.col("cursor_date")
    has_cursor = cursor.isNotNull() & (cursor != "")
    parsed = F.when(cursor.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(cursor, "yyyy-MM-dd"))
    start = F.when(has_cursor, parsed).otherwise(F.date_sub(today_c, lookback))
    failed = has_cursor & parsed.isNull()
    caught_up = F.datediff(today_c, start) <= CAUGHT_UP_DAYS
    null_date = F.lit(None).cast("date")
    return {
        "mode": F.when(failed, F.lit("failed")).when(caught_up, F.lit("caught_up")).otherwise(F.lit("catch_up")),
        "window_start": F.when(failed, null_date).when(caught_up, F.date_sub(today_c, CAUGHT_UP_DAYS))
        .otherwise(start),
        "window_end": F.when(failed, null_date).when(caught_up, today_c)
        .otherwise(F.least(F.date_add(start, CATCH_UP_STEP_DAYS), today_c)),
    }


def refresh_windows(registry: DataFrame, today) -> DataFrame:
    """Next window and mode of every active target (repeated target names give repeated rows)."""
    w = window_columns(today)
    return active_targets(registry).select("target_table", w["mode"].alias("mode"),
                                           w["window_start"].alias("window_start"),
                                           w["window_end"].alias("window_end"))


def source_table_name(sql_url: str | None) -> str | None:
    """The source table a registry row names: the file name of ``sql_url`` without ``.sql``."""
    if not sql_url:
        return None
    match = re.search(r"([^/]+?)(\.sql)?$", sql_url.strip())
    return match.group(1) if match else None


def windowed_extract(source: DataFrame, date_column: str | None, window_start, window_end) -> DataFrame:
    """Source rows in the closed window (all rows without a date column), cleaned to text."""
    if date_column:
        if date_column not in source.columns:
            raise RefreshError("no_date_column", f"source has no column {date_column!r}")
        source = source.where(date_window(F.col(date_column), window_start, window_end, "closed"))
    return clean_extract(source)


def _source(sources: TableProvider, sql_url: str | None) -> DataFrame:
    name = source_table_name(sql_url)
    if name is None:
        raise RefreshError("no_source", "registry row names no source")
    try:
        return sources(name)
    except KeyError as exc:
        raise RefreshError("no_source", str(exc)) from exc
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise RefreshError("no_source", str(exc)) from exc
        raise


@dataclass
class TargetOutcome:
    target_table: str
    mode: str
    window_start: dt.date | None
    window_end: dt.date | None
    status: str
    rows_written: int | None
    new_cursor: str | None
    bytes_written: int | None = None
    elapsed_seconds: float = 0.0
    reason: str | None = None
    error: str | None = None
    moved: bool = False


@dataclass
class RefreshRun:
    """Outcome of one run: per registry row (None for inactive rows) and the updated registry rows."""

    registry_rows: list[dict]
    outcomes: list[TargetOutcome | None]
    registry_path: str | None = None

    def status_rows(self) -> list[tuple]:
        return [(o.target_table, o.mode, o.window_start, o.window_end, o.status, o.rows_written, o.new_cursor)
                for o in self.outcomes if o is not None]

    def audit_rows(self) -> list[tuple]:
        return [(o.target_table, o.status, o.rows_written, o.bytes_written, float(o.elapsed_seconds))
                for o in self.outcomes if o is not None]

    def log_rows(self, run_date: dt.date) -> list[tuple]:
        return [(run_date, *status, o.reason, o.error, o.bytes_written, float(o.elapsed_seconds))
                for status, o in zip(self.status_rows(), filter(None, self.outcomes))]


def publish_days(table: PublishedTable, extract: DataFrame, date_column: str, window_start: dt.date,
                 window_end: dt.date, day_column: str) -> Written:
    """Replace only the window's days of a table kept by day; days that got no rows are cleared.

    The window ends at the last day's midnight, so rows that the table holds for later on that day stay.
    """
    before = table.state()
    dated = extract.withColumn(day_column, F.to_date(F.substr(F.col(date_column), F.lit(1), F.lit(10))))
    done = table.write(dated, by=F.col(day_column))
    first, last = window_start.isoformat(), window_end.isoformat()
    parts = {name: part for name, part in before.parts.items() if not first <= name[:10] <= last}
    if any(name[:10] == last for name in before.parts):
        held = table.read(dated.schema, only=lambda name: name[:10] == last)
        after = F.col(date_column).try_cast("timestamp_ntz") > date_literal(window_end).cast("timestamp_ntz")
        later = table.write(held.where(after), name=f"{last} after midnight")
        parts |= later.parts if later.rows else {}
    table.save(before, parts | done.parts)
    return done


def _run_one(spark: SparkSession, row: dict, sources: TableProvider, target_root: str, layout: str,
             day_column: str) -> TargetOutcome:
    began = time.monotonic()
    mode, ws, we = row["mode"], row["window_start"], row["window_end"]
    status, rows, reason, error, size = "failed", None, None, None, None
    try:
        if mode == "failed":
            raise RefreshError("bad_cursor", f"cursor {row['cursor_date']!r} is not a yyyy-MM-dd date")
        extract = windowed_extract(_source(sources, row["sql_url"]), row["date_column"], ws, we)
        table = PublishedTable(spark, f"{target_root}/{row['target_table']}")
        if layout == "accumulate" and row["date_column"]:
            done = publish_days(table, extract, row["date_column"], ws, we, day_column)
        else:
            done = table.replace(extract)
        status, rows, size = ("written", done.rows, done.bytes) if done.rows else ("empty", 0, None)
    except Exception as exc:  # one target's failure must not stop the others
        log.warning("refresh of %s failed", row["target_table"], exc_info=True)
        status, rows, error = "failed", None, f"{type(exc).__name__}: {exc}"
        reason = exc.reason if isinstance(exc, RefreshError) else "extract_failed"
    moved = mode == "catch_up" and bool(row["date_column"]) and status != "failed"
    new_cursor = we.isoformat() if moved else row["cursor_date"]
    return TargetOutcome(row["target_table"], mode, ws, we, status, rows, new_cursor, size,
                         time.monotonic() - began, reason, error, moved)


def plan_rows(registry: DataFrame, today) -> list[dict]:
    """The registry with each row's window, collected in registry order (a control table)."""
    w = window_columns(today)
    planned = registry.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields],
                              w["mode"].alias("mode"), w["window_start"].alias("window_start"),
                              w["window_end"].alias("window_end"))
    return [r.asDict() for r in planned.collect()]


def run_planned(spark: SparkSession, planned: list[dict], sources: TableProvider, target_root: str,
                layout: str = "snapshot", day_column: str = "txn_day", max_parallel: int = 8) -> list[TargetOutcome | None]:
    """Run the active rows of a planned registry. Rows sharing a target run in registry order."""
    groups: OrderedDict[str, list[int]] = OrderedDict()
    for pos, row in enumerate(planned):
        if row["is_active"] is True:
            groups.setdefault(row["target_table"], []).append(pos)
    outcomes: list[TargetOutcome | None] = [None] * len(planned)

    def run_group(positions: list[int]) -> None:
        for pos in positions:
            outcomes[pos] = _run_one(spark, planned[pos], sources, target_root, layout, day_column)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        list(pool.map(run_group, groups.values()))
    return outcomes


def _next_registry(planned: list[dict], outcomes: list[TargetOutcome | None]) -> list[dict]:
    names = [f.name for f in REGISTRY_SCHEMA.fields]
    out = []
    for row, outcome in zip(planned, outcomes):
        new = {k: row[k] for k in names}
        if outcome is not None:
            new["cursor_date"] = outcome.new_cursor
        out.append(new)
    return out


def registry_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in REGISTRY_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[k] for k in names) for r in rows], REGISTRY_SCHEMA)


def refresh_run(spark: SparkSession, registry: DataFrame, sources: TableProvider, target_root: str, today,
                registry_root: str | None = None, layout: str = "snapshot", day_column: str = "txn_day",
                max_parallel: int = 8, log_path: str | None = None) -> RefreshRun:
    """One refresh: plan windows, extract and write each active target, then save the moved cursors.

    The registry is saved (all rows, inactive ones too) to a new version folder after every target's
    data is written, so a crash between the two leaves the old cursors and a rerun repeats the same,
    idempotent writes. With ``log_path`` the run's outcome is added to the log there, one row per active
    target with its rows, bytes and time, and for a failed one the reason and the error's text.
    """
    planned = plan_rows(registry, today)
    outcomes = run_planned(spark, planned, sources, target_root, layout, day_column, max_parallel=max_parallel)
    rows = _next_registry(planned, outcomes)
    path = None
    if registry_root:
        path = f"{registry_root}/v{time.strftime('%Y%m%d%H%M%S')}-{time.monotonic_ns()}"
        registry_sink(registry_frame(spark, rows), path)
    run = RefreshRun(rows, outcomes, path)
    if log_path:
        spark.createDataFrame(run.log_rows(_today(today)), RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return run


def run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The outcomes of all runs saved at ``log_path``."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def daily_runs(spark: SparkSession, registry: DataFrame, sources: TableProvider, folder: str, days: list[str]) -> DataFrame:
    """One refresh run per day, each on the registry that the run before saved; returns their saved log."""
    for day in days:
        run = refresh_run(spark, registry, sources, f"{folder}/targets", day, registry_root=f"{folder}/registry",
                          log_path=f"{folder}/log")
        registry = registry_scan(spark, run.registry_path)
    return run_log(spark, f"{folder}/log")


def run_status(spark: SparkSession, run: RefreshRun) -> DataFrame:
    return spark.createDataFrame(run.status_rows(), RUN_STATUS_SCHEMA)


def run_audit(spark: SparkSession, run: RefreshRun) -> DataFrame:
    """One audit row per active target: rows, bytes written and elapsed seconds of its extract."""
    return spark.createDataFrame(run.audit_rows(), AUDIT_SCHEMA)


CATCH_UP_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("runs", T.LongType()),
    T.StructField("final_cursor", T.StringType()),
    T.StructField("final_mode", T.StringType()),
    T.StructField("still_behind", T.BooleanType()),
])


def refresh_until_current(spark: SparkSession, registry: DataFrame, sources: TableProvider, folder: str, today,
                          layout: str = "snapshot", day_column: str = "txn_day", max_parallel: int = 8) -> DataFrame:
    """Refresh runs with a fixed ``today`` until no active target can still move.

    Each is a whole run over every active target, on the registry that the run before saved. The last run is the first
    in which no cursor moves: by then every target is caught up, fails, or catches up without a date column, so that its
    cursor stays. Returns one row per active target: the runs in which its cursor moved, its final cursor and mode, and
    ``still_behind`` for one that never catches up. Targets and registry versions lie under ``folder``.
    """
    moves: dict[int, int] = {}
    while True:
        run = refresh_run(spark, registry, sources, f"{folder}/targets", today, f"{folder}/registry", layout, day_column,
                          max_parallel)
        moved = {pos for pos, out in enumerate(run.outcomes) if out is not None and out.moved}
        for pos in moved:
            moves[pos] = moves.get(pos, 0) + 1
        if not moved:
            break
        registry = registry_frame(spark, run.registry_rows)
    result = [(out.target_table, moves.get(pos, 0), out.new_cursor, out.mode,
               out.mode == "catch_up" and not run.registry_rows[pos]["date_column"])
              for pos, out in enumerate(run.outcomes) if out is not None]
    return spark.createDataFrame(result, CATCH_UP_SCHEMA)


def backfill_slices(spark: SparkSession, source: DataFrame, date_column: str, cursor, today,
                    target: str, step_days: int = CATCH_UP_STEP_DAYS,
                    caught_up_days: int = CAUGHT_UP_DAYS) -> DataFrame:
    """All pending catch-up slices of one source in one job.

    Slices start at the cursor and step ``step_days`` while a slice start is more than
    ``caught_up_days`` before today; slice k is ``[start_k, start_k + step)`` (half-open, so a row falls
    in one slice). One scan tags each row with its slice, the cleaned rows are written partitioned by
    ``slice_start``, and the row counts per slice (empty slices included) are read from the target.
    """
    first = _today(cursor)
    end_day = _today(today)
    starts = []
    s = first
    while (end_day - s).days > caught_up_days:
        starts.append(s)
        s = s + dt.timedelta(days=step_days)
    slices = spark.createDataFrame([(d, d + dt.timedelta(days=step_days)) for d in starts],
                                   "slice_start date, slice_end date")
    if not starts:
        return slices.withColumn("rows", F.lit(0).cast("bigint"))
    last_end = starts[-1] + dt.timedelta(days=step_days)
    rows = source.where(date_window(F.col(date_column), first, last_end, "half_open"))
    cleaned = clean_extract(rows)
    day = F.to_date(F.substr(F.col(date_column), F.lit(1), F.lit(10)))
    offset = F.floor(F.datediff(day, date_literal(first)) / step_days).cast("int")
    tagged = cleaned.withColumn("slice_start", F.date_add(date_literal(first), offset * step_days))
    (clustered_for_partitions(tagged, ["slice_start"]).write.mode("overwrite").option("compression", "snappy")
     .partitionBy("slice_start").parquet(target))
    counts = spark.read.parquet(target).groupBy("slice_start").agg(F.count(F.lit(1)).alias("rows"))
    return (slices.join(counts, "slice_start", "left")
            .select("slice_start", "slice_end", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("slice_start"))


def rolling_refresh(source: DataFrame, date_column: str, target: PublishedTable, today,
                    days: int = CAUGHT_UP_DAYS) -> Written:
    """Replace ``target`` with the last ``days`` days of the source, ``[today - days, today]`` closed."""
    end = _today(today)
    return target.replace(windowed_extract(source, date_column, end - dt.timedelta(days=days), end))


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("published_rows", T.LongType()),
    T.StructField("published_first", T.StringType()),
    T.StructField("published_last", T.StringType()),
    T.StructField("bytes_written", T.LongType()),
])


def published_after_runs(spark: SparkSession, sources: list[tuple[str, DataFrame]], date_column: str,
                         target: PublishedTable) -> DataFrame:
    """Rolling refreshes of one target, each given as (today, source), and what a reader finds after each."""
    rows = []
    for today, source in sources:
        try:
            done = rolling_refresh(source, date_column, target, today)
            run = ("written" if done.rows else "empty", done.rows, done.bytes if done.rows else None)
        except Exception:  # the next day's refresh goes on from what is published
            log.warning("refresh of %s failed", target.path, exc_info=True)
            run = ("failed", None, None)
        held = (0, None, None)
        if target.state().parts:
            held = tuple(target.read().agg(F.count("*"), F.min(date_column), F.max(date_column)).first())
        rows.append((_today(today), run[0], run[1], *held, run[2]))
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


# Reference SQL (DuckDB) for the windows of the test registry on 2025-12-31, and for the pending
# 14-day slices of material transactions from a 2025-06-01 cursor.
REFRESH_WINDOWS_SQL = """
WITH r AS (
  SELECT target_table, cursor_date,
    CASE WHEN lookback_days IS NULL OR lookback_days = 0 THEN 30 ELSE lookback_days END AS lookback,
    cursor_date IS NOT NULL AND cursor_date <> '' AS has_cursor,
    CASE WHEN regexp_full_match(cursor_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(cursor_date AS DATE) END AS parsed
  FROM etl_registry WHERE is_active
), s AS (
  SELECT *, CASE WHEN has_cursor THEN parsed ELSE DATE '2025-12-31' - CAST(lookback AS INTEGER) END AS start
  FROM r
)
SELECT target_table,
  CASE WHEN has_cursor AND parsed IS NULL THEN 'failed'
       WHEN DATE '2025-12-31' - start <= 30 THEN 'caught_up' ELSE 'catch_up' END AS mode,
  CASE WHEN has_cursor AND parsed IS NULL THEN NULL
       WHEN DATE '2025-12-31' - start <= 30 THEN DATE '2025-12-01' ELSE start END AS window_start,
  CASE WHEN has_cursor AND parsed IS NULL THEN NULL
       WHEN DATE '2025-12-31' - start <= 30 THEN DATE '2025-12-31'
       ELSE least(start + 14, DATE '2025-12-31') END AS window_end
FROM s"""

BACKFILL_SLICES_SQL = """
WITH slices AS (
  SELECT DATE '2025-06-01' + CAST(14 * k AS INTEGER) AS slice_start,
    DATE '2025-06-01' + CAST(14 * (k + 1) AS INTEGER) AS slice_end
  FROM range(0, 100) t(k) WHERE DATE '2025-12-31' - (DATE '2025-06-01' + CAST(14 * k AS INTEGER)) > 30
)
SELECT s.slice_start, s.slice_end, count(m.transaction_id) AS rows
FROM slices s LEFT JOIN inv_material_txns m
  ON m.transaction_date >= s.slice_start AND m.transaction_date < s.slice_end
GROUP BY s.slice_start, s.slice_end ORDER BY s.slice_start"""


def _history_text_sql(where: str) -> str:
    return f"""
SELECT CAST(work_order_id AS VARCHAR) AS work_order_id, CAST(organization_id AS VARCHAR) AS organization_id,
  CAST(old_status_id AS VARCHAR) AS old_status_id, CAST(new_status_id AS VARCHAR) AS new_status_id,
  {sql_clean_text('reason')} AS reason, {sql_clean_time('status_change_date')} AS status_change_date,
  {sql_clean_time('creation_date')} AS creation_date
FROM wie_wo_status_history {where}"""


# Reference SQL (DuckDB): the last 30 days of status history as cleaned text (today 2025-12-31), the
# whole history as cleaned text (what the continuous refresh ends with), and material transactions of
# 2025-06-01 to 2025-06-15 (closed) as cleaned text.
ROLLING_REFRESH_SNAPSHOT_SQL = _history_text_sql(
    "WHERE status_change_date >= TIMESTAMP '2025-12-01 00:00:00' AND status_change_date <= TIMESTAMP '2025-12-31 00:00:00'")
REFRESH_STREAM_SQL = _history_text_sql("")


def _txn_text_sql(window_end: str, with_day: bool) -> str:
    day = ", CAST(transaction_date AS DATE) AS txn_day" if with_day else ""
    return f"""
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(inventory_item_id AS VARCHAR) AS inventory_item_id,
  CAST(organization_id AS VARCHAR) AS organization_id, CAST(transaction_source_id AS VARCHAR) AS transaction_source_id,
  CAST(transaction_source_type_id AS VARCHAR) AS transaction_source_type_id,
  CAST(transaction_type_id AS VARCHAR) AS transaction_type_id,
  {sql_clean_number('transaction_quantity')} AS transaction_quantity, {sql_clean_text('transaction_uom')} AS transaction_uom,
  {sql_clean_text('subinventory_code')} AS subinventory_code, {sql_clean_time('transaction_date')} AS transaction_date,
  {sql_clean_time('creation_date')} AS creation_date{day}
FROM inv_material_txns
WHERE transaction_date >= TIMESTAMP '2025-06-01 00:00:00' AND transaction_date <= TIMESTAMP '{window_end} 00:00:00'"""


INCREMENTAL_EXTRACT_SQL = _txn_text_sql("2025-06-15", with_day=False)

# Reference SQL (DuckDB): the day-partitioned target after catching up from 2025-06-01 to 2025-12-31.
ROLLING_REFRESH_ACCUMULATE_SQL = _txn_text_sql("2025-12-31", with_day=True)
