"""Runnable jobs: each takes a session and a folder of ``<table>.parquet`` files and returns a DataFrame.

These are the library's entry points with the reports' default parameters. Jobs that write (refresh,
exports, streams) write under the session's shared work folder (``spark.checkpoint.dir``) in a fresh
sub-folder per run and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import cleaning
from tallyworks.plans import audits, dictionary, items, manufacturing, monthly, refresh, shaping, stock, stored_reports
from tallyworks.session import new_run_folder, pin_session
from tallyworks.sources import files, payloads, sql
from tallyworks.sources.published import PublishedTable
from tallyworks.streaming import anomaly_stream
from tallyworks.streaming import refresh_stream as refresh_streams
from tallyworks.streaming import response_stream as response_streams
from tallyworks.tables import ParquetTables


def _tables(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(pin_session(spark), tables_dir)


def wo_completed_before_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders whose first completion day in Jan-Mar 2025 precedes their first issue day."""
    return manufacturing.wo_completed_before_issue(_tables(spark, tables_dir))


def wo_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-order status transitions in Jan-Mar 2025, shown in Jakarta time."""
    return manufacturing.wo_status_changes(_tables(spark, tables_dir))


def wo_history_with_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed transitions with each order's first and last close over all history."""
    return manufacturing.wo_history_with_closes(_tables(spark, tables_dir))


def wo_reopened_cross_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reopened orders whose last close falls in another month than their planned start."""
    return manufacturing.wo_reopened_cross_month(_tables(spark, tables_dir))


def wo_first_last_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last close time of every work order."""
    return manufacturing.wo_first_last_close(_tables(spark, tables_dir))


def first_txn_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest material transaction of each type name per work order."""
    return manufacturing.first_txn_per_type(_tables(spark, tables_dir))


def wo_status_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work order's ordered status path with first and last change time."""
    return manufacturing.wo_status_path(_tables(spark, tables_dir))


def wo_material_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net quantity issued to and completed from every work order."""
    return manufacturing.wo_material_balance(_tables(spark, tables_dir))


def wo_open_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders still open on 2025-12-31 with their age in hours and an ageing bucket."""
    return manufacturing.wo_open_ageing(_tables(spark, tables_dir))


def wo_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to release, release to completion and completion to close per work order."""
    return manufacturing.wo_cycle_times(_tables(spark, tables_dir))


def wo_month_end_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders in each status at every month's end, per organisation."""
    return monthly.wo_month_end_status(_tables(spark, tables_dir))


def stock_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly opening balance, receipts, issues and closing balance of every item."""
    return monthly.stock_roll_forward(_tables(spark, tables_dir))


def on_time_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines shipped on time, late or overdue on 2026-01-01, per customer and month."""
    return monthly.on_time_delivery(_tables(spark, tables_dir))


def issue_after_close_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed work orders that received material issues after closing."""
    return audits.issue_after_close_audit(_tables(spark, tables_dir))


def completion_before_release_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders with completions booked before release, or never released."""
    return audits.completion_before_release_audit(_tables(spark, tables_dir))


def orphan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-history rows the status reports drop, with the reason."""
    return audits.orphan_status_history(_tables(spark, tables_dir))


def orphan_material_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-order material transactions the reports drop, with the reason."""
    return audits.orphan_material_txns(_tables(spark, tables_dir))


def duplicate_material_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material transactions landed more than once."""
    return audits.duplicate_material_txns(_tables(spark, tables_dir))


def late_material_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material transactions recorded more than 30 days late."""
    return audits.late_material_txns(_tables(spark, tables_dir))


def duplicate_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-history rows that occur more than once."""
    return audits.duplicate_history_rows(_tables(spark, tables_dir))


def late_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes recorded more than 30 days late."""
    return audits.late_status_rows(_tables(spark, tables_dir))


def item_changes_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-material items changed in Q1 2025, per organisation, excluding recycled ones."""
    return items.item_changes_listing(_tables(spark, tables_dir))


def dictionary_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name columns of user transaction tables in the data dictionary."""
    return dictionary.dictionary_search(_tables(spark, tables_dir))


def status_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that work orders stay in each status, per organisation."""
    return manufacturing.status_dwell_times(_tables(spark, tables_dir))


def duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different items whose descriptions say the same."""
    return items.duplicate_items(_tables(spark, tables_dir))


def stock_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the stock on hand on 2026-01-01, per organisation, item and unit."""
    return stock.stock_ageing(_tables(spark, tables_dir))


def delivery_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery details that still wait, by release status, for sales and transfer orders."""
    return stock.delivery_backlog(_tables(spark, tables_dir))


def late_txn_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material transactions merged month by month as recorded, late ones included; one row per month."""
    target = PublishedTable(spark, f"{new_run_folder(spark, 'recorded')}/dw_material_txns")
    return stock.late_txn_merge(spark, _tables(spark, tables_dir)("inv_material_txns"), target)


# Cleaning, exports and the refresh registry.

REFRESH_TODAY = "2025-12-31"


def clean_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table as an incremental extract publishes it: blanks nulled, every value as text."""
    return cleaning.clean_extract(_tables(spark, tables_dir)("egp_system_items_b"))


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work definitions written as a CSV folder with a header, then read back as text."""
    source = _tables(spark, tables_dir)("wis_work_definitions")
    folder = new_run_folder(spark, "csv_export")
    files.csv_sink(source, folder)
    return files.csv_scan_text(spark, folder, source.columns)


def registry_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh registry written as a new JSON Lines version and read back, with its active flag."""
    registry = _tables(spark, tables_dir)("etl_registry")
    version = f"{new_run_folder(spark, 'registry')}/v1"
    files.registry_sink(registry, version)
    back = files.registry_scan(spark, version)
    return back.withColumn("active", F.coalesce(F.col("is_active"), F.lit(False)))


# Incremental refresh.

def _refresh_once(spark: SparkSession, tables_dir: str) -> refresh.RefreshRun:
    t = _tables(spark, tables_dir)
    folder = new_run_folder(spark, "refresh")
    return refresh.refresh_run(spark, t("etl_registry"), t, f"{folder}/targets", REFRESH_TODAY,
                               registry_root=f"{folder}/registry", log_path=f"{folder}/log")


def refresh_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next refresh window and mode of every active registry target on 2025-12-31."""
    return refresh.refresh_windows(_tables(spark, tables_dir)("etl_registry"), REFRESH_TODAY)


def incremental_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry-driven refresh on 2025-12-31: status, window and new cursor per active target."""
    return refresh.run_status(spark, _refresh_once(spark, tables_dir))


def advance_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as saved after one refresh run on 2025-12-31, read back."""
    run = _refresh_once(spark, tables_dir)
    return files.registry_scan(spark, run.registry_path)


def extract_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, bytes and seconds per target of one refresh run on 2025-12-31."""
    return refresh.run_audit(spark, _refresh_once(spark, tables_dir))


def refresh_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved log of the refresh runs of 2025-12-29 to 2025-12-31: what each target did and why a failed one failed."""
    t = _tables(spark, tables_dir)
    log = refresh.daily_runs(spark, t("etl_registry"), t, new_run_folder(spark, "daily_runs"), ["2025-12-29", "2025-12-30", REFRESH_TODAY])
    return log.select("run_date", "target_table", "status", "reason", "rows_written", "new_cursor", "message")


def catch_up_until_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh runs on 2025-12-31, each with its extracts and saved registry, until no active target is still catching up."""
    t = _tables(spark, tables_dir)
    folder = new_run_folder(spark, "catch_up")
    return refresh.refresh_until_current(spark, t("etl_registry"), t, folder, REFRESH_TODAY)


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material transactions of 2025-06-01 to 2025-06-15 (closed) as a cleaned text target, read back."""
    source = _tables(spark, tables_dir)("inv_material_txns")
    target = PublishedTable(spark, f"{new_run_folder(spark, 'extract')}/dw_material_txns")
    extract = refresh.windowed_extract(source, "transaction_date", "2025-06-01", "2025-06-15")
    target.replace(extract)
    return target.read(extract.schema)


def backfill_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pending 14-day slices of material transactions from 2025-06-01, written in one job."""
    source = _tables(spark, tables_dir)("inv_material_txns")
    target = f"{new_run_folder(spark, 'backfill')}/dw_material_txns"
    return refresh.backfill_slices(spark, source, "transaction_date", "2025-06-01", REFRESH_TODAY, target)


def rolling_refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status history target replaced by the last 30 days; an earlier day's refresh is replaced."""
    source = _tables(spark, tables_dir)("wie_wo_status_history")
    target = PublishedTable(spark, f"{new_run_folder(spark, 'rolling')}/dw_wo_status_history")
    refresh.rolling_refresh(source, "status_change_date", target, "2025-12-30")
    refresh.rolling_refresh(source, "status_change_date", target, REFRESH_TODAY)
    return target.read(cleaning.clean_extract(source).schema)


ACCUMULATE_REGISTRY = [("dw_material_txns", "sql/inv_material_txns.sql", None, "transaction_date",
                        "2025-06-01", 30, True)]


def rolling_refresh_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up and rolling refreshes of material transactions into a target kept by day."""
    t = _tables(spark, tables_dir)
    folder = new_run_folder(spark, "accumulate")
    registry = spark.createDataFrame(ACCUMULATE_REGISTRY, files.REGISTRY_SCHEMA)
    refresh.refresh_until_current(spark, registry, t, folder, REFRESH_TODAY, layout="accumulate", day_column="txn_day")
    schema = cleaning.clean_extract(t("inv_material_txns")).schema.add("txn_day", "date")
    return PublishedTable(spark, f"{folder}/targets/dw_material_txns").read(schema)


# Stored report responses.

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir)("report_responses")


def payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag, decoded size and kind of the file inside every successful response."""
    return payloads.payload_decode(_responses(spark, tables_dir))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot become rows, with a reason and the service's error message."""
    return payloads.response_quarantine(_responses(spark, tables_dir))


def payload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every good CSV payload as one long text table."""
    return payloads.payload_cells(payloads.records_of(_responses(spark, tables_dir)))


def payload_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, unique column names of every good payload's header."""
    return payloads.payload_header_names(payloads.records_of(_responses(spark, tables_dir)))


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and missing-cell count of every column of every good payload."""
    return payloads.csv_infer_types(payloads.records_of(_responses(spark, tables_dir)))


def stored_report_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All responses turned into rows per report and an error table; one outcome row per response."""
    folder = new_run_folder(spark, "stored_reports")
    return stored_reports.extract_reports(spark, _responses(spark, tables_dir), folder)


def report_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report tables built month by month; when each column got its type and when that widened."""
    return stored_reports.report_type_history(spark, _responses(spark, tables_dir), new_run_folder(spark, "report_types"))


def extract_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored extracts whose header lacks a column that their typed table needs."""
    return shaping.extract_header_check(_responses(spark, tables_dir))


def _typed_report(spark: SparkSession, tables_dir: str, label: str, build) -> DataFrame:
    table = build(_responses(spark, tables_dir))
    target = f"{new_run_folder(spark, label)}/{label}"
    table.write.mode("overwrite").option("compression", "snappy").parquet(target)
    return spark.read.parquet(target)


def approval_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending approvals with hours in approval and an ageing bucket, written as Parquet."""
    return _typed_report(spark, tables_dir, "approval_ageing", shaping.approval_ageing)


def po_details_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase-order details in their fixed column order."""
    return _typed_report(spark, tables_dir, "po_details", shaping.po_details)


def po_drafts_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed draft purchase orders."""
    return _typed_report(spark, tables_dir, "po_drafts", shaping.po_drafts)


def inbound_transfers_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inbound and direct transfer lines."""
    return _typed_report(spark, tables_dir, "transfers", shaping.transfers)


def sales_orders_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed open sales lines with stale manual reservations shown as cancelled."""
    return _typed_report(spark, tables_dir, "sales_orders", shaping.sales_orders)


def work_order_list_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed work-order history extract."""
    return _typed_report(spark, tables_dir, "work_order_list", shaping.work_order_list)


def work_order_anomalies_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed completion-before-issue extract."""
    return _typed_report(spark, tables_dir, "work_order_anomalies", shaping.work_order_anomalies)


def vendor_returns_shaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed return-to-vendor extract."""
    return _typed_report(spark, tables_dir, "vendor_returns", shaping.vendor_returns)


# Streams. Each reads its table's files as landed input, runs to the end of what has landed, and is
# then started once more from the same checkpoint, which must add nothing.

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    """Where the table's files land, whether it is one file or a folder of them, and the table for its schema.

    A stream reads folders only. A path with a pattern stands for what it matches, so it takes both.
    """
    tables = _tables(spark, tables_dir)
    return tables.path(name).replace(tables.suffix, f"[.]{tables.suffix[1:]}"), tables(name)


def refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status history appended continuously to a cleaned target; a restart adds no rows."""
    landing, table = _stream_source(spark, tables_dir, "wie_wo_status_history")
    folder = new_run_folder(spark, "refresh_stream")
    target = PublishedTable(spark, f"{folder}/target")
    for _ in range(2):
        refresh_streams.refresh_stream(spark, landing, table.schema, target, f"{folder}/checkpoint")
    return target.read(cleaning.clean_extract(table).schema)


def wo_anomaly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion-before-issue orders kept current over material transactions read as a stream."""
    landing, table = _stream_source(spark, tables_dir, "inv_material_txns")
    types = _tables(spark, tables_dir)("inv_transaction_types_vl")
    folder = new_run_folder(spark, "anomaly_stream")
    for _ in range(2):
        anomaly_stream.start_anomaly_stream(spark, landing, table.schema, types, f"{folder}/log",
                                            f"{folder}/checkpoint").awaitTermination()
    return anomaly_stream.current_anomalies(spark, f"{folder}/log")


def response_stream_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report extraction over responses read as a stream; a restart repeats nothing."""
    landing, table = _stream_source(spark, tables_dir, "report_responses")
    folder = new_run_folder(spark, "response_stream")
    result = None
    for _ in range(2):
        result = response_streams.response_stream_extract(spark, landing, table.schema, f"{folder}/out",
                                                          f"{folder}/checkpoint")
    return result


def sql_query_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work orders of a unit planned in a period, counted per organisation by SQL with bound values, as CSV."""
    args = {"unit": "ea", "first_day": "2025-01-01", "end_day": "2025-07-01"}
    orders = {"wie_work_orders_b": _tables(spark, tables_dir)("wie_work_orders_b")}
    return sql.sql_query_csv(spark, sql.PLANNED_ORDERS_SQL, args, orders, new_run_folder(spark, "sql_query"))


# Reference SQL (DuckDB) for the registry and CSV round trips: every row back unchanged (text for the
# CSV, with NULL for empty text and timestamps to the second).
REGISTRY_ROUNDTRIP_SQL = """
SELECT target_table, sql_url, date_filter_pattern, date_column, cursor_date, lookback_days, is_active,
  coalesce(is_active, false) AS active
FROM etl_registry"""

CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT CAST(work_definition_id AS VARCHAR) AS work_definition_id, CAST(organization_id AS VARCHAR) AS organization_id,
  CAST(work_definition_name_id AS VARCHAR) AS work_definition_name_id,
  NULLIF(work_definition_header_name, '') AS work_definition_header_name,
  strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date
FROM wis_work_definitions"""

# Reference SQL (DuckDB) for the item table as cleaned text.
CLEAN_EXTRACT_TEXT_SQL = f"""
SELECT CAST(inventory_item_id AS VARCHAR) AS inventory_item_id, CAST(organization_id AS VARCHAR) AS organization_id,
  {cleaning.sql_clean_text('item_number')} AS item_number, {cleaning.sql_clean_text('description')} AS description,
  {cleaning.sql_clean_text('primary_uom_code')} AS primary_uom_code,
  {cleaning.sql_clean_text('secondary_uom_code')} AS secondary_uom_code,
  CAST(item_catalog_group_id AS VARCHAR) AS item_catalog_group_id, CAST(sales_account AS VARCHAR) AS sales_account,
  CAST(lot_control_code AS VARCHAR) AS lot_control_code, {cleaning.sql_clean_text('planner_code')} AS planner_code,
  {cleaning.sql_clean_text('qty_rcv_exception_code')} AS qty_rcv_exception_code,
  {cleaning.sql_clean_number('qty_rcv_tolerance')} AS qty_rcv_tolerance,
  {cleaning.sql_clean_text('created_by')} AS created_by, {cleaning.sql_clean_text('enabled_flag')} AS enabled_flag,
  {cleaning.sql_clean_text('lot_status_enabled')} AS lot_status_enabled,
  {cleaning.sql_clean_text('lot_split_enabled')} AS lot_split_enabled,
  {cleaning.sql_clean_text('inventory_item_status_code')} AS inventory_item_status_code,
  {cleaning.sql_clean_text('customer_order_enabled_flag')} AS customer_order_enabled_flag,
  {cleaning.sql_clean_time('creation_date')} AS creation_date, {cleaning.sql_clean_time('last_update_date')} AS last_update_date
FROM egp_system_items_b"""
