"""Audits of the manufacturing data itself: out-of-sequence activity and status-history quality.

Whole tables, no window. Each audit aggregates before it joins where the rule allows, so the shuffle
carries one row per key and map task rather than raw transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.temporal import days_between
from tallyworks.plans.manufacturing import _wip_transactions, is_completion, is_issue, status_names
from tallyworks.operators.aggregates import join_spreading_hot_keys
from tallyworks.tables import TableProvider

HISTORY_COLUMNS = ["work_order_id", "organization_id", "old_status_id", "new_status_id", "reason",
                   "status_change_date", "creation_date"]
LATE_AFTER_DAYS = 30


def issue_after_close_audit(t: TableProvider) -> DataFrame:
    """Closed work orders that received material issues after their close time.

    The latest issue of each order, summed before the shuffle, tells which orders have late issues. Only
    those meet their issues again, with an order's issues spread over several tasks if they are very many, and the
    earliest late one is summed before its shuffle too.
    """
    issues = (_wip_transactions(t, is_issue(F.col("transaction_type_name")))
              .select(F.col("transaction_source_id").alias("work_order_id"), "transaction_date"))
    latest = issues.groupBy("work_order_id").agg(F.max("transaction_date").alias("last_late_issue"))
    closed = (t("wie_work_orders_b").where(F.col("closed_date").isNotNull())
              .select("work_order_id", "work_order_number", "closed_date"))
    late = latest.join(closed, "work_order_id").where(F.col("last_late_issue") > F.col("closed_date"))
    return (
        join_spreading_hot_keys(issues, late, "work_order_id")
        .where(F.col("transaction_date") > F.col("closed_date"))
        .groupBy("work_order_id", "work_order_number", "closed_date")
        .agg(F.min("transaction_date").alias("first_late_issue"), F.max("last_late_issue").alias("last_late_issue"))
    )


def completion_before_release_audit(t: TableProvider) -> DataFrame:
    """Orders whose first product completion is before release, or that were never released."""
    first_completion = (_wip_transactions(t, is_completion(F.col("transaction_type_name")))
                        .groupBy(F.col("transaction_source_id").alias("work_order_id"))
                        .agg(F.min("transaction_date").alias("first_completion_date")))
    orders = t("wie_work_orders_b").select("work_order_id", "work_order_number", "released_date")
    return (
        first_completion.join(orders, "work_order_id")
        .where(F.col("released_date").isNull() | (F.col("first_completion_date") < F.col("released_date")))
        .select("work_order_id", "work_order_number", "released_date", "first_completion_date")
    )


def orphan_status_history(t: TableProvider) -> DataFrame:
    """History rows the status reports drop silently, with the first failing test as ``problem``.

    Tests in order: no work order, old status without a US name (NULL old status is fine), new status
    without one, the order's current status without one. Status ids are a small code table, so their
    membership tests are broadcast left joins.
    """
    known = status_names(t).select("wo_status_id").distinct()
    history = t("wie_wo_status_history")
    orders = t("wie_work_orders_b").select("work_order_id", "work_order_status_id",
                                           F.lit(True).alias("__has_order"))
    flagged = (
        history.join(orders, "work_order_id", "left")
        .join(known.select(F.col("wo_status_id").alias("old_status_id"), F.lit(True).alias("__old_ok")),
              "old_status_id", "left")
        .join(known.select(F.col("wo_status_id").alias("new_status_id"), F.lit(True).alias("__new_ok")),
              "new_status_id", "left")
        .join(known.select(F.col("wo_status_id").alias("work_order_status_id"), F.lit(True).alias("__cur_ok")),
              "work_order_status_id", "left")
    )
    problem = (
        F.when(F.col("__has_order").isNull(), F.lit("work_order"))
        .when(F.col("old_status_id").isNotNull() & F.col("__old_ok").isNull(), F.lit("old_status"))
        .when(F.col("__new_ok").isNull(), F.lit("new_status"))
        .when(F.col("__cur_ok").isNull(), F.lit("current_status"))
    )
    return (flagged.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*HISTORY_COLUMNS, "problem"))


def duplicate_history_rows(t: TableProvider) -> DataFrame:
    """Distinct history rows that occur more than once, with their number of copies (NULL equals NULL)."""
    return (t("wie_wo_status_history").groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_status_rows(t: TableProvider, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """History rows recorded more than ``late_after_days`` x 24 hours after the change they record."""
    delay = days_between(F.col("status_change_date"), F.col("creation_date"))
    history = t("wie_wo_status_history")
    return (history.where(F.col("creation_date") > F.col("status_change_date")
                          + F.expr(f"INTERVAL {int(late_after_days)} DAYS"))
            .select(*HISTORY_COLUMNS, delay.alias("delay_days")))


TXN_COLUMNS = ["transaction_id", "inventory_item_id", "organization_id", "transaction_source_id",
               "transaction_source_type_id", "transaction_type_id", "transaction_quantity", "transaction_uom",
               "subinventory_code", "transaction_date", "creation_date"]


def orphan_material_txns(t: TableProvider) -> DataFrame:
    """Work-order transactions the manufacturing reports drop silently, with the first failing test.

    Tests in order: ``transaction_type`` (type id not in the type table), ``work_order`` (source id not
    a work order). Repeated rows are kept. Work order ids are unique, so they are joined as they are, which
    lets adaptive execution split an order with very many transactions.
    """
    txns = t("inv_material_txns").where(F.col("transaction_source_type_id") == 5)
    types = t("inv_transaction_types_vl").select("transaction_type_id").distinct().withColumn("__type_ok", F.lit(True))
    orders = (t("wie_work_orders_b").select(F.col("work_order_id").alias("transaction_source_id"))
              .withColumn("__order_ok", F.lit(True)))
    problem = (F.when(F.col("__type_ok").isNull(), F.lit("transaction_type"))
               .when(F.col("__order_ok").isNull(), F.lit("work_order")))
    return (txns.join(types, "transaction_type_id", "left").join(orders, "transaction_source_id", "left")
            .withColumn("problem", problem).where(F.col("problem").isNotNull()).select(*TXN_COLUMNS, "problem"))


def duplicate_material_txns(t: TableProvider) -> DataFrame:
    """Transactions landed more than once (copies share their id), with how many copies."""
    return (t("inv_material_txns").groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_material_txns(t: TableProvider, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Transactions recorded more than ``late_after_days`` x 24 hours after their transaction time,
    which a rolling refresh on transaction time over that many days never sees."""
    delay = days_between(F.col("transaction_date"), F.col("creation_date"))
    return (t("inv_material_txns")
            .where(F.col("creation_date") > F.col("transaction_date") + F.expr(f"INTERVAL {int(late_after_days)} DAYS"))
            .select(*TXN_COLUMNS, delay.alias("delay_days")))


# Reference SQL (DuckDB) for the audits above.

ISSUE_AFTER_CLOSE_AUDIT_SQL = """
SELECT w.work_order_id, w.work_order_number, w.closed_date,
  min(m.transaction_date) AS first_late_issue, max(m.transaction_date) AS last_late_issue
FROM wie_work_orders_b w
JOIN inv_material_txns m ON m.transaction_source_id = w.work_order_id AND m.transaction_source_type_id = 5
JOIN inv_transaction_types_vl ty ON ty.transaction_type_id = m.transaction_type_id
WHERE w.closed_date IS NOT NULL AND contains(ty.transaction_type_name, 'Material Issue')
  AND m.transaction_date > w.closed_date
GROUP BY w.work_order_id, w.work_order_number, w.closed_date"""

COMPLETION_BEFORE_RELEASE_AUDIT_SQL = """
WITH c AS (
  SELECT m.transaction_source_id AS work_order_id, min(m.transaction_date) AS first_completion_date
  FROM inv_material_txns m JOIN inv_transaction_types_vl ty ON ty.transaction_type_id = m.transaction_type_id
  WHERE m.transaction_source_type_id = 5 AND contains(ty.transaction_type_name, 'Product Completion')
  GROUP BY 1)
SELECT w.work_order_id, w.work_order_number, w.released_date, c.first_completion_date
FROM c JOIN wie_work_orders_b w ON w.work_order_id = c.work_order_id
WHERE w.released_date IS NULL OR c.first_completion_date < w.released_date"""

ORPHAN_STATUS_HISTORY_SQL = """
WITH us AS (SELECT DISTINCT wo_status_id FROM wie_wo_statuses_tl WHERE language = 'US')
SELECT h.*, CASE
    WHEN w.work_order_id IS NULL THEN 'work_order'
    WHEN h.old_status_id IS NOT NULL AND h.old_status_id NOT IN (SELECT wo_status_id FROM us) THEN 'old_status'
    WHEN h.new_status_id NOT IN (SELECT wo_status_id FROM us) THEN 'new_status'
    WHEN w.work_order_status_id IS NULL OR w.work_order_status_id NOT IN (SELECT wo_status_id FROM us)
      THEN 'current_status'
  END AS problem
FROM wie_wo_status_history h LEFT JOIN wie_work_orders_b w ON w.work_order_id = h.work_order_id
WHERE problem IS NOT NULL"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT work_order_id, organization_id, old_status_id, new_status_id, reason, status_change_date, creation_date,
  count(*) AS copies
FROM wie_wo_status_history GROUP BY ALL HAVING count(*) > 1"""

LATE_STATUS_ROWS_SQL = """
SELECT *, date_diff('microsecond', status_change_date, creation_date) / 86400e6 AS delay_days
FROM wie_wo_status_history WHERE creation_date > status_change_date + INTERVAL 30 DAY"""

ORPHAN_MATERIAL_TXNS_SQL = """
SELECT m.*, CASE WHEN m.transaction_type_id NOT IN (SELECT transaction_type_id FROM inv_transaction_types_vl)
                   THEN 'transaction_type'
                 WHEN m.transaction_source_id NOT IN (SELECT work_order_id FROM wie_work_orders_b) THEN 'work_order'
            END AS problem
FROM inv_material_txns m
WHERE m.transaction_source_type_id = 5 AND problem IS NOT NULL"""

DUPLICATE_MATERIAL_TXNS_SQL = """
SELECT *, count(*) AS copies FROM inv_material_txns GROUP BY ALL HAVING count(*) > 1"""

LATE_MATERIAL_TXNS_SQL = """
SELECT *, date_diff('microsecond', transaction_date, creation_date) / 86400e6 AS delay_days
FROM inv_material_txns WHERE creation_date > transaction_date + INTERVAL 30 DAY"""
