"""Monthly reports: stock movement, work orders by status at month end, and delivery performance.

Whole tables, no window. A month is a calendar month in UTC, given as its first day. Each report reduces its
rows to one per key and month before it looks at the months in order, so no task sorts a key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.temporal import date_literal
from tallyworks.plans.manufacturing import status_names
from tallyworks.tables import TableProvider

REFERENCE_ORDER = "doo_reference"
CANCELLED_LINES = ["CANCELED", "CANCELED_LEGACY"]
DELIVERY_AS_OF = "2026-01-01"


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def stock_roll_forward(t: TableProvider) -> DataFrame:
    """Opening balance, quantity received and issued, and closing balance per organisation, item, unit and month.

    Copies of a transaction (same id) count once. Units are compared as written and not converted. Months without a
    transaction have no row; the next row opens with the last closing balance.
    """
    keys = ["organization_id", "inventory_item_id", "uom"]
    txns = t("inv_material_txns").groupBy("transaction_id").agg(F.first(F.struct(
        "organization_id", "inventory_item_id", F.col("transaction_uom").alias("uom"),
        _month(F.col("transaction_date")).alias("month"), F.col("transaction_quantity").alias("quantity"))).alias("txn"))
    quantity = F.col("quantity")
    months = txns.select("txn.*").groupBy(*keys, "month").agg(
        F.sum(F.when(quantity > 0, quantity).otherwise(0.0)).alias("received"),
        F.sum(F.when(quantity < 0, quantity).otherwise(0.0)).alias("issued"),
        F.count(F.lit(1)).alias("transactions"))
    in_order = Window.partitionBy(*keys).orderBy("month")
    moved = F.col("received") + F.col("issued")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    balances = months.withColumn("opening", F.coalesce(F.sum(moved).over(before), F.lit(0.0)))
    return balances.select(*keys, "month", F.round("opening", 3).alias("opening"), F.round("received", 3).alias("received"),
                           F.round("issued", 3).alias("issued"), F.round(F.col("opening") + moved, 3).alias("closing"),
                           "transactions")


def wo_month_end_status(t: TableProvider) -> DataFrame:
    """Work orders in each status at every month's end, per organisation, from the first change to the latest one's month.

    An order's last change in a month decides (then the later recorded one, then the larger status id) and holds until
    its next change. Orders enter and leave a status in the months where that changes; these moves are summed per
    organisation and status before months are filled in, so orders are never repeated for every month.
    """
    history = t("wie_wo_status_history")
    last = F.max(F.struct("status_change_date", "creation_date", "new_status_id"))
    changes = (history.groupBy("work_order_id", _month(F.col("status_change_date")).alias("month")).agg(last.alias("last"))
               .join(t("wie_work_orders_b").select("work_order_id", "organization_id"), "work_order_id")
               .select("work_order_id", "organization_id", "month", F.col("last.new_status_id").alias("status_id")))
    changes = changes.withColumn("next", F.lead("month").over(Window.partitionBy("work_order_id").orderBy("month")))
    moves = changes.select("organization_id", "status_id", F.explode(F.array(
        F.struct("month", F.lit(1).alias("orders")), F.struct(F.col("next").alias("month"), F.lit(-1).alias("orders")))).alias("move"))
    moves = (moves.where(F.col("move.month").isNotNull()).groupBy("organization_id", "status_id", F.col("move.month").alias("since"))
             .agg(F.sum("move.orders").alias("orders")))
    in_order = Window.partitionBy("organization_id", "status_id").orderBy("since")
    final = history.select(F.add_months(_month(F.max("status_change_date")), 1)).scalar()
    held = moves.select("organization_id", "status_id", "since", F.sum("orders").over(in_order).alias("work_orders"),
                        F.lead("since").over(in_order).alias("until")).where("work_orders > 0")
    held = held.withColumn("until", F.coalesce("until", final))
    months = F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))
    names = status_names(t).groupBy(F.col("wo_status_id").alias("status_id")).agg(F.min("wo_status_name").alias("status_name"))
    return (held.withColumn("month", F.explode(months)).join(names, "status_id", "left")
            .select("month", "organization_id", "status_id", "status_name", "work_orders"))


def on_time_delivery(t: TableProvider, as_of=DELIVERY_AS_OF) -> DataFrame:
    """Sales lines shipped on time, late or overdue per customer and month of the requested ship date.

    Days are compared, not times. Cancelled lines, reference orders, orders without a status and lines without a
    requested date are left out. Lines not shipped and not yet due count in ``lines`` only.
    """
    lines = t("doo_fulfill_lines_all").where(
        F.col("request_ship_date").isNotNull() & ~F.coalesce(F.col("status_code").isin(CANCELLED_LINES), F.lit(False)))
    headers = t("doo_headers_all").where(F.col("status_code") != REFERENCE_ORDER).select("header_id", "sold_to_party_id")
    wanted, shipped = F.to_date("request_ship_date"), F.to_date("actual_ship_date")
    counts = (lines.join(headers, "header_id")
              .groupBy("sold_to_party_id", _month(F.col("request_ship_date")).alias("request_month"))
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(shipped <= wanted).alias("on_time"),
                   F.count_if(shipped > wanted).alias("late"),
                   F.count_if(shipped.isNull() & (wanted < date_literal(as_of))).alias("overdue")))
    due = F.col("on_time") + F.col("late") + F.col("overdue")
    return counts.withColumn("on_time_share", F.when(due > 0, F.col("on_time") / due))


# Reference SQL (DuckDB) for the reports above.
STOCK_ROLL_FORWARD_SQL = """
WITH txns AS (
  SELECT DISTINCT ON (transaction_id) organization_id, inventory_item_id, transaction_uom AS uom,
    CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_quantity AS q
  FROM inv_material_txns
)
SELECT a.organization_id, a.inventory_item_id, a.uom, a.month,
  round(coalesce((SELECT sum(b.q) FROM txns b WHERE b.organization_id = a.organization_id
    AND b.inventory_item_id = a.inventory_item_id AND b.uom = a.uom AND b.month < a.month), 0), 3) AS opening,
  round(coalesce(sum(a.q) FILTER (a.q > 0), 0), 3) AS received, round(coalesce(sum(a.q) FILTER (a.q < 0), 0), 3) AS issued,
  round((SELECT sum(b.q) FROM txns b WHERE b.organization_id = a.organization_id
    AND b.inventory_item_id = a.inventory_item_id AND b.uom = a.uom AND b.month <= a.month), 3) AS closing,
  count(*) AS transactions
FROM txns a GROUP BY a.organization_id, a.inventory_item_id, a.uom, a.month"""

WO_MONTH_END_STATUS_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(status_change_date)), max(status_change_date),
    INTERVAL 1 MONTH)) AS DATE) AS month
  FROM wie_wo_status_history
), standing AS (
  SELECT m.month, h.work_order_id,
    arg_max(h.new_status_id, (h.status_change_date, h.creation_date, h.new_status_id)) AS status_id
  FROM months m JOIN wie_wo_status_history h ON h.status_change_date < m.month + INTERVAL 1 MONTH
  GROUP BY m.month, h.work_order_id
)
SELECT s.month, w.organization_id, s.status_id,
  (SELECT min(n.wo_status_name) FROM wie_wo_statuses_tl n WHERE n.wo_status_id = s.status_id AND n.language = 'US')
    AS status_name, count(*) AS work_orders
FROM standing s JOIN wie_work_orders_b w ON w.work_order_id = s.work_order_id
GROUP BY s.month, w.organization_id, s.status_id"""

ON_TIME_DELIVERY_SQL = """
WITH due AS (
  SELECT h.sold_to_party_id, CAST(l.request_ship_date AS DATE) AS wanted, CAST(l.actual_ship_date AS DATE) AS shipped
  FROM doo_fulfill_lines_all l JOIN doo_headers_all h ON h.header_id = l.header_id
  WHERE l.request_ship_date IS NOT NULL AND h.status_code <> 'doo_reference'
    AND (l.status_code IS NULL OR l.status_code NOT IN ('CANCELED', 'CANCELED_LEGACY'))
), counts AS (
  SELECT sold_to_party_id, CAST(date_trunc('month', wanted) AS DATE) AS request_month, count(*) AS lines,
    count(*) FILTER (shipped <= wanted) AS on_time, count(*) FILTER (shipped > wanted) AS late,
    count(*) FILTER (shipped IS NULL AND wanted < DATE '2026-01-01') AS overdue
  FROM due GROUP BY ALL
)
SELECT *, CASE WHEN on_time + late + overdue > 0 THEN on_time / (on_time + late + overdue) END AS on_time_share
FROM counts"""
