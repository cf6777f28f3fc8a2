"""Stock and warehouse reports: age of the stock on hand, deliveries still waiting, transactions merged as recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.rules import RELEASE_STATUS_LABELS, release_status_label
from tallyworks.functions.temporal import date_literal, ntz_literal
from tallyworks.operators.ordered import total_before
from tallyworks.sources.published import PublishedTable
from tallyworks.tables import TableProvider

AS_OF = "2026-01-01"
DAY_MICROS = 86_400_000_000
FINISHED_RELEASES = ["C", "D", "X"]  # shipped, cancelled, not applicable
LATE_AFTER = "INTERVAL 30 DAYS"


def stock_ageing(t: TableProvider, as_of=AS_OF) -> DataFrame:
    """How old the stock on hand is per organisation, item and unit, if the oldest stock is always used first.

    Then what is on hand are the latest receipts that make it up, the oldest of them only in part. Copies of a
    transaction (same id) count once. Quantities count in thousandths, so sums don't depend on the order of rows.
    """
    keys = ["organization_id", "inventory_item_id", "uom"]
    thousandths = (F.round("transaction_quantity", 3).cast("decimal(28,3)") * 1000).cast("bigint")
    txns = (t("inv_material_txns").where(F.col("transaction_date") < ntz_literal(as_of)).groupBy("transaction_id").agg(F.first(F.struct(
        "organization_id", "inventory_item_id", F.col("transaction_uom").alias("uom"), thousandths.alias("quantity"),
        (F.unix_micros(ntz_literal(as_of).cast("timestamp")) - F.unix_micros(F.col("transaction_date").cast("timestamp"))).alias("age"))).alias("txn")))
    moves = txns.select("txn.*").groupBy(*keys, "age").agg(
        F.sum("quantity").alias("moved"), F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("received"))
    on_hand = moves.groupBy(*keys).agg(F.sum("moved").alias("on_hand")).where("on_hand > 0")
    held = (total_before(moves.where("received > 0"), keys, "age", "received", DAY_MICROS).join(on_hand, keys).where("before < on_hand")
            .withColumn("counted", F.least("received", F.col("on_hand") - F.col("before"))))
    weighted = F.sum(F.col("counted").cast("decimal(19,0)") * F.col("age").cast("decimal(18,0)"))
    return held.groupBy(*keys, "on_hand").agg(
        F.max("age").alias("oldest"), weighted.cast("double").alias("weighted"),
        F.sum(F.when(F.col("age") > 365 * DAY_MICROS, F.col("counted")).otherwise(0)).alias("old")).select(
        *keys, (F.col("on_hand") / 1000).alias("on_hand"),
        F.timestamp_micros(F.unix_micros(ntz_literal(as_of).cast("timestamp")) - F.col("oldest")).cast("timestamp_ntz").alias("oldest_receipt"),
        (F.col("weighted") / F.col("on_hand") / DAY_MICROS).alias("average_age_days"), (F.col("old") / 1000).alias("over_one_year"))


def delivery_backlog(t: TableProvider, as_of=AS_OF) -> DataFrame:
    """Delivery details not shipped, cancelled or void, per organisation, kind of order and release status.

    A detail of a transfer names the transfer order's own id, which is no sales header. It is overdue if its fulfilment
    line was to ship on a day before ``as_of``.
    """
    status = F.col("released_status")
    waiting = t("wsh_delivery_details").where(status.isNull() | ~status.isin(FINISHED_RELEASES))
    sales = t("doo_headers_all").select(F.col("header_id").alias("source_header_id"), F.lit("sales").alias("kind"))
    lines = t("doo_fulfill_lines_all").select(F.col("fulfill_line_id").alias("source_shipment_id"), "request_ship_date")
    return (waiting.join(sales, "source_header_id", "left").join(lines, "source_shipment_id", "left")
            .groupBy("organization_id", F.coalesce("kind", F.lit("transfer")).alias("order_kind"), release_status_label(status).alias("release_status"))
            .agg(F.count("*").alias("details"), F.countDistinct("source_header_id").alias("orders"),
                 F.count_if(F.to_date("request_ship_date") < date_literal(as_of)).alias("overdue"),
                 F.min("last_update_date").alias("oldest_update")))


MERGE_SCHEMA = T.StructType([
    T.StructField("run_month", T.DateType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("repeated", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def merge_recorded(target: PublishedTable, recorded: DataFrame, label: str) -> tuple[int, int, int]:
    """Add the transactions that ``target`` lacks, each once; returns rows read, inserted, and inserted late.

    Late ones were recorded over 30 days after they happened. Only ids of the target are read, and only new rows are
    written, so merging the same rows again changes nothing.
    """
    before = target.state()
    source, fresh = Observation(), Observation()
    columns = recorded.columns
    rows = (recorded.observe(source, F.count(F.lit(1)).alias("rows"))
            .groupBy("transaction_id").agg(F.min(F.struct(*columns)).alias("row")).select("row.*"))
    if before.parts:
        rows = rows.join(target.read(recorded.schema).select("transaction_id"), "transaction_id", "left_anti").select(*columns)
    late = F.col("creation_date") > F.col("transaction_date") + F.expr(LATE_AFTER)
    done = target.write(rows.observe(fresh, F.count_if(late).alias("late")), name=f"{label} {before.number}")
    if done.rows:
        target.save(before, before.parts | done.parts)
    return int(source.get["rows"]), done.rows, int(fresh.get["late"])


def late_txn_merge(spark: SparkSession, transactions: DataFrame, target: PublishedTable) -> DataFrame:
    """Merge material transactions month by month as they were recorded; one row per month.

    A refresh by transaction date never sees what is recorded after its window has passed. This one goes by the date of
    recording and keeps everything.
    """
    month = F.trunc("creation_date", "month")
    months = [r[0] for r in transactions.select(month).distinct().orderBy(month).collect()]
    result, held = [], 0
    for first in months:
        start = date_literal(first).cast("timestamp_ntz")
        end = F.add_months(date_literal(first), 1).cast("timestamp_ntz")
        recorded = transactions.where((F.col("creation_date") >= start) & (F.col("creation_date") < end))
        read, inserted, late = merge_recorded(target, recorded, f"{first:%Y-%m}")
        held += inserted
        result.append((first, read, inserted, read - inserted, late, held))
    return spark.createDataFrame(result, MERGE_SCHEMA)


# Reference SQL (DuckDB) for the three reports.
STOCK_AGEING_SQL = """
WITH txns AS (
  SELECT DISTINCT ON (transaction_id) organization_id, inventory_item_id, transaction_uom AS uom, transaction_date,
    CAST(round(transaction_quantity, 3) AS DECIMAL(28, 3)) AS quantity
  FROM inv_material_txns WHERE transaction_date < TIMESTAMP '2026-01-01'
), stock AS (
  SELECT organization_id, inventory_item_id, uom, sum(quantity) AS on_hand FROM txns GROUP BY ALL HAVING sum(quantity) > 0
), receipts AS (
  SELECT t.*, s.on_hand, coalesce(sum(quantity) OVER (PARTITION BY organization_id, inventory_item_id, uom
    ORDER BY transaction_date DESC, quantity ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM txns t JOIN stock s USING (organization_id, inventory_item_id, uom) WHERE quantity > 0
), held AS (
  SELECT *, least(quantity, on_hand - later) AS counted, epoch(TIMESTAMP '2026-01-01' - transaction_date) / 86400 AS age
  FROM receipts WHERE later < on_hand
)
SELECT organization_id, inventory_item_id, uom, CAST(on_hand AS DOUBLE) AS on_hand, min(transaction_date) AS oldest_receipt,
  sum(counted * age) / CAST(on_hand AS DOUBLE) AS average_age_days,
  CAST(coalesce(sum(counted) FILTER (WHERE age > 365), 0) AS DOUBLE) AS over_one_year
FROM held GROUP BY organization_id, inventory_item_id, uom, held.on_hand"""

DELIVERY_BACKLOG_SQL = f"""
WITH labels(code, label) AS (VALUES {', '.join(f"('{c}', '{label}')" for c, label in RELEASE_STATUS_LABELS.items())})
SELECT d.organization_id, CASE WHEN h.header_id IS NULL THEN 'transfer' ELSE 'sales' END AS order_kind,
  coalesce(l.label, d.released_status) AS release_status, count(*) AS details, count(DISTINCT d.source_header_id) AS orders,
  count(*) FILTER (WHERE CAST(f.request_ship_date AS DATE) < DATE '2026-01-01') AS overdue, min(d.last_update_date) AS oldest_update
FROM wsh_delivery_details d LEFT JOIN doo_headers_all h ON h.header_id = d.source_header_id
LEFT JOIN doo_fulfill_lines_all f ON f.fulfill_line_id = d.source_shipment_id LEFT JOIN labels l ON l.code = d.released_status
WHERE d.released_status IS NULL OR d.released_status NOT IN ('C', 'D', 'X') GROUP BY 1, 2, 3"""

LATE_TXN_MERGE_SQL = """
WITH monthly AS (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS run_month, * FROM inv_material_txns),
first_seen AS (
  SELECT transaction_id, min(run_month) AS run_month, arg_min(creation_date > transaction_date + INTERVAL 30 DAY, creation_date) AS late
  FROM monthly GROUP BY transaction_id
), added AS (SELECT run_month, count(*) AS inserted, count(*) FILTER (WHERE late) AS late FROM first_seen GROUP BY run_month)
SELECT run_month, rows_read, coalesce(inserted, 0) AS inserted, rows_read - coalesce(inserted, 0) AS repeated,
  coalesce(late, 0) AS late, CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run_month) AS BIGINT) AS target_rows
FROM (SELECT run_month, count(*) AS rows_read FROM monthly GROUP BY run_month) LEFT JOIN added USING (run_month)"""
