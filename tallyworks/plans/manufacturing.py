"""Manufacturing reports over work orders, their status history and material transactions.

Joins follow the reports' business keys: history to work order on the order id, organisation on the
history row's organisation, item on the order's item and organisation, and status names in language
``US``. No join carries a broadcast hint: the planner broadcasts a side only when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` (code tables such as status names and transaction
types), and adaptive execution re-checks measured sizes at run time, turning a filtered side that
proves small into a broadcast and splitting a skewed key's partition. Everything else joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rules import ageing_bucket
from tallyworks.functions.temporal import DAY_FORMAT, SECOND_FORMAT, as_of_clock, hours_between, local_time_text
from tallyworks.functions.text import concat_text, upper_trim
from tallyworks.operators.aggregates import join_spreading_hot_keys, ordered_text
from tallyworks.operators.ordered import exact_percentiles, with_next
from tallyworks.operators.predicates import OptionalFilter, date_window, optional_filters
from tallyworks.tables import TableProvider

WINDOW_START = "2025-01-01"
WINDOW_END = "2025-03-31"
LANGUAGE = "US"
ISSUE_TEXT = "Material Issue"
COMPLETION_TEXT = "Product Completion"
WIP_SOURCE_TYPE = 5


def status_names(t: TableProvider, language: str = LANGUAGE) -> DataFrame:
    """``wo_status_id``, ``wo_status_name`` in one language (a small code table)."""
    return (t("wie_wo_statuses_tl").where(F.col("language") == language)
            .select("wo_status_id", "wo_status_name"))


def organisations(t: TableProvider) -> DataFrame:
    return t("inv_organization_definitions_v").select("organization_id", "organization_code", "organization_name")


def work_definitions(t: TableProvider) -> DataFrame:
    return t("wis_work_definitions").select("work_definition_id", "work_definition_name_id",
                                            "work_definition_header_name")


def _work_orders(t: TableProvider) -> DataFrame:
    return t("wie_work_orders_b").select(
        "work_order_id", F.col("organization_id").alias("wo_organization_id"), "inventory_item_id",
        "work_definition_id", "work_order_status_id", "work_order_number", "uom_code",
        "planned_start_quantity", "completed_quantity", "creation_date", "planned_start_date",
        "released_date", "actual_completion_date", "closed_date", "canceled_date")


def _items_by_order_org(t: TableProvider) -> DataFrame:
    return t("egp_system_items_b").select(
        "inventory_item_id", F.col("organization_id").alias("wo_organization_id"), "item_number")


def status_transitions(t: TableProvider, start=WINDOW_START, end=WINDOW_END,
                       require_current_status: bool = True, with_closes: bool = False) -> DataFrame:
    """Windowed history rows with their order, organisation, item and US status names (raw values).

    ``with_closes`` adds each order's ``first_close`` and ``last_close``. They join the orders, one row each, before
    the history does, so the history is shuffled by order once, and a hot order's rows are spread over tasks.

    Every join but the work definition is inner, so a row missing any of them is dropped; a repeated
    dimension key multiplies rows.
    """
    history = (t("wie_wo_status_history")
               .where(date_window(F.col("status_change_date"), start, end, "closed"))
               .withColumnRenamed("creation_date", "date_change"))
    names = status_names(t)
    orders = _work_orders(t).drop("creation_date")
    if with_closes:
        matched = join_spreading_hot_keys(history, orders.join(close_times(t), "work_order_id", "left"), "work_order_id")
    else:
        matched = history.join(orders, "work_order_id")
    rows = (
        matched.join(organisations(t).drop("organization_code"), "organization_id")
        .join(_items_by_order_org(t), ["inventory_item_id", "wo_organization_id"])
        .join(names.toDF("old_status_id", "from_status"), "old_status_id")
        .join(names.toDF("new_status_id", "to_status"), "new_status_id")
    )
    if require_current_status:
        rows = rows.join(names.toDF("work_order_status_id", "current_status"), "work_order_status_id")
    return rows.join(work_definitions(t), "work_definition_id", "left")


def _sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("work_order_name"), F.asc_nulls_last("__ts"),
                      F.asc_nulls_last("date_change"), F.asc_nulls_last("from_status"),
                      F.asc_nulls_last("to_status"), F.asc_nulls_last("inventory_organization_name")
                      ).drop("__ts")


def _transition_columns(close_name: str, with_closes: bool) -> list[Column]:
    cols = [
        F.col("organization_name").alias("inventory_organization_name"),
        F.col("work_order_number").alias("work_order_name"),
        F.col("work_definition_header_name").alias("process_name"),
        F.col("item_number").alias("item"),
        F.col("planned_start_quantity").alias("planned_quantity"),
        F.col("completed_quantity").alias("actual_output_quantity"),
        F.col("uom_code").alias("uom"),
        local_time_text(F.col("planned_start_date")).alias("start_date"),
        local_time_text(F.col("closed_date")).alias(close_name),
        local_time_text(F.col("canceled_date")).alias("canceled_date"),
    ]
    if with_closes:
        cols += [local_time_text(F.col("first_close")).alias("first_close_date"),
                 local_time_text(F.col("last_close")).alias("last_close_date")]
    cols += [
        local_time_text(F.col("status_change_date")).alias("status_change_date"),
        F.col("from_status"), F.col("to_status"), F.col("reason"), F.col("date_change"),
        F.col("status_change_date").alias("__ts"),
    ]
    return cols


def wo_status_changes(t: TableProvider, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Status transitions in the window, times shown in Jakarta time, sorted by work order."""
    rows = status_transitions(t, start, end)
    return _sorted(rows.select(*_transition_columns("close_date", with_closes=False)))


def close_times(t: TableProvider) -> DataFrame:
    """Per work order, earliest and latest move into a status whose US name reads CLOSED, all history.

    ``min``/``max`` aggregate partially on the map side, so a hot order costs one row per task.
    """
    closed_ids = status_names(t).where(upper_trim(F.col("wo_status_name")) == "CLOSED").select(
        F.col("wo_status_id").alias("new_status_id"))
    return (
        t("wie_wo_status_history").select("work_order_id", "new_status_id", "status_change_date")
        .join(closed_ids, "new_status_id", "left_semi")
        .groupBy("work_order_id")
        .agg(F.min("status_change_date").alias("first_close"), F.max("status_change_date").alias("last_close"))
    )


def wo_history_with_closes(t: TableProvider, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Windowed transitions plus each order's first and last close over its whole history."""
    rows = status_transitions(t, start, end, with_closes=True)
    return _sorted(rows.select(*_transition_columns("close_date_system", with_closes=True)))


def wo_reopened_cross_month(t: TableProvider, start=WINDOW_START, end=WINDOW_END,
                            filters: Iterable[OptionalFilter] = ()) -> DataFrame:
    """Closed-to-Completed transitions whose last close is in another month than the planned start (UTC).

    ``filters`` name columns of the joined tables, such as ``work_order_number``, ``item_number`` or
    ``organization_name``; those without a value are skipped.
    """
    rows = status_transitions(t, start, end, require_current_status=False, with_closes=True)

    def month(c: Column) -> Column:
        return F.year(c) * 100 + F.month(c)

    rows = rows.where(
        (upper_trim(F.col("from_status")) == "CLOSED")
        & (upper_trim(F.col("to_status")) == "COMPLETED")
        & F.col("last_close").isNotNull()
        & (month(F.col("planned_start_date")) != month(F.col("last_close")))
        & optional_filters(filters)
    )
    return _sorted(rows.select(*_transition_columns("close_date_system", with_closes=True)))


def wo_first_last_close(t: TableProvider) -> DataFrame:
    """Every work order with its first and last close time (NULL when never closed)."""
    orders = t("wie_work_orders_b").select("work_order_id", "work_order_number")
    return (orders.join(close_times(t), "work_order_id", "left")
            .select("work_order_id", "work_order_number",
                    F.col("first_close").alias("first_close_date"), F.col("last_close").alias("last_close_date")))


def _wip_transactions(t: TableProvider, type_filter: Column | None = None) -> DataFrame:
    """Material transactions against work orders, with their type names (types is a code table)."""
    types = t("inv_transaction_types_vl").select("transaction_type_id", "transaction_type_name")
    if type_filter is not None:
        types = types.where(type_filter)
    return (t("inv_material_txns").where(F.col("transaction_source_type_id") == WIP_SOURCE_TYPE)
            .join(types, "transaction_type_id"))


def is_issue(name: Column) -> Column:
    return name.contains(ISSUE_TEXT)


def is_completion(name: Column) -> Column:
    return name.contains(COMPLETION_TEXT)


def first_per_type(txns: DataFrame) -> DataFrame:
    """Earliest transaction of each type name per work order: time and (on a tie) smallest id."""
    first = F.min(F.struct("transaction_date", "transaction_id"))
    return (txns.groupBy(F.col("transaction_source_id").alias("work_order_id"), "transaction_type_name")
            .agg(first.alias("__first"))
            .select("work_order_id", "transaction_type_name",
                    F.col("__first.transaction_date").alias("first_transaction_date"),
                    F.col("__first.transaction_id").alias("first_transaction_id")))


def first_txn_per_type(t: TableProvider) -> DataFrame:
    """Earliest material transaction of each type name for every work order, over all time."""
    return first_per_type(_wip_transactions(t))


def completion_issue_days(per_type: DataFrame) -> DataFrame:
    """Per work order: first completion day, first issue day (UTC) and the first-of-each-type history."""
    name = F.col("transaction_type_name")
    first_ts = F.col("first_transaction_date")
    history = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(first_ts.alias("ts"), name.alias("name")))),
        lambda s: concat_text(F.date_format(s["ts"], SECOND_FORMAT), F.lit("|"), s["name"])), ";")
    return per_type.groupBy("work_order_id").agg(
        F.min(F.when(is_completion(name), F.to_date(first_ts))).alias("first_completion_day"),
        F.min(F.when(is_issue(name), F.to_date(first_ts))).alias("first_issue_day"),
        history.alias("transaction_history"),
    )


def wo_completed_before_issue(t: TableProvider, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Orders whose first product completion day in the window is before their first material issue day.

    Transactions are reduced to the first of each type name per order before anything else, so a
    hot order shrinks to a handful of rows in the map-side partial aggregate.
    """
    name = F.col("transaction_type_name")
    txns = _wip_transactions(t, is_issue(name) | is_completion(name)).where(
        date_window(F.col("transaction_date"), start, end, "closed"))
    flagged = completion_issue_days(first_per_type(txns)).where(
        F.col("first_completion_day") < F.col("first_issue_day"))

    def day(c: str) -> Column:
        return F.date_format(F.col(c), DAY_FORMAT)

    rows = (
        flagged.join(_work_orders(t), "work_order_id")
        .join(organisations(t).withColumnRenamed("organization_id", "wo_organization_id"), "wo_organization_id")
        .join(status_names(t).toDF("work_order_status_id", "status"), "work_order_status_id")
        .join(_items_by_order_org(t), ["inventory_item_id", "wo_organization_id"])
        .join(work_definitions(t), "work_definition_id", "left")
    )
    return rows.select(
        F.col("organization_name").alias("org_name"),
        F.col("work_order_number").alias("work_order_name"),
        F.col("work_definition_name_id").cast("string").alias("process_name"),
        F.col("item_number").alias("item"),
        F.col("planned_start_quantity").alias("planned_quantity"),
        F.col("completed_quantity").alias("actual_quantity"),
        F.col("uom_code").alias("uom"),
        day("creation_date").alias("creation_date"),
        day("planned_start_date").alias("start_date"),
        day("released_date").alias("release_date"),
        day("actual_completion_date").alias("actual_completion_date"),
        day("closed_date").alias("closed_date"),
        F.col("status"),
        F.col("transaction_history"),
    ).orderBy(F.asc_nulls_last("work_order_name"), F.asc_nulls_last("org_name"))


def wo_status_path(t: TableProvider) -> DataFrame:
    """Each order's status changes as one ``>``-joined text, exact repeats counted once.

    Built bottom-up (per order and hour, per order and day, then per order) so one order with very many
    changes is spread over many tasks before its hour and day texts are joined.
    """
    history = t("wie_wo_status_history")
    path = ordered_text(
        history, ["work_order_id"], F.col("new_status_id").cast("string"),
        order=[F.col("status_change_date"), F.col("creation_date"), F.col("new_status_id")],
        sep=">", buckets=[F.struct(F.to_date("status_change_date"), F.hour("status_change_date")),
                          F.to_date("status_change_date")],
        distinct_on=[F.col("old_status_id"), F.col("organization_id"), F.col("reason")],
    )
    return path.select("work_order_id", F.col("items").alias("transitions"), F.col("text").alias("status_path"),
                       F.col("first_order").alias("first_change"), F.col("last_order").alias("last_change"))


def wo_material_balance(t: TableProvider) -> DataFrame:
    """Per work order: net quantity issued to it and net quantity completed from it, over all time.

    Issues are negative and their returns positive, so the net issued quantity is minus their sum;
    completions are positive and completion returns negative. Copies of a transaction (same id) count
    once: transactions are first reduced to one row per id (a partial aggregate), then summed per order.
    Sums are rounded to 6 decimals so they do not depend on the order rows are added in. Only orders
    with at least one issue or completion appear.
    """
    name = F.col("transaction_type_name")
    txns = (_wip_transactions(t, is_issue(name) | is_completion(name))
            .groupBy("transaction_id")
            .agg(F.first("transaction_source_id").alias("work_order_id"), F.first("transaction_type_name").alias("kind"),
                 F.first("transaction_quantity").alias("quantity"), F.first("transaction_date").alias("transaction_date")))
    per_order = txns.groupBy("work_order_id").agg(
        F.round(-F.sum(F.when(is_issue(F.col("kind")), F.col("quantity"))), 6).alias("net_issued_quantity"),
        F.round(F.sum(F.when(is_completion(F.col("kind")), F.col("quantity"))), 6).alias("net_completed_quantity"),
        F.count(F.lit(1)).alias("transactions"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"))
    orders = t("wie_work_orders_b").select("work_order_id", "work_order_number", "planned_start_quantity",
                                           "completed_quantity")
    return per_order.join(orders, "work_order_id", "left").select(
        "work_order_id", "work_order_number", "planned_start_quantity", "completed_quantity", "net_issued_quantity",
        "net_completed_quantity", "transactions", "first_transaction_date", "last_transaction_date")


FINISHED_STATUSES = ["CLOSED", "COMPLETED", "CANCELED"]
AGEING_AS_OF = "2025-12-31 00:00:00"


HOUR_MICROS = 3_600_000_000


def status_dwell_times(t: TableProvider) -> DataFrame:
    """How long work orders stay in each status, per organisation of the order and status.

    A history row starts a stay that ends with the order's next row, whatever its status; the last stay is still open.
    Repeated rows count once. Median and 90th percentile are exact, over the ended stays in hours.
    """
    keys = ["organization_id", "status_id"]
    orders = t("wie_work_orders_b").select("work_order_id", "organization_id")
    changes = t("wie_wo_status_history").distinct().select(
        "work_order_id", "status_change_date", "creation_date", F.col("new_status_id").alias("status_id"))
    stays = (with_next(changes, "work_order_id", ["status_change_date", "creation_date", "status_id"], F.date_trunc("hour", "status_change_date"))
             .join(orders, "work_order_id").select(*keys, (F.unix_micros(F.col("next").cast("timestamp"))
                                                           - F.unix_micros(F.col("status_change_date").cast("timestamp"))).alias("micros")))
    counts = stays.groupBy(*keys).agg(F.count("micros").alias("stays"), F.count_if(F.col("micros").isNull()).alias("open_stays"))
    hours = exact_percentiles(stays.where("micros IS NOT NULL"), keys, "micros", {"median": 0.5, "p90": 0.9}, HOUR_MICROS)
    names = status_names(t).groupBy(F.col("wo_status_id").alias("status_id")).agg(F.min("wo_status_name").alias("status_name"))
    return counts.join(hours, keys, "left").join(names, "status_id", "left").select(
        *keys, "status_name", "stays", "open_stays", (F.col("median") / HOUR_MICROS).alias("median_hours"), (F.col("p90") / HOUR_MICROS).alias("p90_hours"))


def wo_open_ageing(t: TableProvider, as_of: str | None = AGEING_AS_OF) -> DataFrame:
    """Work orders whose current status (US name, trimmed, upper-cased) is not closed, completed or
    cancelled, with hours since creation at ``as_of`` and the approval ageing buckets; oldest first.

    An order whose current status has no US name is left out, as in the status reports.
    """
    names = status_names(t).toDF("work_order_status_id", "status")
    orders = t("wie_work_orders_b").select("work_order_id", "work_order_number", "work_order_status_id",
                                           "creation_date", "released_date")
    hours = hours_between(F.col("creation_date"), as_of_clock(as_of))
    return (orders.join(names, "work_order_status_id")
            .where(~upper_trim(F.col("status")).isin(FINISHED_STATUSES))
            .select("work_order_id", "work_order_number", "status", "creation_date", "released_date",
                    hours.alias("age_hours"), ageing_bucket(hours).alias("age_bucket"))
            .orderBy(F.desc_nulls_last("age_hours"), F.asc_nulls_last("work_order_id")))


def wo_cycle_times(t: TableProvider) -> DataFrame:
    """Per work order, signed hours from creation to release, release to completion and completion to
    close (NULL where either end is missing). Negative values flag out-of-sequence records."""
    orders = t("wie_work_orders_b")
    return orders.select(
        "work_order_id", "work_order_number", "creation_date", "released_date", "actual_completion_date",
        "closed_date",
        hours_between(F.col("creation_date"), F.col("released_date")).alias("hours_to_release"),
        hours_between(F.col("released_date"), F.col("actual_completion_date")).alias("hours_to_complete"),
        hours_between(F.col("actual_completion_date"), F.col("closed_date")).alias("hours_to_close"))


# Reference SQL (DuckDB) for the reports above, over tables registered as views under their own names.

_JAKARTA = "strftime({c} + INTERVAL 7 HOUR, '%y/%m/%d %H:%M')"


def _jkt(c: str) -> str:
    return _JAKARTA.format(c=c)


_TRANSITIONS_FROM = """
FROM wie_wo_status_history h
JOIN wie_work_orders_b w ON w.work_order_id = h.work_order_id
JOIN inv_organization_definitions_v o ON o.organization_id = h.organization_id
JOIN egp_system_items_b i ON i.inventory_item_id = w.inventory_item_id AND i.organization_id = w.organization_id
JOIN wie_wo_statuses_tl so ON so.wo_status_id = h.old_status_id AND so.language = 'US'
JOIN wie_wo_statuses_tl sn ON sn.wo_status_id = h.new_status_id AND sn.language = 'US'
{current}
LEFT JOIN wis_work_definitions d ON d.work_definition_id = w.work_definition_id
"""
_CURRENT = "JOIN wie_wo_statuses_tl sc ON sc.wo_status_id = w.work_order_status_id AND sc.language = 'US'"
_WINDOW = ("h.status_change_date >= TIMESTAMP '2025-01-01 00:00:00' "
           "AND h.status_change_date <= TIMESTAMP '2025-03-31 00:00:00'")
_CLOSES = """
closes AS (
  SELECT h.work_order_id, min(h.status_change_date) AS first_close, max(h.status_change_date) AS last_close
  FROM wie_wo_status_history h
  JOIN wie_wo_statuses_tl s ON s.wo_status_id = h.new_status_id AND s.language = 'US'
  WHERE upper(trim(s.wo_status_name)) = 'CLOSED'
  GROUP BY h.work_order_id
)"""


def _transition_select(close_name: str, with_closes: bool) -> str:
    closes = (f", {_jkt('c.first_close')} AS first_close_date, {_jkt('c.last_close')} AS last_close_date"
              if with_closes else "")
    return f"""SELECT o.organization_name AS inventory_organization_name, w.work_order_number AS work_order_name,
  d.work_definition_header_name AS process_name, i.item_number AS item,
  w.planned_start_quantity AS planned_quantity, w.completed_quantity AS actual_output_quantity,
  w.uom_code AS uom, {_jkt('w.planned_start_date')} AS start_date, {_jkt('w.closed_date')} AS {close_name},
  {_jkt('w.canceled_date')} AS canceled_date{closes}, {_jkt('h.status_change_date')} AS status_change_date,
  so.wo_status_name AS from_status, sn.wo_status_name AS to_status, h.reason, h.creation_date AS date_change"""


WO_STATUS_CHANGES_SQL = (_transition_select("close_date", False)
                         + _TRANSITIONS_FROM.format(current=_CURRENT)
                         + f"WHERE {_WINDOW}\nORDER BY work_order_name")

WO_HISTORY_WITH_CLOSES_SQL = ("WITH" + _CLOSES + "\n" + _transition_select("close_date_system", True)
                              + _TRANSITIONS_FROM.format(current=_CURRENT)
                              + "LEFT JOIN closes c ON c.work_order_id = h.work_order_id\n"
                              + f"WHERE {_WINDOW}\nORDER BY work_order_name")

WO_REOPENED_CROSS_MONTH_SQL = (
    "WITH" + _CLOSES + "\n" + _transition_select("close_date_system", True)
    + _TRANSITIONS_FROM.format(current="")
    + "LEFT JOIN closes c ON c.work_order_id = h.work_order_id\n"
    + f"WHERE {_WINDOW}\n"
    + "  AND upper(trim(so.wo_status_name)) = 'CLOSED' AND upper(trim(sn.wo_status_name)) = 'COMPLETED'\n"
    + "  AND c.last_close IS NOT NULL\n"
    + "  AND (year(w.planned_start_date) <> year(c.last_close) OR month(w.planned_start_date) <> month(c.last_close))\n"
    + "ORDER BY work_order_name")

WO_FIRST_LAST_CLOSE_SQL = ("WITH" + _CLOSES + """
SELECT w.work_order_id, w.work_order_number, c.first_close AS first_close_date, c.last_close AS last_close_date
FROM wie_work_orders_b w LEFT JOIN closes c ON c.work_order_id = w.work_order_id""")

FIRST_TXN_PER_TYPE_SQL = """
SELECT m.transaction_source_id AS work_order_id, ty.transaction_type_name,
  min(m.transaction_date) AS first_transaction_date,
  arg_min(m.transaction_id, (m.transaction_date, m.transaction_id)) AS first_transaction_id
FROM inv_material_txns m
JOIN inv_transaction_types_vl ty ON ty.transaction_type_id = m.transaction_type_id
WHERE m.transaction_source_type_id = 5
GROUP BY m.transaction_source_id, ty.transaction_type_name"""

WO_COMPLETED_BEFORE_ISSUE_SQL = """
WITH cand AS (
  SELECT m.transaction_source_id AS wo_id, ty.transaction_type_name AS type_name, m.transaction_date AS ts
  FROM inv_material_txns m
  JOIN inv_transaction_types_vl ty ON ty.transaction_type_id = m.transaction_type_id
  WHERE m.transaction_source_type_id = 5
    AND m.transaction_date >= TIMESTAMP '2025-01-01 00:00:00'
    AND m.transaction_date <= TIMESTAMP '2025-03-31 00:00:00'
    AND (contains(ty.transaction_type_name, 'Material Issue') OR contains(ty.transaction_type_name, 'Product Completion'))
), per_type AS (
  SELECT wo_id, type_name, min(ts) AS first_ts FROM cand GROUP BY wo_id, type_name
), per_order AS (
  SELECT wo_id,
    min(CASE WHEN contains(type_name, 'Product Completion') THEN CAST(first_ts AS DATE) END) AS comp_day,
    min(CASE WHEN contains(type_name, 'Material Issue') THEN CAST(first_ts AS DATE) END) AS issue_day,
    string_agg(strftime(first_ts, '%Y-%m-%d %H:%M:%S') || '|' || type_name, ';' ORDER BY first_ts, type_name)
      AS transaction_history
  FROM per_type GROUP BY wo_id
)
SELECT o.organization_name AS org_name, w.work_order_number AS work_order_name,
  CAST(d.work_definition_name_id AS VARCHAR) AS process_name, i.item_number AS item,
  w.planned_start_quantity AS planned_quantity, w.completed_quantity AS actual_quantity, w.uom_code AS uom,
  strftime(w.creation_date, '%Y-%m-%d') AS creation_date, strftime(w.planned_start_date, '%Y-%m-%d') AS start_date,
  strftime(w.released_date, '%Y-%m-%d') AS release_date,
  strftime(w.actual_completion_date, '%Y-%m-%d') AS actual_completion_date,
  strftime(w.closed_date, '%Y-%m-%d') AS closed_date, s.wo_status_name AS status, p.transaction_history
FROM per_order p
JOIN wie_work_orders_b w ON w.work_order_id = p.wo_id
JOIN inv_organization_definitions_v o ON o.organization_id = w.organization_id
JOIN wie_wo_statuses_tl s ON s.wo_status_id = w.work_order_status_id AND s.language = 'US'
JOIN egp_system_items_b i ON i.inventory_item_id = w.inventory_item_id AND i.organization_id = w.organization_id
LEFT JOIN wis_work_definitions d ON d.work_definition_id = w.work_definition_id
WHERE p.comp_day < p.issue_day
ORDER BY work_order_name"""

WO_STATUS_PATH_SQL = """
WITH d AS (SELECT DISTINCT * FROM wie_wo_status_history)
SELECT work_order_id, count(*) AS transitions,
  string_agg(CAST(new_status_id AS VARCHAR), '>' ORDER BY status_change_date, creation_date, new_status_id)
    AS status_path,
  min(status_change_date) AS first_change, max(status_change_date) AS last_change
FROM d GROUP BY work_order_id"""

WO_MATERIAL_BALANCE_SQL = """
WITH txns AS (
  SELECT DISTINCT m.transaction_id, m.transaction_source_id AS work_order_id, ty.transaction_type_name AS kind,
    m.transaction_quantity AS quantity, m.transaction_date
  FROM inv_material_txns m JOIN inv_transaction_types_vl ty ON ty.transaction_type_id = m.transaction_type_id
  WHERE m.transaction_source_type_id = 5
    AND (contains(ty.transaction_type_name, 'Material Issue') OR contains(ty.transaction_type_name, 'Product Completion'))
), per_order AS (
  SELECT work_order_id, round(-sum(CASE WHEN contains(kind, 'Material Issue') THEN quantity END), 6)
      AS net_issued_quantity,
    round(sum(CASE WHEN contains(kind, 'Product Completion') THEN quantity END), 6) AS net_completed_quantity,
    count(*) AS transactions, min(transaction_date) AS first_transaction_date,
    max(transaction_date) AS last_transaction_date
  FROM txns GROUP BY work_order_id
)
SELECT p.work_order_id, w.work_order_number, w.planned_start_quantity, w.completed_quantity, p.net_issued_quantity,
  p.net_completed_quantity, p.transactions, p.first_transaction_date, p.last_transaction_date
FROM per_order p LEFT JOIN wie_work_orders_b w ON w.work_order_id = p.work_order_id"""

WO_OPEN_AGEING_SQL = """
WITH aged AS (
  SELECT w.work_order_id, w.work_order_number, s.wo_status_name AS status, w.creation_date, w.released_date,
    date_diff('microsecond', w.creation_date, TIMESTAMP '2025-12-31 00:00:00') / 3.6e9 AS age_hours
  FROM wie_work_orders_b w
  JOIN wie_wo_statuses_tl s ON s.wo_status_id = w.work_order_status_id AND s.language = 'US'
  WHERE upper(trim(s.wo_status_name)) NOT IN ('CLOSED', 'COMPLETED', 'CANCELED')
)
SELECT *, CASE WHEN age_hours < 24 THEN '0 Day' WHEN age_hours < 48 THEN '1 Day' WHEN age_hours < 72 THEN '2 Day'
               WHEN age_hours < 120 THEN '3-5 Days' WHEN age_hours < 720 THEN '5-30 Days'
               WHEN age_hours >= 720 THEN 'more than 30 Days' ELSE '' END AS age_bucket
FROM aged ORDER BY age_hours DESC, work_order_id"""

WO_CYCLE_TIMES_SQL = """
SELECT work_order_id, work_order_number, creation_date, released_date, actual_completion_date, closed_date,
  date_diff('microsecond', creation_date, released_date) / 3.6e9 AS hours_to_release,
  date_diff('microsecond', released_date, actual_completion_date) / 3.6e9 AS hours_to_complete,
  date_diff('microsecond', actual_completion_date, closed_date) / 3.6e9 AS hours_to_close
FROM wie_work_orders_b"""

# Reference SQL (DuckDB) for the time that orders stay in each status.
STATUS_DWELL_TIMES_SQL = """
WITH stays AS (
  SELECT w.organization_id, h.new_status_id AS status_id, epoch_us(lead(h.status_change_date) OVER (PARTITION BY h.work_order_id
    ORDER BY h.status_change_date, h.creation_date, h.new_status_id)) - epoch_us(h.status_change_date) AS micros
  FROM (SELECT DISTINCT * FROM wie_wo_status_history) h JOIN wie_work_orders_b w USING (work_order_id)
)
SELECT organization_id, status_id, (SELECT min(wo_status_name) FROM wie_wo_statuses_tl n WHERE n.language = 'US' AND n.wo_status_id = status_id)
    AS status_name, count(micros) AS stays, count(*) - count(micros) AS open_stays,
  quantile_cont(micros / 3600000000.0, 0.5) AS median_hours, quantile_cont(micros / 3600000000.0, 0.9) AS p90_hours
FROM stays GROUP BY organization_id, status_id"""
