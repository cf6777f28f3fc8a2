"""Item reports: items changed in a window, per organisation, with the item list's optional filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rules import lot_control_label
from tallyworks.operators.aggregates import join_spreading_hot_keys
from tallyworks.operators.groups import connected_components
from tallyworks.operators.predicates import OptionalFilter, date_window, optional_filters
from tallyworks.sources.files import csv_scan_text, csv_sink
from tallyworks.tables import TableProvider

WINDOW_START = "2025-01-01"
WINDOW_END = "2025-04-01"


def item_list_filters(item_like: str | None = "RM-%", class_eq: str | None = None,
                      description_like: str | None = None, description_not_like: str | None = "%recycled%",
                      organization_in: Sequence[str] | str | None = None,
                      organization_eq: str | None = None) -> list[OptionalFilter]:
    """The item list's six optional filters; each is skipped when its value is NULL or empty."""
    return [
        OptionalFilter("item_number", "like", item_like),
        OptionalFilter("item_class_name", "eq", class_eq),
        OptionalFilter("description", "like", description_like),
        OptionalFilter("description", "not_like", description_not_like),
        OptionalFilter("organization_name", "in", organization_in),
        OptionalFilter("organization_name", "eq", organization_eq),
    ]


def _changed_items(t: TableProvider, start, end) -> DataFrame:
    return (t("egp_system_items_b")
            .where(F.col("organization_id").isNotNull()
                   & date_window(F.col("last_update_date"), start, end, "half_open")))


def item_changes_listing(t: TableProvider, start=WINDOW_START, end=WINDOW_END,
                         filters: Sequence[OptionalFilter] | None = None) -> DataFrame:
    """Items changed in ``[start, end)`` per organisation, with the lot-control label.

    The organisation is required (a repeated organisation id gives two rows). Filters on item columns
    run before the join and reach the Parquet scan.
    """
    filters = item_list_filters() if filters is None else list(filters)
    if any(f.column == "item_class_name" and f.is_set() for f in filters):
        raise ValueError("the item class filter needs item classes; use item_master")
    item_filters = [f for f in filters if f.column != "organization_name"]
    org_filters = [f for f in filters if f.column == "organization_name"]
    items = _changed_items(t, start, end).where(optional_filters(item_filters))
    orgs = t("inv_organization_definitions_v").select("organization_id", "organization_code", "organization_name")
    orgs = orgs.where(optional_filters(org_filters))
    rows = items.join(orgs, "organization_id")
    return rows.select(
        "inventory_item_id",
        F.col("item_number").alias("item_code"),
        F.col("description").alias("item_description"),
        F.col("primary_uom_code").alias("primary_uom"),
        F.col("secondary_uom_code").alias("secondary_uom"),
        "organization_code", "organization_name", "planner_code",
        F.col("qty_rcv_exception_code").alias("overreceipt_action"),
        "qty_rcv_tolerance", "created_by", "creation_date", "last_update_date", "enabled_flag",
        lot_control_label(F.col("lot_control_code")).alias("lot_control_status"),
        "lot_status_enabled", "lot_split_enabled",
        F.col("inventory_item_status_code").alias("item_status"),
        F.col("customer_order_enabled_flag").alias("orderable"),
    ).orderBy(F.asc_nulls_last("item_code"), F.asc_nulls_last("organization_code"),
              F.asc_nulls_last("inventory_item_id"), F.asc_nulls_last("organization_name"))


def item_master(t: TableProvider, start=WINDOW_START, end=WINDOW_END,
                filters: Sequence[OptionalFilter] | None = None) -> DataFrame:
    """The full item list: units, unit conversions, class, category and sales account of changed items.

    One row per item, organisation, conversion and category. Class, primary unit and organisation are
    required. The unit conversion matches on item and primary unit; the class conversion on item and
    the first conversion's class, so it is NULL when that is missing. Categories match on item and
    organisation. Sorted by item number, organisation code and category name.
    """
    filters = item_list_filters() if filters is None else list(filters)
    classes = t("egp_item_classes_vl").select(F.col("item_class_id").alias("item_catalog_group_id"),
                                              "item_class_name")
    units = t("inv_units_of_measure_vl").select(F.col("uom_code").alias("primary_uom_code"), "unit_of_measure")
    orgs = t("inv_organization_definitions_v").select("organization_id", "organization_code", "organization_name")
    accounts = t("gl_code_combinations").select(F.col("code_combination_id").alias("sales_account"),
                                                "concatenated_segments")
    conv = t("inv_uom_conversions").select("inventory_item_id", F.col("uom_code").alias("primary_uom_code"),
                                           "uom_class", F.col("conversion_rate"))
    class_conv = t("inv_uom_class_conversions").select(
        "inventory_item_id", F.col("from_uom_class").alias("uom_class"), "to_uom_code",
        F.col("conversion_rate").alias("intraclass_conv"))
    assignments = t("egp_item_cat_assignments").select("inventory_item_id", "organization_id", "category_id")
    categories = t("egp_categories_vl").select("category_id", "category_code", "category_name")
    rows = (
        _changed_items(t, start, end)
        .join(accounts, "sales_account", "left")
        .join(classes, "item_catalog_group_id")
        .join(units, "primary_uom_code")
        .join(orgs, "organization_id")
        .join(conv, ["inventory_item_id", "primary_uom_code"], "left")
        .join(class_conv, ["inventory_item_id", "uom_class"], "left")
        .join(assignments, ["inventory_item_id", "organization_id"], "left")
        .join(categories, "category_id", "left")
        .where(optional_filters(filters))
    )
    return rows.select(
        "inventory_item_id",
        F.col("item_number").alias("item_code"),
        F.col("description").alias("item_description"),
        F.col("unit_of_measure").alias("primary_uom"),
        "conversion_rate",
        F.col("secondary_uom_code").alias("secondary_uom"),
        "to_uom_code", "intraclass_conv",
        F.col("secondary_uom_code").alias("secondary_uom2"),
        "item_class_name", "category_code", "category_name", "organization_code", "organization_name",
        F.col("concatenated_segments").alias("sales_account"),
        "planner_code",
        F.col("qty_rcv_exception_code").alias("overreceipt_action"),
        F.col("qty_rcv_tolerance").alias("overreceipt_tolerance"),
        "qty_rcv_tolerance", "created_by", "creation_date", "last_update_date", "enabled_flag",
        lot_control_label(F.col("lot_control_code")).alias("lot_control_status"),
        "lot_status_enabled", "lot_split_enabled",
        F.lit(None).cast("string").alias("item_template"),
        F.lit(None).cast("string").alias("assigned_category_ids"),
        F.col("inventory_item_status_code").alias("item_status"),
        F.col("customer_order_enabled_flag").alias("orderable"),
    ).orderBy(F.asc_nulls_last("item_code"), F.asc_nulls_last("organization_code"),
              F.asc_nulls_last("category_name"))


def duplicate_items(t: TableProvider) -> DataFrame:
    """Different items whose descriptions have the same set of words, in groups.

    Case, white space, order and repetition of words don't matter. An item may have another description in each
    organisation; items linked through a chain of such matches form one group, named by its smallest item id.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("description"), r"\p{IsWhite_Space}+"), lambda w: w != "")))
    described = (t("egp_system_items_b").select("inventory_item_id", words.alias("words")).where(F.size("words") > 0)
                 .select("inventory_item_id", F.sha2(F.array_join("words", " "), 256).alias("words")).distinct())
    first = described.groupBy("words").agg(F.min("inventory_item_id").alias("first"))
    links = join_spreading_hot_keys(described, first, "words").where("inventory_item_id > first").select("inventory_item_id", "first")
    members = connected_components(links).select(F.col("node").alias("inventory_item_id"), F.col("root").alias("group_id"))
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_items"))
    whole = members.union(sizes.select(F.col("group_id").alias("inventory_item_id"), "group_id"))
    return whole.join(sizes, "group_id").select("inventory_item_id", "group_id", "group_items")


# Reference SQL (DuckDB) for the changed-items listing with its default filters.
ITEM_CHANGES_LISTING_SQL = """
SELECT i.inventory_item_id, i.item_number AS item_code, i.description AS item_description,
  i.primary_uom_code AS primary_uom, i.secondary_uom_code AS secondary_uom, o.organization_code,
  o.organization_name, i.planner_code, i.qty_rcv_exception_code AS overreceipt_action, i.qty_rcv_tolerance,
  i.created_by, i.creation_date, i.last_update_date, i.enabled_flag,
  CASE WHEN i.lot_control_code = 2 THEN 'Full Lot Control' ELSE 'No Control' END AS lot_control_status,
  i.lot_status_enabled, i.lot_split_enabled, i.inventory_item_status_code AS item_status,
  i.customer_order_enabled_flag AS orderable
FROM egp_system_items_b i
JOIN inv_organization_definitions_v o ON o.organization_id = i.organization_id
WHERE i.last_update_date >= TIMESTAMP '2025-01-01 00:00:00' AND i.last_update_date < TIMESTAMP '2025-04-01 00:00:00'
  AND i.item_number LIKE 'RM-%' ESCAPE '\\' AND i.description NOT LIKE '%recycled%' ESCAPE '\\'
ORDER BY item_code, organization_code"""


def item_master_export(t: TableProvider, path: str, start=WINDOW_START, end=WINDOW_END,
                       filters: Sequence[OptionalFilter] | None = None) -> DataFrame:
    """The full item list written as a CSV folder with a header; returns the file read back as text."""
    report = item_master(t, start, end, filters)
    csv_sink(report, path)
    return csv_scan_text(report.sparkSession, path, report.columns)
