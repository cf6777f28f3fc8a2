"""The full item master on hand-built tables (made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tallyworks.plans.items import item_master, item_master_export, item_list_filters
from tallyworks.tables import MappingTables

T = dt.datetime
ITEM_SCHEMA = ("inventory_item_id bigint, organization_id bigint, item_number string, description string, "
               "primary_uom_code string, secondary_uom_code string, item_catalog_group_id bigint, sales_account bigint, "
               "lot_control_code bigint, planner_code string, qty_rcv_exception_code string, qty_rcv_tolerance double, "
               "created_by string, enabled_flag string, lot_status_enabled string, lot_split_enabled string, "
               "inventory_item_status_code string, customer_order_enabled_flag string, creation_date timestamp_ntz, "
               "last_update_date timestamp_ntz")


def item(iid, org, number, description, uom="EA", cls=5, account=77, lot=2, updated=T(2025, 2, 1)):
    return (iid, org, number, description, uom, "KG", cls, account, lot, "P", "REJECT", 1.5, "me", "Y", "N", "N",
            "Active", "Y", T(2024, 1, 1), updated)


def tables(spark):
    def df(schema, rows):
        return spark.createDataFrame(rows, schema)
    return MappingTables({
        "egp_system_items_b": df(ITEM_SCHEMA, [
            item(1, 10, "RM-1", "steel"), item(2, 10, "RM-2", "no class", cls=None),
            item(3, 10, "RM-3", "unknown unit", uom="ZZ"), item(4, 10, "FG-4", "finished"),
            item(5, 10, "RM-5", "50% recycled"), item(6, 10, "RM-6", "old", updated=T(2024, 1, 1)),
            item(7, 10, "RM-7", None, account=None, lot=None)]),
        "inv_organization_definitions_v": df("organization_id bigint, organization_code string, organization_name string",
                                             [(10, "M01", "Plant A")]),
        "egp_item_classes_vl": df("item_class_id bigint, item_class_name string", [(5, "Raw")]),
        "inv_units_of_measure_vl": df("uom_code string, unit_of_measure string", [("EA", "Each")]),
        "gl_code_combinations": df("code_combination_id bigint, concatenated_segments string", [(77, "01-77")]),
        "inv_uom_conversions": df("inventory_item_id bigint, uom_code string, uom_class string, conversion_rate double",
                                  [(1, "EA", "Qty", 1.0), (1, "EA", "Qty2", 2.0)]),
        "inv_uom_class_conversions": df("inventory_item_id bigint, from_uom_class string, to_uom_code string, "
                                        "conversion_rate double", [(1, "Qty", "BOX", 12.0), (7, None, "BOX", 3.0)]),
        "egp_item_cat_assignments": df("inventory_item_id bigint, organization_id bigint, category_id bigint",
                                       [(1, 10, 900)]),
        "egp_categories_vl": df("category_id bigint, category_code string, category_name string",
                                [(900, "C9", "Metals")]),
    })


def test_item_master_joins_and_filters(spark):
    rows = item_master(tables(spark), "2025-01-01", "2025-04-01").collect()
    assert sorted((r.item_code, r.conversion_rate, r.to_uom_code or "") for r in rows) == [
        ("RM-1", 1.0, "BOX"), ("RM-1", 2.0, "")]
    first = rows[0]
    assert (first.primary_uom, first.item_class_name, first.category_name, first.sales_account) == (
        "Each", "Raw", "Metals", "01-77")
    assert first.lot_control_status == "Full Lot Control" and first.item_template is None
    everything = item_master(tables(spark), "2025-01-01", "2025-04-01", filters=[]).collect()
    codes = sorted({r.item_code for r in everything})
    assert codes == ["FG-4", "RM-1", "RM-5", "RM-7"]
    seven = [r for r in everything if r.item_code == "RM-7"][0]
    assert seven.sales_account is None and seven.intraclass_conv is None and seven.lot_control_status == "No Control"
    only_class = item_master(tables(spark), "2025-01-01", "2025-04-01",
                             filters=item_list_filters(item_like=None, description_not_like=None, class_eq="Raw"))
    assert only_class.count() == len(everything)


def test_item_master_export_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="items-"), "csv")
    back = item_master_export(tables(spark), folder, "2025-01-01", "2025-04-01").collect()
    assert len(back) == 2 and back[0].item_code == "RM-1" and back[0].conversion_rate in ("1.0", "2.0")
    assert back[0].last_update_date == "2025-02-01 00:00:00"
