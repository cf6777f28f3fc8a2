"""Transfer, sales, pick-slip and vendor-return reports over the order-management and receiving tables.

Each takes a table provider and a window. Joins follow the business keys of the source system; a
child table joined on a partial key multiplies rows (a transfer line with several shipment lines and
several delivery details gives their product), as the report is defined, so its quantities must not
be summed. Times are shown in Jakarta time where the report shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rules import (fulfillment_status, interface_status_label, printed_flag,
                                        release_status_label)
from tallyworks.functions.temporal import SECOND_FORMAT, local_time_text
from tallyworks.operators.predicates import date_window
from tallyworks.tables import TableProvider

LANGUAGE = "US"
ORDER_TYPE_LOOKUP = "ORA_DOO_ORDER_TYPES"
CLOSED_LINE_STATUSES = ["CANCELED", "Canceled", "Closed"]
RETURN_TO_VENDOR = "RETURN TO VENDOR"


def _prefixed(df: DataFrame, prefix: str, keep: dict[str, str] | None = None) -> DataFrame:
    """Every column renamed ``prefix + name`` (or as ``keep`` says), so roles of one table stay apart."""
    keep = keep or {}
    return df.select(*[F.col(c).alias(keep.get(c, prefix + c)) for c in df.columns])


def inbound_transfers(t: TableProvider, start, end) -> DataFrame:
    """Transfer-order lines created in the window (end day included, up to the next midnight) with header,
    both organisations, destination item, shipment lines and headers, and delivery details."""
    lines = (t("inv_transfer_order_lines").where(date_window(F.col("creation_date"), start, end, "closed_plus_day"))
             .transform(lambda d: _prefixed(d, "line_")))
    headers = _prefixed(t("inv_transfer_order_headers"), "header_")
    orgs = t("inv_organization_definitions_v").select("organization_id", "organization_name")
    source_org = orgs.toDF("line_source_organization_id", "source_org_name")
    dest_org = orgs.toDF("line_destination_organization_id", "dest_org_name")
    items = t("egp_system_items_b").select(F.col("inventory_item_id").alias("line_inventory_item_id"),
                                           F.col("organization_id").alias("line_destination_organization_id"),
                                           "item_number")
    ship_lines = _prefixed(t("rcv_shipment_lines"), "shipline_")
    ship_headers = _prefixed(t("rcv_shipment_headers"), "shipment_")
    details = _prefixed(t("wsh_delivery_details"), "detail_")
    rows = (
        lines.join(headers, F.col("line_header_id") == F.col("header_header_id"))
        .join(source_org, "line_source_organization_id")
        .join(dest_org, "line_destination_organization_id")
        .join(items, ["line_inventory_item_id", "line_destination_organization_id"], "left")
        .join(ship_lines, (F.col("line_header_id") == F.col("shipline_transfer_order_header_id"))
              & (F.col("line_inventory_item_id") == F.col("shipline_item_id")), "left")
        .join(ship_headers, F.col("shipline_shipment_header_id") == F.col("shipment_shipment_header_id"), "left")
        .join(details, (F.col("header_header_number") == F.col("detail_sales_order_number"))
              & (F.col("line_inventory_item_id") == F.col("detail_inventory_item_id")), "left")
    )
    c = F.col
    return rows.orderBy(F.asc_nulls_last("detail_source_line_id"), F.asc_nulls_last("source_org_name")).select(
        c("shipment_receipt_source_code").alias("receipt_source_code"),
        c("header_ordered_date").alias("order_date"),
        c("line_status_lookup").alias("to_status"),
        c("source_org_name").alias("to_source_org"),
        c("dest_org_name").alias("to_destination_org"),
        c("header_header_number").alias("to_number"),
        c("line_created_by").alias("created_by"),
        interface_status_label(c("line_interface_status_lookup")).alias("to_interface_status"),
        fulfillment_status(c("line_requested_qty"), c("line_shipped_qty"), c("line_delivered_qty"),
                           c("line_received_qty"), c("line_status_lookup")).alias("to_fulfillment_status"),
        c("line_need_by_date").alias("to_rq_dlv_date"),
        local_time_text(c("header_creation_date")).alias("to_sch_ship_date"),
        local_time_text(c("detail_last_update_date")).alias("to_last_update"),
        c("shipment_shipment_header_id").alias("shipment_header_id"),
        c("shipment_shipment_num").alias("shipment_number"),
        c("shipment_gl_date").alias("gl_date"),
        c("shipment_expected_receipt_date").alias("expected_receipt_date"),
        c("shipment_shipped_date").alias("act_shipped_date"),
        c("shipment_attribute1").alias("rcv_input_by"),
        release_status_label(c("detail_released_status")).alias("reserve_status"),
        c("detail_batch_id").alias("no_pickwave"),
        c("detail_source_line_number").alias("to_lines"),
        c("shipline_line_num").alias("rcv_lines"),
        c("item_number"),
        c("shipline_item_description").alias("item_desc"),
        c("detail_lot_number").alias("lot_number"),
        c("shipline_requested_amount").alias("requested_amount"),
        c("shipline_quantity_shipped").alias("shipped_qty"),
        c("shipline_quantity_received").alias("received_qty"),
        (c("shipline_quantity_shipped") - c("shipline_quantity_received")).alias("intransit_exp_qty"),
        c("shipline_uom_code").alias("uom_code"),
        c("shipline_shipment_line_status_code").alias("status"),
        c("line_header_id").alias("itol_header"),
        c("line_requested_qty").alias("itol_rq_qty"),
        c("line_interface_status_lookup").alias("interface_status_lookup"),
        c("line_delivered_qty").alias("delivered_qty"),
        c("line_received_qty").alias("received_qty_1"),
        local_time_text(c("line_creation_date")).alias("to_creation_date"),
    )


def open_sales_lines(t: TableProvider, start, end, language: str = LANGUAGE) -> DataFrame:
    """Sales fulfilment lines of orders created on the window's days, without closed or cancelled lines.

    Header and line statuses resolve code, then id, then the name in ``language``; a NULL header status
    code, a ``doo_reference`` header or a line whose status name is NULL or closed is dropped.
    """
    headers = (t("doo_headers_all").where(date_window(F.col("creation_date"), start, end, "whole_day")
                                          & (F.col("status_code") != "doo_reference"))
               .transform(lambda d: _prefixed(d, "order_")))
    lines = _prefixed(t("doo_lines_all"), "oline_")
    fulfil = _prefixed(t("doo_fulfill_lines_all"), "fulfil_")
    ext = (t("doo_headers_eff_b").where(F.col("context_code") == "Global")
           .select(F.col("header_id").alias("order_header_id"), F.col("attribute_char1").alias("input_by")))
    items = t("egp_system_items_b").select(F.col("inventory_item_id").alias("fulfil_inventory_item_id"),
                                           F.col("organization_id").alias("fulfil_inventory_organization_id"),
                                           "item_number")
    names = (t("egp_system_items_tl").where(F.col("language") == language)
             .select(F.col("inventory_item_id").alias("fulfil_inventory_item_id"),
                     F.col("organization_id").alias("fulfil_inventory_organization_id"),
                     F.col("description").alias("item_description")))
    # The description belongs to the item: a line whose item is missing has none.
    items = items.join(names, ["fulfil_inventory_item_id", "fulfil_inventory_organization_id"], "left")
    fulfil_orgs = t("inv_organization_definitions_v").select(F.col("organization_id").alias("fulfil_fulfill_org_id"),
                                                             F.col("organization_name").alias("io_name"))
    units = t("fun_all_business_units_v").select(F.col("bu_id").alias("order_org_id"), "bu_name")
    parties = t("hz_parties").select(F.col("party_id").alias("order_sold_to_party_id"),
                                     F.col("party_name").alias("customer_name"))
    accounts = t("hz_cust_accounts").select(F.col("cust_account_id").alias("order_sold_to_party_id"))
    status_ids = t("doo_statuses_b").select("status_code", "status_id")
    status_names = (t("doo_statuses_tl").where(F.col("language") == language)
                    .select("status_id", "display_name"))
    status = status_ids.join(status_names, "status_id", "left")
    order_types = (t("fnd_lookup_values_vl")
                   .where((F.col("lookup_type") == ORDER_TYPE_LOOKUP) & (F.col("view_application_id") == 0))
                   .select(F.col("lookup_code").alias("order_order_type_code"), F.col("meaning").alias("order_type")))
    rows = (
        headers.join(lines, F.col("order_header_id") == F.col("oline_header_id"))
        .join(fulfil, F.col("oline_line_id") == F.col("fulfil_line_id"))
        .join(ext, "order_header_id")
        .join(items, ["fulfil_inventory_item_id", "fulfil_inventory_organization_id"], "left")
        .join(fulfil_orgs, "fulfil_fulfill_org_id", "left")
        .join(units, "order_org_id", "left")
        .join(parties, "order_sold_to_party_id", "left")
        .join(accounts, "order_sold_to_party_id", "left")
        .join(status.toDF("order_status_id", "order_status_code", "order_status"), "order_status_code", "left")
        .join(status.toDF("line_status_id", "fulfil_status_code", "line_status"), "fulfil_status_code", "left")
        .join(order_types, "order_order_type_code", "left")
        .where(~F.col("line_status").isin(CLOSED_LINE_STATUSES))
    )
    c = F.col
    return rows.orderBy(F.desc_nulls_last("order_order_number"), F.asc_nulls_last("order_creation_date"),
                        F.asc_nulls_last("oline_line_number")).select(
        "bu_name", c("order_creation_date").alias("creation_date"),
        F.to_date("order_creation_date").alias("creation_date2"), c("order_ordered_date").alias("ordered_date"),
        c("order_order_number").alias("order_number"), "order_status",
        c("order_customer_po_number").alias("customer_po_number"), "customer_name", "order_type", "input_by",
        c("oline_line_number").alias("line_number"), c("item_number").alias("item_code"), "item_description",
        c("oline_ordered_qty").alias("quantity"), c("oline_ordered_uom").alias("uom"),
        c("fulfil_request_ship_date").alias("request_ship_date"), c("fulfil_actual_ship_date").alias("actual_ship_date"),
        "line_status", "io_name")


def _distinct_list(value: Column) -> Column:
    """Sorted distinct non-NULL values joined by ``, ``; NULL when there are none."""
    values = F.array_sort(F.collect_set(value))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def pick_slip_orders(t: TableProvider, start, end) -> DataFrame:
    """Pick slips updated in the window with printed state and the transfer and sales orders they carry.

    Every delivery detail must resolve to a fulfilment line and sales header, a transfer too. A detail
    adds its transfer number when it has a transfer header, else its sales order number. One row per
    slip, raw status, raw update time and organisation.
    """
    slips = (t("inv_pick_slip_numbers").where(date_window(F.col("last_update_date"), start, end, "closed"))
             .select("pick_slip_number", "pick_slip_batch_id", "status", "last_update_date"))
    details = t("wsh_delivery_details").select(
        F.col("batch_id").alias("pick_slip_batch_id"), "source_header_id", "organization_id", "source_shipment_id")
    transfers = t("inv_transfer_order_headers").select(F.col("header_id").alias("source_header_id"),
                                                       F.col("header_id").alias("to_header_id"), "header_number")
    orgs = t("inv_organization_definitions_v").select("organization_id", "organization_name", "organization_code")
    fulfil = t("doo_fulfill_lines_all").select(F.col("fulfill_line_id").alias("source_shipment_id"),
                                               F.col("header_id").alias("so_header_id"))
    orders = t("doo_headers_all").select(F.col("header_id").alias("so_header_id"), "order_number")
    rows = (slips.join(details, "pick_slip_batch_id")
            .join(transfers, "source_header_id", "left")
            .join(orgs, "organization_id")
            .join(fulfil, "source_shipment_id")
            .join(orders, "so_header_id"))
    to_number = F.when(F.col("to_header_id").isNotNull(), F.col("header_number"))
    so_number = F.when(F.col("header_number").isNull() & F.col("order_number").isNotNull(), F.col("order_number"))
    grouped = rows.groupBy("pick_slip_number", "status", "last_update_date", "organization_name",
                           "organization_code").agg(_distinct_list(to_number).alias("to_order_numbers"),
                                                    _distinct_list(so_number).alias("so_order_numbers"))
    return grouped.orderBy(F.asc_nulls_last("pick_slip_number"), F.asc_nulls_last("last_update_date")).select(
        "pick_slip_number", printed_flag(F.col("status")).alias("is_printed"),
        local_time_text(F.col("last_update_date")).alias("last_update_date"),
        F.col("organization_name").alias("inventory_organization_name"),
        F.col("organization_code").alias("inventory_organization_code"), "to_order_numbers", "so_order_numbers")


def vendor_returns(t: TableProvider, start, end) -> DataFrame:
    """Return-to-vendor receiving transactions in the window, distinct rows, newest first."""
    txns = (t("rcv_transactions").where((F.col("transaction_type") == RETURN_TO_VENDOR)
                                        & date_window(F.col("transaction_date"), start, end, "closed")))
    headers = t("rcv_shipment_headers").select("shipment_header_id", "receipt_num")
    lines = t("rcv_shipment_lines").select("shipment_line_id", F.col("item_id").alias("shipline_item_id"),
                                           "item_description")
    pos = t("po_headers_all").select("po_header_id", F.col("segment1").alias("po_number"))
    suppliers = t("poz_suppliers").select("vendor_id", "party_id")
    parties = t("hz_parties").select("party_id", F.col("party_name").alias("vendor_name"))
    sites = t("poz_supplier_sites_all_m").select("vendor_site_id", "vendor_site_code")
    items = t("egp_system_items_b").select(F.col("inventory_item_id").alias("shipline_item_id"), "organization_id",
                                           "item_number")
    params = t("inv_org_parameters_v").select("organization_id", F.col("organization_code").alias("inv_org_code"),
                                              "business_unit_id")
    org_names = t("hr_all_organization_units_f_vl").select("organization_id", F.col("name").alias("inv_org_name"))
    units = t("fun_all_business_units_v").select(F.col("bu_id").alias("business_unit_id"),
                                                 F.col("bu_name").alias("business_unit_name"))
    rows = (txns.join(headers, "shipment_header_id").join(lines, "shipment_line_id").join(pos, "po_header_id")
            .join(suppliers, "vendor_id").join(parties, "party_id").join(sites, "vendor_site_id", "left")
            .join(items, ["shipline_item_id", "organization_id"], "left").join(params, "organization_id", "left")
            .join(org_names, "organization_id", "left").join(units, "business_unit_id", "left"))
    out = rows.select(
        "transaction_id", F.date_format("transaction_date", SECOND_FORMAT).alias("transaction_date"), "po_number",
        "receipt_num", "item_number", "item_description", "quantity", F.col("uom_code").alias("unit_of_measure"),
        "vendor_name", "vendor_site_code", "inv_org_code", "inv_org_name", "business_unit_name").distinct()
    # Sorting on the formatted time keeps the distinct result sortable and orders like the raw time.
    return out.orderBy(F.desc_nulls_first("transaction_date"), F.asc_nulls_last("po_number"))
