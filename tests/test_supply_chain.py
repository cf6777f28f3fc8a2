"""Transfer, sales, pick-slip and vendor-return reports on small hand-built tables (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyworks.plans import supply_chain as sc
from tallyworks.tables import MappingTables

T = dt.datetime


def frames(spark, spec: dict[str, tuple[str, list[tuple]]]) -> MappingTables:
    return MappingTables({name: spark.createDataFrame(rows, schema) for name, (schema, rows) in spec.items()})


ORGS = ("organization_id bigint, organization_code string, organization_name string",
        [(1, "M01", "Plant A"), (2, "W01", "Warehouse B")])
ITEMS = ("inventory_item_id bigint, organization_id bigint, item_number string",
         [(10, 2, "RM-10@dest"), (10, 1, "RM-10@source"), (11, 2, "RM-11")])


@pytest.fixture(scope="module")
def transfer_tables(spark):
    return frames(spark, {
        "inv_transfer_order_lines": (
            "header_id bigint, inventory_item_id bigint, source_organization_id bigint, "
            "destination_organization_id bigint, status_lookup string, interface_status_lookup string, "
            "created_by string, requested_qty double, shipped_qty double, delivered_qty double, "
            "received_qty double, need_by_date timestamp_ntz, creation_date timestamp_ntz",
            [(100, 10, 1, 2, "OPEN", "INT_WSH", "u1", 10.0, 5.0, 3.0, 10.0, T(2025, 1, 5), T(2025, 1, 31, 23, 0)),
             (101, 11, 1, 2, "OPEN", "XYZ", "u2", 10.0, None, None, None, None, T(2025, 2, 1, 0, 0)),
             (102, 11, 1, 2, "OPEN", None, "u3", 1.0, None, None, None, None, T(2025, 2, 1, 0, 1))]),
        "inv_transfer_order_headers": (
            "header_id bigint, header_number string, ordered_date timestamp_ntz, creation_date timestamp_ntz",
            [(100, "TO-100", T(2025, 1, 1), T(2025, 1, 1, 17, 30)), (101, "TO-101", T(2025, 1, 2), T(2025, 1, 2)),
             (102, "TO-102", T(2025, 1, 2), T(2025, 1, 2))]),
        "inv_organization_definitions_v": ORGS,
        "egp_system_items_b": ITEMS,
        "rcv_shipment_lines": (
            "shipment_line_id bigint, shipment_header_id bigint, transfer_order_header_id bigint, item_id bigint, "
            "line_num bigint, item_description string, uom_code string, shipment_line_status_code string, "
            "requested_amount double, quantity_shipped double, quantity_received double",
            [(1, 500, 100, 10, 1, "bolt", "EA", "OK", 10.0, 5.0, 2.0),
             (2, 500, 100, 10, 2, "bolt", "EA", "OK", 10.0, 5.0, None)]),
        "rcv_shipment_headers": (
            "shipment_header_id bigint, shipment_num string, receipt_source_code string, attribute1 string, "
            "gl_date timestamp_ntz, expected_receipt_date timestamp_ntz, shipped_date timestamp_ntz",
            [(500, "S-500", "INVENTORY", "clerk", None, None, None)]),
        "wsh_delivery_details": (
            "batch_id bigint, inventory_item_id bigint, organization_id bigint, source_header_id bigint, "
            "source_line_id bigint, source_shipment_id bigint, sales_order_number string, "
            "source_line_number string, released_status string, lot_number string, last_update_date timestamp_ntz",
            [(7, 10, 1, 100, 2, 9, "TO-100", "1", "C", "L1", T(2025, 1, 31, 20, 0)),
             (7, 10, 1, 100, 1, 9, "TO-100", "1", "Z", "L2", None)]),
    })


def test_inbound_transfers(transfer_tables):
    rows = sc.inbound_transfers(transfer_tables, "2025-01-01", "2025-01-31").collect()
    assert len(rows) == 5  # 2 shipment lines x 2 delivery details, plus the line created at midnight after
    first = rows[0]
    assert first.item_number == "RM-10@dest" and first.to_interface_status == "Interfaced to Shipping"
    assert first.to_fulfillment_status == "Shipped and Received" and first.to_sch_ship_date == "25/01/02 00:30"
    assert {r.reserve_status for r in rows if r.to_number == "TO-100"} == {"Shipped", "Z"}
    assert [r.to_lines for r in rows][:4] and rows[0].no_pickwave == 7
    assert sorted({r.intransit_exp_qty for r in rows if r.to_number == "TO-100"}, key=str) == [3.0, None]
    other = [r for r in rows if r.to_number == "TO-101"][0]
    assert other.to_interface_status == "XYZ" and other.to_fulfillment_status == "Awaiting Fulfillment"
    assert other.received_qty_1 is None and other.shipment_number is None


@pytest.fixture(scope="module")
def sales_tables(spark):
    return frames(spark, {
        "doo_headers_all": (
            "header_id bigint, org_id bigint, sold_to_party_id bigint, order_number string, customer_po_number string, "
            "order_type_code string, status_code string, creation_date timestamp_ntz, ordered_date timestamp_ntz",
            [(1, 9, 70, "SO-1", "PO-1", "STD", "OPEN", T(2025, 1, 31, 23, 59), T(2025, 1, 31)),
             (2, 9, 70, "SO-2", None, "STD", "doo_reference", T(2025, 1, 10), None),
             (3, 9, 70, "SO-3", None, "STD", None, T(2025, 1, 10), None),
             (4, 9, 71, "SO-4", None, "RMA", "OPEN", T(2025, 1, 10), None)]),
        "doo_lines_all": ("line_id bigint, header_id bigint, line_number bigint, ordered_qty double, ordered_uom string",
                          [(11, 1, 1, 5.0, "EA"), (12, 1, 2, 1.0, "EA"), (21, 2, 1, 1.0, "EA"),
                           (31, 3, 1, 1.0, "EA"), (41, 4, 1, 2.0, "KG"), (42, 4, 2, 2.0, "KG")]),
        "doo_fulfill_lines_all": (
            "fulfill_line_id bigint, line_id bigint, header_id bigint, inventory_item_id bigint, "
            "inventory_organization_id bigint, fulfill_org_id bigint, status_code string, "
            "request_ship_date timestamp_ntz, actual_ship_date timestamp_ntz",
            [(111, 11, 1, 10, 2, 1, "AWAIT", None, None), (121, 12, 1, 11, 2, 1, "CLOSED", None, None),
             (211, 21, 2, 10, 2, 1, "AWAIT", None, None), (311, 31, 3, 10, 2, 1, "AWAIT", None, None),
             (411, 41, 4, 10, 2, 2, "NONAME", None, None), (421, 42, 4, 10, 2, 2, "AWAIT", None, None)]),
        "doo_headers_eff_b": ("header_id bigint, context_code string, attribute_char1 string",
                              [(1, "Global", "clerk"), (1, "Other", "x"), (2, "Global", "c"), (3, "Global", "c"),
                               (4, "Global", "clerk4")]),
        "egp_system_items_b": ITEMS,
        "egp_system_items_tl": ("inventory_item_id bigint, organization_id bigint, language string, description string",
                                [(10, 2, "US", "Bolt"), (10, 2, "ESA", "Perno")]),
        "inv_organization_definitions_v": ORGS,
        "fun_all_business_units_v": ("bu_id bigint, bu_name string", [(9, "BU Jakarta")]),
        "hz_parties": ("party_id bigint, party_name string", [(70, "Acme"), (71, "Beta")]),
        "hz_cust_accounts": ("cust_account_id bigint", [(70,), (71,)]),
        "doo_statuses_b": ("status_id bigint, status_code string",
                           [(1, "OPEN"), (2, "AWAIT"), (3, "CLOSED"), (4, "NONAME")]),
        "doo_statuses_tl": ("status_id bigint, language string, display_name string",
                            [(1, "US", "Open"), (2, "US", "Awaiting Shipping"), (3, "US", "Closed")]),
        "fnd_lookup_values_vl": ("view_application_id bigint, lookup_type string, lookup_code string, meaning string",
                                 [(0, "ORA_DOO_ORDER_TYPES", "STD", "Standard"), (1, "ORA_DOO_ORDER_TYPES", "STD", "X"),
                                  (0, "OTHER", "STD", "Y")]),
    })


def test_open_sales_lines(sales_tables):
    rows = sc.open_sales_lines(sales_tables, "2025-01-01", "2025-01-31").collect()
    assert [(r.order_number, r.line_number) for r in rows] == [("SO-4", 2), ("SO-1", 1)]
    so1 = rows[1]
    assert (so1.order_type, so1.input_by, so1.item_description, so1.order_status) == (
        "Standard", "clerk", "Bolt", "Open")
    assert so1.creation_date2 == dt.date(2025, 1, 31) and so1.bu_name == "BU Jakarta" and so1.io_name == "Plant A"
    assert rows[0].order_type is None and rows[0].customer_name == "Beta"


def test_pick_slip_orders(spark):
    tables = frames(spark, {
        "inv_pick_slip_numbers": ("pick_slip_number bigint, pick_slip_batch_id bigint, status string, "
                                  "last_update_date timestamp_ntz",
                                  [(1, 7, "Printed", T(2025, 1, 2)), (2, 8, "N", T(2025, 1, 3)),
                                   (3, 9, "Y", T(2025, 3, 1))]),
        "wsh_delivery_details": ("batch_id bigint, source_header_id bigint, organization_id bigint, "
                                 "source_shipment_id bigint",
                                 [(7, 100, 1, 111), (7, 100, 1, 111), (7, 101, 1, 121), (7, None, 1, 131),
                                  (8, None, 2, 131), (8, None, 2, 999)]),
        "inv_transfer_order_headers": ("header_id bigint, header_number string", [(100, "TO-9"), (101, "TO-1")]),
        "inv_organization_definitions_v": ORGS,
        "doo_fulfill_lines_all": ("fulfill_line_id bigint, header_id bigint", [(111, 1), (121, 1), (131, 2)]),
        "doo_headers_all": ("header_id bigint, order_number string", [(1, "SO-1"), (2, "SO-2")]),
    })
    rows = [tuple(r) for r in sc.pick_slip_orders(tables, "2025-01-01", "2025-01-31").collect()]
    assert rows == [(1, "PRINTED", "25/01/02 07:00", "Plant A", "M01", "TO-1, TO-9", "SO-2"),
                    (2, "NOT PRINTED", "25/01/03 07:00", "Warehouse B", "W01", None, "SO-2")]


def test_vendor_returns(spark):
    tables = frames(spark, {
        "rcv_transactions": ("transaction_id bigint, shipment_header_id bigint, shipment_line_id bigint, "
                             "po_header_id bigint, vendor_id bigint, vendor_site_id bigint, organization_id bigint, "
                             "transaction_type string, uom_code string, quantity double, transaction_date timestamp_ntz",
                             [(1, 5, 6, 7, 8, 9, 1, "RETURN TO VENDOR", "EA", 2.0, T(2025, 1, 2, 3, 4, 5)),
                              (1, 5, 6, 7, 8, 9, 1, "RETURN TO VENDOR", "EA", 2.0, T(2025, 1, 2, 3, 4, 5)),
                              (2, 5, 6, 7, 8, None, 1, "RETURN TO VENDOR", "EA", 1.0, T(2025, 1, 9)),
                              (3, 5, 6, 7, 8, 9, 1, "RECEIVE", "EA", 1.0, T(2025, 1, 9))]),
        "rcv_shipment_headers": ("shipment_header_id bigint, receipt_num string", [(5, "R-5")]),
        "rcv_shipment_lines": ("shipment_line_id bigint, item_id bigint, item_description string",
                               [(6, 10, "bolt")]),
        "po_headers_all": ("po_header_id bigint, segment1 string", [(7, "PO-7")]),
        "poz_suppliers": ("vendor_id bigint, party_id bigint", [(8, 70)]),
        "hz_parties": ("party_id bigint, party_name string", [(70, "Acme")]),
        "poz_supplier_sites_all_m": ("vendor_site_id bigint, vendor_site_code string", [(9, "JKT")]),
        "egp_system_items_b": ITEMS,
        "inv_org_parameters_v": ("organization_id bigint, organization_code string, business_unit_id bigint",
                                 [(1, "M01", 9)]),
        "hr_all_organization_units_f_vl": ("organization_id bigint, name string", [(1, "Plant A")]),
        "fun_all_business_units_v": ("bu_id bigint, bu_name string", [(9, "BU Jakarta")]),
    })
    rows = [tuple(r) for r in sc.vendor_returns(tables, "2025-01-01", "2025-01-31").collect()]
    assert rows == [(2, "2025-01-09 00:00:00", "PO-7", "R-5", "RM-10@source", "bolt", 1.0, "EA", "Acme", None,
                     "M01", "Plant A", "BU Jakarta"),
                    (1, "2025-01-02 03:04:05", "PO-7", "R-5", "RM-10@source", "bolt", 2.0, "EA", "Acme", "JKT",
                     "M01", "Plant A", "BU Jakarta")]


# Output columns of each report, in order.
INBOUND_COLUMNS = (
    "receipt_source_code order_date to_status to_source_org to_destination_org to_number created_by "
    "to_interface_status to_fulfillment_status to_rq_dlv_date to_sch_ship_date to_last_update shipment_header_id "
    "shipment_number gl_date expected_receipt_date act_shipped_date rcv_input_by reserve_status no_pickwave to_lines "
    "rcv_lines item_number item_desc lot_number requested_amount shipped_qty received_qty intransit_exp_qty uom_code "
    "status itol_header itol_rq_qty interface_status_lookup delivered_qty received_qty_1 to_creation_date").split()
SALES_COLUMNS = (
    "bu_name creation_date creation_date2 ordered_date order_number order_status customer_po_number customer_name "
    "order_type input_by line_number item_code item_description quantity uom request_ship_date actual_ship_date "
    "line_status io_name").split()


def test_report_columns(transfer_tables, sales_tables):
    assert sc.inbound_transfers(transfer_tables, "2025-01-01", "2025-01-31").columns == INBOUND_COLUMNS
    assert sc.open_sales_lines(sales_tables, "2025-01-01", "2025-01-31").columns == SALES_COLUMNS
