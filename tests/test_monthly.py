"""Monthly reports: agreement with reference SQL, and rules on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyworks.plans import monthly
from tallyworks.tables import MappingTables
from tests.conftest import assert_same_rows, duck_for

T, D = dt.datetime, dt.date

CASES = [
    (monthly.stock_roll_forward, monthly.STOCK_ROLL_FORWARD_SQL),
    (monthly.wo_month_end_status, monthly.WO_MONTH_END_STATUS_SQL),
    (monthly.on_time_delivery, monthly.ON_TIME_DELIVERY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(tables, dataset, report, sql):
    assert_same_rows(report(tables), duck_for(dataset).execute(sql))


def test_stock_rolls_over_months_without_transactions(spark):
    rows = [(1, 1, 10, "ea", 5.0, T(2025, 1, 31, 23, 59)), (1, 1, 10, "ea", 5.0, T(2025, 1, 31, 23, 59)),
            (2, 1, 10, "ea", -7.5, T(2025, 2, 1)), (3, 1, 10, "ea", 1.0, T(2025, 4, 2)), (4, 1, 10, "ea ", 2.0, T(2025, 4, 2))]
    schema = ("transaction_id bigint, organization_id bigint, inventory_item_id bigint, transaction_uom string, "
              "transaction_quantity double, transaction_date timestamp_ntz")
    tables = MappingTables({"inv_material_txns": spark.createDataFrame(rows, schema)})
    got = sorted(tuple(r)[2:] for r in monthly.stock_roll_forward(tables).collect())
    assert got == [("ea", D(2025, 1, 1), 0.0, 5.0, 0.0, 5.0, 1), ("ea", D(2025, 2, 1), 5.0, 0.0, -7.5, -2.5, 1),
                   ("ea", D(2025, 4, 1), -2.5, 1.0, 0.0, -1.5, 1), ("ea ", D(2025, 4, 1), 0.0, 2.0, 0.0, 2.0, 1)]


def test_month_end_status_holds_until_the_next_change(spark):
    history = [(1, 3, T(2025, 1, 5), T(2025, 1, 5)), (1, 4, T(2025, 1, 5), T(2025, 1, 6)),  # the later recorded one wins
               (1, 5, T(2025, 4, 1), T(2025, 4, 1)),  # midnight belongs to the new month
               (2, 4, T(2025, 2, 1), T(2025, 2, 1)), (2, 4, T(2025, 2, 1), T(2025, 2, 1)),
               (9, 4, T(2025, 5, 3), T(2025, 5, 3))]  # no such order, but its month counts
    tables = MappingTables({
        "wie_wo_status_history": spark.createDataFrame(
            history, "work_order_id bigint, new_status_id bigint, status_change_date timestamp_ntz, creation_date timestamp_ntz"),
        "wie_work_orders_b": spark.createDataFrame([(1, 7), (2, 7)], "work_order_id bigint, organization_id bigint"),
        "wie_wo_statuses_tl": spark.createDataFrame([(4, "US", "Closed"), (5, "ESA", "x")],
                                                    "wo_status_id bigint, language string, wo_status_name string")})
    got = sorted(tuple(r) for r in monthly.wo_month_end_status(tables).collect())
    assert got == [(D(2025, 1, 1), 7, 4, "Closed", 1), (D(2025, 2, 1), 7, 4, "Closed", 2), (D(2025, 3, 1), 7, 4, "Closed", 2),
                   (D(2025, 4, 1), 7, 4, "Closed", 1), (D(2025, 4, 1), 7, 5, None, 1),
                   (D(2025, 5, 1), 7, 4, "Closed", 1), (D(2025, 5, 1), 7, 5, None, 1)]


def test_delivery_compares_days(spark):
    day = T(2025, 12, 30)
    lines = [(1, 1, None, day, T(2025, 12, 30, 23)), (2, 1, "SHIPPED", T(2025, 12, 30, 9), T(2025, 12, 31)),
             (3, 1, "AWAIT", day, None), (4, 1, "CANCELED", day, None), (5, 2, "AWAIT", day, None), (6, 3, "AWAIT", day, None),
             (7, 4, "AWAIT", T(2026, 1, 1), None), (8, 9, "AWAIT", day, None), (9, 1, "AWAIT", None, None)]
    headers = [(1, 70, "OPEN"), (2, 70, "doo_reference"), (3, 70, None), (4, None, "DOO_REFERENCE")]
    tables = MappingTables({
        "doo_fulfill_lines_all": spark.createDataFrame(lines, "fulfill_line_id bigint, header_id bigint, status_code string, "
                                                              "request_ship_date timestamp_ntz, actual_ship_date timestamp_ntz"),
        "doo_headers_all": spark.createDataFrame(headers, "header_id bigint, sold_to_party_id bigint, status_code string")})
    got = {tuple(r) for r in monthly.on_time_delivery(tables).collect()}
    assert got == {(70, D(2025, 12, 1), 3, 1, 1, 1, 1 / 3), (None, D(2026, 1, 1), 1, 0, 0, 0, None)}
