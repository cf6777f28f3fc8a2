"""Manufacturing reports agree with their reference SQL on the test tables, odd rows included."""

from __future__ import annotations

import pytest

from tallyworks.plans import manufacturing as m
from tallyworks.tables import MappingTables
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (m.wo_completed_before_issue, m.WO_COMPLETED_BEFORE_ISSUE_SQL),
    (m.wo_status_changes, m.WO_STATUS_CHANGES_SQL),
    (m.wo_history_with_closes, m.WO_HISTORY_WITH_CLOSES_SQL),
    (m.wo_reopened_cross_month, m.WO_REOPENED_CROSS_MONTH_SQL),
    (m.wo_first_last_close, m.WO_FIRST_LAST_CLOSE_SQL),
    (m.first_txn_per_type, m.FIRST_TXN_PER_TYPE_SQL),
    (m.wo_status_path, m.WO_STATUS_PATH_SQL),
    (m.wo_material_balance, m.WO_MATERIAL_BALANCE_SQL),
    (m.wo_open_ageing, m.WO_OPEN_AGEING_SQL),
    (m.wo_cycle_times, m.WO_CYCLE_TIMES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(tables, dataset, report, sql):
    assert_same_rows(report(tables), duck_for(dataset).execute(sql))


def test_status_changes_sorted_by_work_order(tables):
    names = [r.work_order_name for r in m.wo_status_changes(tables).select("work_order_name").collect()]
    assert names == sorted(names)


def test_completed_before_issue_flags_rows(tables):
    assert m.wo_completed_before_issue(tables).count() > 0


def test_status_path_with_a_hot_order(spark):
    """One order holds a third of the history, spread over many days, with ties and exact repeats."""
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        order = 1 if i % 3 == 0 else 2 + i % 50
        at = base + dt.timedelta(hours=rng.randrange(0, 24 * 90))
        created = at + dt.timedelta(minutes=rng.choice([0, 5]))
        rows.append((order, 10, rng.choice([None, 3, 4]), rng.randrange(1, 13), rng.choice(["a", " b", None]),
                     at, created))
    rows += rows[:200]  # exact repeats count once
    schema = ("work_order_id bigint, organization_id bigint, old_status_id bigint, new_status_id bigint, "
              "reason string, status_change_date timestamp_ntz, creation_date timestamp_ntz")
    tables = MappingTables({"wie_wo_status_history": spark.createDataFrame(rows, schema).repartition(7)})
    got = {r.work_order_id: r for r in m.wo_status_path(tables).collect()}
    distinct = sorted(set(rows), key=lambda r: (r[0], r[5], r[6], r[3]))
    for order in {r[0] for r in rows}:
        mine = [r for r in distinct if r[0] == order]
        path = ">".join(str(r[3]) for r in mine)
        assert got[order].status_path == path and got[order].transitions == len(mine)
        assert (got[order].first_change, got[order].last_change) == (min(r[5] for r in mine), max(r[5] for r in mine))


@pytest.fixture(scope="module")
def reopened(spark):
    """Orders 1 to 4, all planned for January and closed for good in March; made up for the test."""
    import datetime as dt

    at, end = dt.datetime(2025, 3, 30), dt.datetime(2025, 3, 31)
    history = [(order, 10, 1, 2, None, time, time) for order, time in
               [(1, at), (2, end), (3, end + dt.timedelta(seconds=1)), (4, at)]]  # order 3 reopens after the window
    history += [(order, 10, 2, 3, None, dt.datetime(2025, 3, 1), at) for order in (1, 2, 3)]
    history += [(4, 10, 2, 3, None, dt.datetime(2025, 1, 9), at), (1, 10, None, 2, None, at, at)]  # 4 closed as planned
    orders = [(n, 10, 5, None, 99, f"WO-{n}", "ea", 1.0, 1.0, *[dt.datetime(2025, 1, 2)] * 6) for n in (1, 2, 3, 4)]
    times = ["creation_date", "planned_start_date", "released_date", "actual_completion_date", "closed_date", "canceled_date"]
    return MappingTables({
        "wie_wo_status_history": spark.createDataFrame(history, (
            "work_order_id bigint, organization_id bigint, old_status_id bigint, new_status_id bigint, reason string, "
            "status_change_date timestamp_ntz, creation_date timestamp_ntz")),
        "wie_work_orders_b": spark.createDataFrame(orders, (
            "work_order_id bigint, organization_id bigint, inventory_item_id bigint, work_definition_id bigint, "
            "work_order_status_id bigint, work_order_number string, uom_code string, planned_start_quantity double, "
            "completed_quantity double, " + ", ".join(f"{c} timestamp_ntz" for c in times))),
        "inv_organization_definitions_v": spark.createDataFrame(
            [(10, "A", "Plant"), (10, "B", "Old name")], "organization_id bigint, organization_code string, organization_name string"),
        "egp_system_items_b": spark.createDataFrame([(5, 10, "RM-5")], "inventory_item_id bigint, organization_id bigint, item_number string"),
        "wie_wo_statuses_tl": spark.createDataFrame([(1, "US", "CLOSED "), (2, "US", "Completed"), (3, "US", "Closed")],
                                                    "wo_status_id bigint, language string, wo_status_name string"),
        "wis_work_definitions": spark.createDataFrame(
            [], "work_definition_id bigint, work_definition_name_id bigint, work_definition_header_name string")})


def test_status_changes_and_closes(reopened):
    """No previous status, or a current status without a name, drops a row; the window's last midnight counts."""
    window = ("2025-01-01", "2025-03-31")
    assert m.wo_status_changes(reopened, *window).count() == 0  # the orders' status has no name
    names = reopened("wie_wo_statuses_tl")
    more = names.union(names.sparkSession.createDataFrame([(99, "US", "Open"), (2, "D", "Fertig")], names.schema))
    tables = MappingTables({name: more if name == "wie_wo_statuses_tl" else reopened(name) for name in (
        "wie_wo_status_history", "wie_work_orders_b", "inv_organization_definitions_v", "egp_system_items_b",
        "wie_wo_statuses_tl", "wis_work_definitions")})
    changes = [(r.work_order_name, r.from_status, r.to_status) for r in m.wo_status_changes(tables, *window).collect()]
    again, closed = ("CLOSED ", "Completed"), ("Completed", "Closed")
    # An organisation with two names gives every row twice; order 3 reopens a second after the window.
    assert sorted(changes) == sorted(2 * [("WO-1", *again), ("WO-1", *closed), ("WO-2", *again), ("WO-2", *closed), ("WO-3", *closed),
                                          ("WO-4", *again), ("WO-4", *closed)])
    closes = {(r.work_order_name, r.first_close_date, r.last_close_date) for r in m.wo_history_with_closes(tables, *window).collect()}
    assert closes == {("WO-1", *2 * ["25/03/01 07:00"]), ("WO-2", *2 * ["25/03/01 07:00"]), ("WO-3", *2 * ["25/03/01 07:00"]),
                      ("WO-4", *2 * ["25/01/09 07:00"])}


@pytest.mark.parametrize("column,op,value,want", [
    (None, None, None, ["WO-1", "WO-1", "WO-2", "WO-2"]),  # an organisation with two names gives two rows
    ("organization_name", "eq", "Plant", ["WO-1", "WO-2"]),
    ("work_order_number", "like", "%-2", ["WO-2", "WO-2"]),
    ("item_number", "not_like", "RM%", []),
    ("item_number", "in", "", ["WO-1", "WO-1", "WO-2", "WO-2"]),
])
def test_reopened_orders_and_their_filters(reopened, column, op, value, want):
    from tallyworks.operators.predicates import OptionalFilter

    filters = [OptionalFilter(column, op, value)] if column else []
    rows = m.wo_reopened_cross_month(reopened, "2025-01-01", "2025-03-31", filters).collect()
    assert [r.work_order_name for r in rows] == want
