"""Audits, item listing and dictionary search agree with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.predicates import OptionalFilter
from tallyworks.plans import audits as a
from tallyworks.plans import dictionary as d
from tallyworks.plans import items as i
from tallyworks.tables import MappingTables
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (a.issue_after_close_audit, a.ISSUE_AFTER_CLOSE_AUDIT_SQL),
    (a.completion_before_release_audit, a.COMPLETION_BEFORE_RELEASE_AUDIT_SQL),
    (a.orphan_status_history, a.ORPHAN_STATUS_HISTORY_SQL),
    (a.orphan_material_txns, a.ORPHAN_MATERIAL_TXNS_SQL),
    (a.duplicate_material_txns, a.DUPLICATE_MATERIAL_TXNS_SQL),
    (a.late_material_txns, a.LATE_MATERIAL_TXNS_SQL),
    (a.duplicate_history_rows, a.DUPLICATE_HISTORY_ROWS_SQL),
    (a.late_status_rows, a.LATE_STATUS_ROWS_SQL),
    (i.item_changes_listing, i.ITEM_CHANGES_LISTING_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(tables, dataset, report, sql):
    assert_same_rows(report(tables), duck_for(dataset).execute(sql))


def test_dictionary_search_tests_all_three_and_sorts(spark):
    tables = spark.createDataFrame(
        [(1, "HR", "B_USERS", "TRANSACTION_TABLES"), (2, "HR", "A_USER", "TRANSACTION_TABLES"), (3, "HR", "C_user", "TRANSACTION_TABLES"),
         (4, "HR", "D_USER", "TRANSACTION_TABLES "), (5, "HR", "E_USER", None)],
        "table_id bigint, application_short_name string, table_name string, tablespace_type string").selectExpr(
        "*", "'about' AS description", "'TABLE' AS table_type", "timestamp_ntz'2025-01-01' AS last_update_date")
    columns = spark.createDataFrame(
        [(table, seq, f"c{table}{seq}", "TEXT", text) for table in range(1, 6) for seq, text in ((2, "a name"), (1, "filename"), (3, "Name"), (4, None))],
        "table_id bigint, column_sequence bigint, column_name string, column_type string, description string")
    got = d.dictionary_search(MappingTables({"fnd_tables": tables, "fnd_columns": columns})).collect()
    assert [(r.table_name, r.fc_column, r.description) for r in got] == [
        ("A_USER", "c21", "filename"), ("A_USER", "c22", "a name"), ("B_USERS", "c11", "filename"), ("B_USERS", "c12", "a name")]


def test_each_item_filter_removes_rows(tables):
    everything = i.item_changes_listing(tables, filters=[]).count()
    assert i.item_changes_listing(tables).count() < everything
    one_org = i.item_changes_listing(tables, filters=[OptionalFilter("organization_name", "eq",
                                                                      "Plant Cikarang Assembly")])
    assert one_org.where(F.col("organization_name") != "Plant Cikarang Assembly").count() == 0


def test_empty_filter_values_are_skipped(tables):
    skipped = [OptionalFilter("item_number", "like", ""), OptionalFilter("organization_name", "in", [None, ""])]
    assert i.item_changes_listing(tables, filters=skipped).count() == i.item_changes_listing(
        tables, filters=[]).count()
