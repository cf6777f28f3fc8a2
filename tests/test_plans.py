"""Physical plans: windows reach the Parquet scan; reports run without Python UDFs or cartesian products."""

from __future__ import annotations

import re

import pytest

from tallyworks.plans import audits, dictionary, items, manufacturing
from tallyworks.sources import payloads
from tallyworks.tables import ParquetTables
from tests.conftest import table_dir

REPORTS = [
    manufacturing.wo_completed_before_issue, manufacturing.wo_status_changes, manufacturing.wo_history_with_closes,
    manufacturing.wo_reopened_cross_month, manufacturing.wo_first_last_close, manufacturing.first_txn_per_type,
    manufacturing.wo_status_path, manufacturing.wo_material_balance, manufacturing.wo_open_ageing,
    audits.issue_after_close_audit, audits.completion_before_release_audit,
    audits.orphan_status_history, audits.duplicate_history_rows, audits.late_status_rows,
    audits.orphan_material_txns, audits.duplicate_material_txns, audits.late_material_txns,
    items.item_changes_listing, dictionary.dictionary_search,
]


@pytest.fixture
def plan_text(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out
    return explain


@pytest.fixture(scope="module")
def small(spark):
    return ParquetTables(spark, table_dir("sf0.001"))


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_or_cartesian(small, report, plan_text):
    text = plan_text(report(small))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


@pytest.mark.parametrize("report,column", [
    (manufacturing.wo_status_changes, "status_change_date"),
    (manufacturing.wo_completed_before_issue, "transaction_date"),
    (items.item_changes_listing, "last_update_date"),
])
def test_window_is_pushed_to_the_scan(small, report, column, plan_text):
    text = plan_text(report(small))
    assert f"GreaterThanOrEqual({column}," in text and ("LessThan" in text)


def test_scans_read_only_used_columns(small, plan_text):
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(manufacturing.wo_first_last_close(small)))
    history = [sch for sch in schemas if "status_change_date" in sch]
    assert history and all("reason" not in sch and "creation_date" not in sch for sch in history)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(audits.completion_before_release_audit(small)))
    txns = [sch for sch in schemas if "transaction_date" in sch]
    assert txns and all("subinventory_code" not in sch and "transaction_quantity" not in sch for sch in txns)


def test_refresh_extract_window_reaches_the_scan(small, plan_text):
    from tallyworks.plans import refresh

    extract = refresh.windowed_extract(small("inv_material_txns"), "transaction_date", "2025-06-01", "2025-06-15")
    text = plan_text(extract)
    assert "GreaterThanOrEqual(transaction_date,2025-06-01T00:00)" in text
    assert "LessThanOrEqual(transaction_date,2025-06-15T00:00)" in text


def test_type_inference_does_not_sort_cells(spark, plan_text):
    records = spark.createDataFrame([], payloads.RECORD_SCHEMA)
    above_cells = plan_text(payloads.csv_infer_types(records)).split("Generate")[0]
    assert re.findall(r"(\w+Aggregate|Sort) ", above_cells)[-1] == "HashAggregate"
