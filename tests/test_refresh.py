"""Incremental refresh: window rules, runs, cursors, slices and target layouts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import refresh
from tallyworks.sources import files
from tallyworks.sources.published import PublishedTable
from tallyworks.tables import MappingTables, ParquetTables
from tests.conftest import duck_for, table_dir

TODAY = "2025-12-31"
D = dt.date


def registry_rows():
    return [
        ("plain", "sql/inv_material_txns.sql", None, "transaction_date", "2025-06-01", 30, True),
        ("no_cursor", "sql/inv_material_txns.sql", None, "transaction_date", None, 90, True),
        ("empty_cursor", "sql/inv_material_txns.sql", None, "transaction_date", "", 0, True),
        ("null_lookback", "sql/inv_material_txns.sql", None, "transaction_date", None, None, True),
        ("negative_lookback", "sql/inv_material_txns.sql", None, "transaction_date", None, -5, True),
        ("future", "sql/inv_material_txns.sql", None, "transaction_date", "2026-03-01", 7, True),
        ("edge30", "sql/inv_material_txns.sql", None, "transaction_date", "2025-12-01", None, True),
        ("edge31", "sql/inv_material_txns.sql", None, "transaction_date", "2025-11-30", None, True),
        ("bad_cursor", "sql/inv_material_txns.sql", None, "transaction_date", "2025/06/01", 30, True),
        ("bad_day", "sql/inv_material_txns.sql", None, "transaction_date", "2025-02-30", 30, True),
        ("inactive_null", "sql/inv_material_txns.sql", None, "transaction_date", None, 7, None),
        ("inactive", "sql/inv_material_txns.sql", None, "transaction_date", None, 7, False),
        ("plain", "sql/inv_material_txns.sql", None, "transaction_date", "2025-12-20", 30, True),
    ]


def test_refresh_windows_rules(spark):
    registry = spark.createDataFrame(registry_rows(), files.REGISTRY_SCHEMA)
    got = [tuple(r) for r in refresh.refresh_windows(registry, TODAY).collect()]
    caught = (D(2025, 12, 1), D(2025, 12, 31))
    assert got == [
        ("plain", "catch_up", D(2025, 6, 1), D(2025, 6, 15)),
        ("no_cursor", "catch_up", D(2025, 10, 2), D(2025, 10, 16)),
        ("empty_cursor", "caught_up", *caught),
        ("null_lookback", "caught_up", *caught),
        ("negative_lookback", "caught_up", *caught),
        ("future", "caught_up", *caught),
        ("edge30", "caught_up", *caught),
        ("edge31", "catch_up", D(2025, 11, 30), D(2025, 12, 14)),
        ("bad_cursor", "failed", None, None),
        ("bad_day", "failed", None, None),
        ("plain", "caught_up", *caught),
    ]


def test_catch_up_window_is_fourteen_days_from_cursor(spark):
    registry = spark.createDataFrame([("t", "sql/x.sql", None, "d", "2025-12-01", None, True)],
                                     files.REGISTRY_SCHEMA)
    row = refresh.refresh_windows(registry, "2026-01-05").first()
    assert (row.mode, row.window_start, row.window_end) == ("catch_up", D(2025, 12, 1), D(2025, 12, 15))


@pytest.fixture(scope="module")
def small_tables(spark):
    return ParquetTables(spark, table_dir("sf0.001"))


def test_every_run_refreshes_every_target_until_none_moves(spark, small_tables):
    """Targets 45, 20 and 3 days behind: the first moves twice, and the settled ones are refreshed in all three runs."""
    source, column = "sql/wis_work_definitions.sql", "creation_date"
    registry = spark.createDataFrame([
        ("behind", source, None, column, "2025-11-16", 30, True), ("near", source, None, column, "2025-12-11", 30, True),
        ("no_date", source, None, None, "2025-01-01", 30, True), ("bad_cursor", source, None, column, "soon", 30, True),
        ("asleep", source, None, column, "2025-11-16", 30, False)], files.REGISTRY_SCHEMA)
    root = tempfile.mkdtemp(prefix="until-")
    got = refresh.refresh_until_current(spark, registry, small_tables, root, TODAY)
    assert sorted(map(tuple, got.collect())) == [
        ("bad_cursor", 0, "soon", "failed", False), ("behind", 2, "2025-12-14", "caught_up", False),
        ("near", 0, "2025-12-11", "caught_up", False), ("no_date", 0, "2025-01-01", "catch_up", True)]
    assert len(os.listdir(os.path.join(root, "registry"))) == 3
    assert len(os.listdir(os.path.join(root, "targets", "no_date", "parts"))) == 3


def test_accumulate_builds_full_history_and_rerun_is_idempotent(spark, small_tables):
    registry = spark.createDataFrame(
        [("dw_material_txns", "sql/inv_material_txns.sql", None, "transaction_date", "2025-10-01", 30, True)],
        files.REGISTRY_SCHEMA)
    root = tempfile.mkdtemp(prefix="accumulate-")
    target = PublishedTable(spark, os.path.join(root, "targets", "dw_material_txns"))
    want = refresh.windowed_extract(small_tables("inv_material_txns"), "transaction_date", "2025-10-01", TODAY)
    want = want.withColumn("txn_day", F.to_date(F.substr("transaction_date", F.lit(1), F.lit(10))))
    for _ in range(2):
        refresh.refresh_until_current(spark, registry, small_tables, root, TODAY, layout="accumulate")
        got = target.read()
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    december = target.read(only=lambda day: day >= "2025-12-01")
    assert december.agg(F.min("txn_day")).first()[0] >= D(2025, 12, 1)


def breaking_at(source, row_id: int):
    """The source with a column that fails when the given row is read; made up for the test."""
    return source.withColumn("name", F.when(F.col("id") == row_id, F.raise_error(F.lit("connection lost")))
                             .otherwise(F.col("name")))


def test_a_refresh_that_breaks_halfway_leaves_the_old_rows(spark):
    rows = spark.range(1000).select("id", F.lit("a").alias("name"))
    registry = spark.createDataFrame([("kept", "sql/kept.sql", None, None, None, 30, True)], files.REGISTRY_SCHEMA)
    root = tempfile.mkdtemp(prefix="broken-")
    table = PublishedTable(spark, os.path.join(root, "kept"))
    first = refresh.refresh_run(spark, registry, MappingTables({"kept": rows}), root, TODAY)
    reader = table.read()
    broken = refresh.refresh_run(spark, registry, MappingTables({"kept": breaking_at(rows, 990)}), root, TODAY)
    assert [o.status for o in first.outcomes + broken.outcomes] == ["written", "failed"]
    assert table.read().count() == 1000
    again = refresh.refresh_run(spark, registry, MappingTables({"kept": rows.where("id < 7")}), root, TODAY)
    assert table.read().count() == 7 and reader.count() == 1000
    assert 0 < again.outcomes[0].bytes_written < first.outcomes[0].bytes_written
    assert len(table.unused_folders()) == 2


def test_a_broken_day_keeps_all_days(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "days"))
    rows = spark.range(100).select("id", F.lit("a").alias("name"), F.lit("2025-01-02 05:00:00").alias("at"))
    window = (D(2025, 1, 1), D(2025, 1, 3))
    refresh.publish_days(table, rows, "at", *window, "day")
    with pytest.raises(Exception, match="connection lost"):
        refresh.publish_days(table, breaking_at(rows, 50), "at", *window, "day")
    assert table.read().count() == 100


def test_what_readers_find_after_a_broken_run(spark, tmp_path):
    rows = spark.range(40).select("id", F.lit("a").alias("name"), F.lit("2025-12-20 00:00:00").cast("timestamp_ntz").alias("at"))
    runs = [("2025-12-29", rows), ("2025-12-30", breaking_at(rows, 39)), ("2025-12-31", rows.where("id < 3")), ("2027-01-01", rows)]
    got = refresh.published_after_runs(spark, runs, "at", PublishedTable(spark, str(tmp_path / "t"))).collect()
    assert [tuple(r)[1:4] for r in got] == [("written", 40, 40), ("failed", None, 40), ("written", 3, 3), ("empty", 0, 3)]
    assert {(r.published_first, r.published_last) for r in got} == {("2025-12-20 00:00:00",) * 2}
    assert [r.bytes_written is None for r in got] == [False, True, False, True]


def test_an_old_window_leaves_the_rest_of_its_last_day(spark, tmp_path):
    """The window ends at midnight of 3 January; what the target holds for later that day stays."""
    table = PublishedTable(spark, str(tmp_path / "t"))

    def write(rows: list[tuple[int, str]], start: int, end: int) -> int:
        source = spark.createDataFrame(rows, "id int, at string").withColumn("at", F.to_timestamp_ntz("at"))
        days = dt.date(2025, 1, start), dt.date(2025, 1, end)
        extract = refresh.windowed_extract(source, "at", *days)
        return refresh.publish_days(table, extract, "at", *days, "day").rows

    rows = [(1, "2025-01-01 08:00:00"), (2, "2025-01-02 08:00:00"), (3, "2025-01-03 00:00:00"), (4, "2025-01-03 09:00:00")]
    assert write(rows, 1, 5) == 4
    assert write([(7, "2025-01-01 07:00:00"), (8, "2025-01-03 00:00:00")], 1, 3) == 2
    held = {r.id: str(r.day) for r in table.read().collect()}
    assert held == {"7": "2025-01-01", "8": "2025-01-03", "4": "2025-01-03"}
    assert write([], 1, 3) == 0
    assert [r.id for r in table.read().collect()] == ["4"]


def test_refresh_run_statuses_and_cursors(spark, small_tables):
    root = tempfile.mkdtemp(prefix="run-")
    run = refresh.refresh_run(spark, small_tables("etl_registry"), small_tables, os.path.join(root, "t"), TODAY,
                              registry_root=os.path.join(root, "r"))
    status = {r.target_table: r for r in refresh.run_status(spark, run).collect()}
    assert status["dw_legacy_costing"].status == "failed" and status["dw_legacy_costing"].rows_written is None
    assert status["dw_bad_cursor"].status == "failed" and status["dw_bad_cursor"].new_cursor == "2025/06/01"
    assert status["dw_material_txns"].new_cursor == "2025-06-15"
    assert status["dw_items_no_date"].new_cursor == "2024-01-01"
    saved = files.registry_scan(spark, run.registry_path)
    assert saved.count() == small_tables("etl_registry").count()
    moved = {r.target_table: r.cursor_date for r in saved.collect()}
    assert moved["dw_material_txns"] == "2025-06-15" and moved["dw_wo_status_history"] == "2025-12-10"
    for r in refresh.run_status(spark, run).where("status = 'written'").collect():
        assert PublishedTable(spark, os.path.join(root, "t", r.target_table)).read().count() == r.rows_written


def test_backfill_slices_count_every_row_once(spark, small_tables):
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "t")
    got = refresh.backfill_slices(spark, small_tables("inv_material_txns"), "transaction_date", "2025-06-01",
                                  TODAY, target).collect()
    assert len(got) == 14 and got[0].slice_start == D(2025, 6, 1) and got[-1].slice_end == D(2025, 12, 14)
    duck = duck_for(table_dir("sf0.001"))
    for r in got:
        want = duck.execute(
            f"SELECT count(*) FROM inv_material_txns WHERE transaction_date >= DATE '{r.slice_start}' "
            f"AND transaction_date < DATE '{r.slice_end}'").fetchone()[0]
        assert r.rows == want
    assert spark.read.parquet(target).count() == sum(r.rows for r in got)


def test_rolling_snapshot_replaces_earlier_rows(spark, small_tables):
    target = PublishedTable(spark, os.path.join(tempfile.mkdtemp(prefix="rolling-"), "t"))
    source = small_tables("wie_wo_status_history")
    refresh.rolling_refresh(source, "status_change_date", target, "2025-06-30")
    refresh.rolling_refresh(source, "status_change_date", target, TODAY)
    got = target.read()
    want = duck_for(table_dir("sf0.001")).execute(
        "SELECT count(*) FROM wie_wo_status_history WHERE status_change_date >= TIMESTAMP '2025-12-01' "
        "AND status_change_date <= TIMESTAMP '2025-12-31'").fetchone()[0]
    assert got.count() == want
    assert got.where(F.col("status_change_date") < "2025-12-01").count() == 0


def test_empty_window_leaves_target_alone(spark, small_tables):
    target = PublishedTable(spark, os.path.join(tempfile.mkdtemp(prefix="empty-"), "t"))
    source = small_tables("wie_wo_status_history")
    before = refresh.rolling_refresh(source, "status_change_date", target, TODAY).rows
    assert before > 0 and refresh.rolling_refresh(source, "status_change_date", target, "2030-01-01").rows == 0
    assert target.read().count() == before


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_incremental_extract_window_is_closed(spark, name):
    tables = ParquetTables(spark, table_dir(name))
    got = refresh.windowed_extract(tables("inv_material_txns"), "transaction_date", "2025-06-01", "2025-06-15")
    ids = sorted(r.transaction_id for r in got.select("transaction_id").collect())
    want = sorted(str(r[0]) for r in duck_for(table_dir(name)).execute(
        "SELECT transaction_id FROM inv_material_txns WHERE transaction_date >= TIMESTAMP '2025-06-01' "
        "AND transaction_date <= TIMESTAMP '2025-06-15'").fetchall())
    assert ids == want


def test_repeated_refresh_changes_nothing(spark, small_tables):
    root = tempfile.mkdtemp(prefix="rerun-")
    targets = os.path.join(root, "t")
    registry = small_tables("etl_registry")
    first = refresh.refresh_run(spark, registry, small_tables, targets, TODAY)
    def rows_of(name):
        rows = PublishedTable(spark, os.path.join(targets, name)).read().collect()
        return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or "") for x in r))

    contents = {o.target_table: rows_of(o.target_table) for o in first.outcomes if o is not None and o.status == "written"}
    second = refresh.refresh_run(spark, registry, small_tables, targets, TODAY)
    assert first.status_rows() == second.status_rows() and first.registry_rows == second.registry_rows
    for name, rows in contents.items():
        assert rows_of(name) == rows


def test_refresh_run_on_odd_registry(spark):
    tables = ParquetTables(spark, table_dir("odd"))
    registry = tables("etl_registry")
    root = tempfile.mkdtemp(prefix="odd-run-")
    run = refresh.refresh_run(spark, registry, tables, os.path.join(root, "t"), TODAY,
                              registry_root=os.path.join(root, "r"))
    saved = files.registry_scan(spark, run.registry_path)
    assert saved.count() == registry.count()
    active = registry.where(F.col("is_active")).count()
    assert len(run.status_rows()) == active
    names = [r[0] for r in run.status_rows()]
    assert sorted(names) == sorted(r.target_table for r in registry.where(F.col("is_active")).collect())


def test_saved_log_tells_why_a_target_failed(spark, small_tables):
    rows = [("bad_cursor", "sql/wis_work_definitions.sql", None, "creation_date", "2025/06/01", 30, True),
            ("no_source", "sql/missing_table.sql", None, "creation_date", None, 30, True),
            ("no_date_column", "sql/wis_work_definitions.sql", None, "missing_column", None, 30, True),
            ("moves", "sql/wis_work_definitions.sql", None, "creation_date", "2023-01-01", 30, True),
            ("whole", "sql/inv_organization_definitions_v.sql", None, None, None, 30, True),
            ("inactive", "sql/wis_work_definitions.sql", None, None, None, 30, False)]
    folder = tempfile.mkdtemp(prefix="log-")
    saved = refresh.daily_runs(spark, spark.createDataFrame(rows, files.REGISTRY_SCHEMA), small_tables, folder,
                               ["2025-12-30", TODAY]).collect()
    assert len(saved) == 10 and {r.run_date for r in saved} == {D(2025, 12, 30), D(2025, 12, 31)}
    for r in saved:
        failed = r.target_table in ("bad_cursor", "no_source", "no_date_column")
        assert (r.status == "failed") == failed and r.reason == (r.target_table if failed else None)
        assert bool(r.message) == failed and (r.rows_written is None) == failed
    assert [r.new_cursor for r in sorted(saved) if r.target_table == "moves"] == ["2023-01-15", "2023-01-29"]
