"""Stock, backlog, merge and dwell-time reports against their DuckDB versions, and item groups against a plain search."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.ordered import exact_percentiles, total_before, with_next
from tallyworks.plans import items, manufacturing, stock
from tallyworks.sources.published import PublishedTable
from tallyworks.tables import MappingTables
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("report,sql", [
    (stock.stock_ageing, stock.STOCK_AGEING_SQL), (stock.delivery_backlog, stock.DELIVERY_BACKLOG_SQL),
    (manufacturing.status_dwell_times, manufacturing.STATUS_DWELL_TIMES_SQL)])
def test_report_matches_its_sql(tables, dataset, report, sql):
    assert_same_rows(report(tables), duck_for(dataset).execute(sql))


def test_merged_transactions_are_each_held_once(spark, tables, dataset, tmp_path_factory):
    source = tables("inv_material_txns")
    target = PublishedTable(spark, str(tmp_path_factory.mktemp("merge") / "t"))
    assert_same_rows(stock.late_txn_merge(spark, source, target), duck_for(dataset).execute(stock.LATE_TXN_MERGE_SQL))
    held = target.read()
    assert held.count() == source.select("transaction_id").distinct().count()
    assert held.exceptAll(source).count() == 0
    read, inserted, late = stock.merge_recorded(target, source, "again")
    assert (read, inserted, late) == (source.count(), 0, 0) and target.read().count() == held.count()


def groups_by_search(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    space = re.compile("[\t-\r \x85\xa0  -     　]+")
    words: dict[frozenset, set[int]] = {}
    for item, text in rows:
        found = frozenset(w for w in space.split((text or "").lower()) if w)
        if found:
            words.setdefault(found, set()).add(item)
    groups: list[set[int]] = []
    for same in words.values():
        touching = [g for g in groups if g & same]
        groups = [g for g in groups if not g & same] + [set().union(same, *touching)]
    return {item: (min(g), len(g)) for g in groups if len(g) > 1 for item in g}


def test_duplicate_items(spark, tables):
    source = tables("egp_system_items_b").select("inventory_item_id", "description")
    # Made-up items: a chain over three items, one with two descriptions, and texts without words.
    odd = [(1, "Red bolt"), (2, "BOLT red red"), (2, "steel Nut"), (3, "nut\tSTEEL "), (4, "red bolts"), (5, " 　"), (6, None),
           (7, "ÄRGER"), (8, "ärger"), (9, " ")]
    for frame in (source, spark.createDataFrame(odd, source.schema)):
        got = items.duplicate_items(MappingTables({"egp_system_items_b": frame})).collect()
        want = groups_by_search([tuple(r) for r in frame.collect()])
        assert {r.inventory_item_id: (r.group_id, r.group_items) for r in got} == want and len(got) == len(want)
    assert want == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 8: (7, 2)}


def test_ordered_operators_across_buckets(spark):
    rows = spark.createDataFrame([(k, p, p % 7 + 1) for k in "ab" for p in range(0, 100, 3 if k == "a" else 5)], "k string, p bigint, n bigint")
    places = {k: sorted(r.p for r in rows.where(F.col("k") == k).collect()) for k in "ab"}
    for r in total_before(rows, ["k"], "p", "n", 10).collect():
        assert r.before == sum(p % 7 + 1 for p in places[r.k] if p < r.p)
    for r in with_next(rows, "k", ["p"], F.floor(F.col("p") / 10)).collect():
        assert r.next == min((p for p in places[r.k] if p > r.p), default=None)
    got = exact_percentiles(rows, ["k"], "p", {"low": 0.1, "high": 0.85}, 10)
    want = rows.groupBy("k").agg(F.percentile("p", F.lit(0.1)).alias("low"), F.percentile("p", F.lit(0.85)).alias("high"))
    assert {r.k: (round(r.low, 9), round(r.high, 9)) for r in got.collect()} == {r.k: (round(r.low, 9), round(r.high, 9)) for r in want.collect()}
