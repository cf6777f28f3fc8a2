"""Inputs that grow: long cells, days with many rows, tables stored as folders, and orders with many transactions."""

import base64
import os

import pytest
from pyspark.sql import functions as F

from tallyworks import jobs
from tallyworks.operators.aggregates import join_spreading_hot_keys
from tallyworks.plans import stored_reports
from tallyworks.sources import files, payloads, sql
from tests.conftest import table_dir


def test_a_cell_may_be_a_megabyte_long(spark):
    # A made-up payload with one very long cell.
    cell = "x" * 1_000_000
    decoded = spark.createDataFrame([(1, "/a.xdo", f"A,B\n1,{cell}\n".encode(), None)], "response_id bigint, report_path string, payload binary, reason string")
    fields = [r.fields for r in payloads.payload_records(decoded).collect() if r.line_no == 1]
    assert fields == [["1", cell]]


def test_a_large_day_is_written_by_many_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 16).select(F.lit("2025-01-01").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        files.clustered_for_partitions(rows, ["day"]).write.partitionBy("day").parquet(str(tmp_path / "days"))
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(tmp_path / "days/day=2025-01-01") if f.endswith(".parquet")]) > 4


@pytest.mark.parametrize("job,tables", [
    (jobs.refresh_stream, ["wie_wo_status_history"]), (jobs.wo_anomaly_stream, ["inv_material_txns", "inv_transaction_types_vl"])])
def test_streams_read_files_and_folders_alike(spark, tmp_path, job, tables):
    for name in tables:
        spark.read.parquet(f"{table_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one, many = job(spark, table_dir("sf0.001")), job(spark, str(tmp_path))
    assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_bound_values_cannot_change_the_query(spark):
    orders = spark.sql("""SELECT * FROM VALUES (1, 'ea ', timestamp_ntz'2025-01-01', timestamp_ntz'2025-02-01', 5D), (1, 'EA', timestamp_ntz'2025-03-01', NULL, 7D),
        (1, 'ea', timestamp_ntz'2025-07-01', NULL, 9D), (2, 'kg', timestamp_ntz'2025-03-01', NULL, 9D)
        AS t(organization_id, uom_code, planned_start_date, closed_date, planned_start_quantity)""")
    args = {"unit": "ea", "first_day": "2025-01-01", "end_day": "2025-07-01"}
    assert [tuple(r) for r in sql.sql_query(spark, sql.PLANNED_ORDERS_SQL, args, {"wie_work_orders_b": orders}).collect()] == [(1, 2, 1, 7.0)]
    args["unit"] = "ea' OR '1'='1"
    assert sql.sql_query(spark, sql.PLANNED_ORDERS_SQL, args, {"wie_work_orders_b": orders}).count() == 0


def test_a_hot_key_is_spread_over_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), "id")
    rows = rows.union(spark.createDataFrame([(None, -1)], "k bigint, id bigint"))  # a null key has no match
    keyed = spark.range(2900).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    adaptive, limit = "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold"
    before = {name: spark.conf.get(name) for name in (adaptive, limit)}
    try:
        spark.conf.set(adaptive, "false")
        spark.conf.set(limit, "-1")
        joined = join_spreading_hot_keys(rows, keyed, "k", rows_per_part=50)
        got = joined.select("k", "id", "v", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.k, r.id, r.v) for r in got) == sorted(
        (k, i, 2 * k) for i in range(3000) for k in [0 if i % 3 == 0 else i] if k < 2900)
    assert len({r.task for r in got if r.k == 0}) > 4


def test_reports_with_one_file_name_get_tables_of_their_own(spark, tmp_path):
    # Made-up responses: two folders hold a report of the same name, and one of them gained a column.
    def body(text: str) -> str:
        return f"<reportBytes>{base64.b64encode(text.encode()).decode()}</reportBytes>"

    landed = [(1, "/a/R.xdo", 200, body("Order No,Qty\n1,2.5\n2,\n")), (2, "/b/R.xdo", 200, body("Name,name\nx,007\n")),
              (3, "/a/R.xdo", 200, body("Note,Order No\nlate,3\n")), (4, "/a/R.xdo", 500, "{}")]
    responses = spark.createDataFrame(landed, "response_id bigint, report_path string, status int, body string")
    outcomes = stored_reports.extract_reports(spark, responses, str(tmp_path))
    assert {r.response_id: (r.outcome, r.data_rows) for r in outcomes.collect()} == {
        1: ("ok", 2), 2: ("ok", 1), 3: ("ok", 1), 4: ("quarantined", None)}
    first = stored_reports.read_report(spark, str(tmp_path), "/a/R.xdo")
    assert dict(first.dtypes) == {"order_no": "bigint", "qty": "double", "note": "string"}
    assert {(r.order_no, r.qty, r.note) for r in first.collect()} == {(1, 2.5, None), (2, None, None), (3, None, "late")}
    second = stored_reports.read_report(spark, str(tmp_path), "/b/R.xdo")
    assert [tuple(r) for r in second.collect()] == [("x", "007")] and second.columns == ["name", "name_1"]


def test_typed_tables_grow_by_batch_and_widen(spark, tmp_path):
    # Made-up responses of one report over four months.
    months = ["Code,Qty,Gap\n1,5,\n2,6,NA\n", "Code,Qty,Gap\n3,7,4\n", "Qty,Code,Gap\n1.50,4,5\n", "Code,Extra\n007,x\n"]
    landed = [(i, "/a/R.xdo", 200, f"2025-0{i + 1}-15 00:00:00", "<reportBytes>" + base64.b64encode(text.encode()).decode() + "</reportBytes>")
              for i, text in enumerate(months)]
    responses = (spark.createDataFrame(landed, "response_id bigint, report_path string, status int, received_at string, body string")
                 .withColumn("received_at", F.col("received_at").cast("timestamp_ntz")))
    history = stored_reports.report_type_history(spark, responses, str(tmp_path / "monthly"))
    assert {(r.column_name, r.batch_month.month, r.old_type, r.new_type) for r in history.collect()} == {
        ("code", 1, None, "bigint"), ("qty", 1, None, "bigint"), ("gap", 2, None, "bigint"), ("qty", 3, "bigint", "double"),
        ("code", 4, "bigint", "string"), ("extra", 4, None, "string")}
    want = {("1", 5.0, None, None), ("2", 6.0, None, None), ("3", 7.0, 4, None), ("4", 1.5, 5, None), ("007", None, None, "x")}
    assert {tuple(r) for r in stored_reports.read_report(spark, str(tmp_path / "monthly"), "/a/R.xdo").collect()} == want

    table = stored_reports.report_table(spark, str(tmp_path / "runs"), "/a/R.xdo")
    parts = []
    for i in (0, 1, 2, 3, 3, 1):  # the last two repeat what is there
        stored_reports.extract_batch(responses.where(F.col("response_id") == i), str(tmp_path / "runs"), i)
        parts.append(set(table.state().parts))
    assert parts == [{"batch 0"}, {"batch 0", "batch 1"}, {"up to 2"}, {"up to 3"}, {"up to 3"}, {"up to 3"}]
    assert {tuple(r) for r in stored_reports.read_report(spark, str(tmp_path / "runs"), "/a/R.xdo").collect()} == want
