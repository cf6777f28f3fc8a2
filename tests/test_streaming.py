"""Streams resume from their checkpoints: rows landed in several rounds end up once in the output."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tallyworks.operators.cleaning import clean_extract
from tallyworks.plans.stored_reports import extract_reports
from tallyworks.sources.published import PublishedTable
from tallyworks.streaming import anomaly_stream, refresh_stream, response_stream
from tests.conftest import table_dir


def land_in_rounds(spark, table: str, key: str, rounds: int = 3):
    """Split a table into ``rounds`` groups of files (by key hash) to land one group at a time."""
    source = spark.read.parquet(os.path.join(table_dir("sf0.001"), f"{table}.parquet"))
    staged = tempfile.mkdtemp(prefix="stage-")
    parts = []
    for i in range(rounds):
        path = os.path.join(staged, f"part{i}")
        source.where(F.abs(F.hash(key)) % rounds == i).repartition(2).write.parquet(path)
        parts.append(path)
    return source, parts


def land(spark, part: str, landing: str, round_no: int) -> None:
    spark.read.parquet(part).write.parquet(os.path.join(landing, f"round{round_no}"))


def test_refresh_stream_resumes_without_duplicates(spark):
    source, parts = land_in_rounds(spark, "wie_wo_status_history", "work_order_id")
    root = tempfile.mkdtemp(prefix="rstream-")
    landing, folder, ckpt = (os.path.join(root, n) for n in ("landing", "target", "ckpt"))
    target = PublishedTable(spark, folder)
    for i, part in enumerate(parts):
        land(spark, part, landing, i)
        refresh_stream.refresh_stream(spark, os.path.join(landing, "*"), source.schema, target, ckpt,
                                      files_per_batch=1)
    refresh_stream.refresh_stream(spark, os.path.join(landing, "*"), source.schema, target, ckpt)
    got = target.read()
    want = clean_extract(source)
    assert got.count() == source.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_many_polls_leave_few_files(spark, tmp_path):
    """A hundred polls of one row each, every one repeated as a restart may do."""
    target = PublishedTable(spark, str(tmp_path / "t"))
    one = spark.range(1).coalesce(1)
    for number in range(100):
        rows = one.select(F.lit(number).alias("n"))
        for _ in range(1 if number % 10 else 2):
            refresh_stream.add_batch(target, rows, number)
        target.merge_small_parts(rows.schema, after_parts=10)
    assert sorted(r.n for r in target.read().collect()) == list(range(100))
    assert len(target.read().inputFiles()) <= 10


def test_anomaly_stream_equals_batch_rule(spark):
    source, parts = land_in_rounds(spark, "inv_material_txns", "transaction_id")
    types = spark.read.parquet(os.path.join(table_dir("sf0.001"), "inv_transaction_types_vl.parquet"))
    root = tempfile.mkdtemp(prefix="astream-")
    landing, log, ckpt = (os.path.join(root, n) for n in ("landing", "log", "ckpt"))
    for i, part in enumerate(parts):
        land(spark, part, landing, i)
        anomaly_stream.start_anomaly_stream(spark, os.path.join(landing, "*"), source.schema, types, log,
                                            ckpt).awaitTermination()
    got = sorted(map(tuple, anomaly_stream.current_anomalies(spark, log).collect()))
    batch = anomaly_stream.first_days(source, types)
    want = sorted(map(tuple, batch.where(F.col("first_completion_day") < F.col("first_issue_day"))
                      .select(*anomaly_stream.RESULT_COLUMNS).collect()))
    assert got == want and len(got) > 0


def test_response_stream_equals_batch_extract(spark):
    source, parts = land_in_rounds(spark, "report_responses", "response_id", rounds=2)
    root = tempfile.mkdtemp(prefix="pstream-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "ckpt"))
    result = None
    for i, part in enumerate(parts):
        land(spark, part, landing, i)
        result = response_stream.response_stream_extract(spark, os.path.join(landing, "*"), source.schema, out,
                                                         ckpt)
    got = sorted(map(tuple, result.collect()))
    want = sorted(map(tuple, extract_reports(spark, source, os.path.join(root, "batch")).collect()))
    assert got == want
    assert len({r[0] for r in got}) == len(got) == source.count()


def test_anomaly_log_compaction_keeps_the_result(spark):
    source, parts = land_in_rounds(spark, "inv_material_txns", "transaction_id", rounds=4)
    types = spark.read.parquet(os.path.join(table_dir("sf0.001"), "inv_transaction_types_vl.parquet"))
    root = tempfile.mkdtemp(prefix="compact-")
    landing, log, ckpt, base = (os.path.join(root, n) for n in ("landing", "log", "ckpt", "base"))
    for i, part in enumerate(parts):
        land(spark, part, landing, i)
        anomaly_stream.start_anomaly_stream(spark, os.path.join(landing, "*"), source.schema, types, log,
                                            ckpt).awaitTermination()
        if i in (1, 2):
            anomaly_stream.compact_log(spark, log, base)
    with_base = sorted(map(tuple, anomaly_stream.current_anomalies(spark, log, base).collect()))
    log_only = sorted(map(tuple, anomaly_stream.current_anomalies(spark, log).collect()))
    assert with_base == log_only and len(with_base) > 0
