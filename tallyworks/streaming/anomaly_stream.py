"""The completion-before-issue rule kept current over material transactions read as a stream.

Per work order the stream keeps two values in checkpointed state: the earliest completion day and the
earliest issue day. Both are minimums, so late, repeated or replayed rows cannot move them the wrong
way. Each micro-batch's updated orders are written to a log partition named by the batch id (a
replayed batch replaces its own partition), and the current result is the minimum per order over the
log; ``compact_log`` folds the log into a base snapshot so reads stay bounded. There is no watermark:
the rule needs an order's whole history, so state holds one small row per work order (kept in the
RocksDB state store by the library's session settings).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.manufacturing import WIP_SOURCE_TYPE, is_completion, is_issue
from tallyworks.streaming.refresh_stream import landed_rows

RESULT_COLUMNS = ["work_order_id", "first_completion_day", "first_issue_day"]


def first_days(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Earliest completion and issue day per work order (a streaming or a batch aggregation)."""
    name = F.col("transaction_type_name")
    kinds = types.select("transaction_type_id", "transaction_type_name").where(is_issue(name) | is_completion(name))
    candidates = (transactions.where(F.col("transaction_source_type_id") == WIP_SOURCE_TYPE)
                  .select("transaction_source_id", "transaction_type_id", "transaction_date")
                  .join(kinds, "transaction_type_id"))
    day = F.to_date("transaction_date")
    return candidates.groupBy(F.col("transaction_source_id").alias("work_order_id")).agg(
        F.min(F.when(is_completion(name), day)).alias("first_completion_day"),
        F.min(F.when(is_issue(name), day)).alias("first_issue_day"),
    )


def start_anomaly_stream(spark: SparkSession, landing: str, schema: T.StructType, types: DataFrame, log: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start the stateful aggregation; updated orders go to ``log`` partitioned by batch id."""
    updates = first_days(landed_rows(spark, landing, schema, files_per_batch, file_glob), types)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def _fold(updates: DataFrame) -> DataFrame:
    return updates.groupBy("work_order_id").agg(F.min("first_completion_day").alias("first_completion_day"),
                                                F.min("first_issue_day").alias("first_issue_day"))


def _latest_base(spark: SparkSession, base_root: str | None) -> tuple[DataFrame | None, int]:
    if not base_root:
        return None, -1
    try:
        bases = spark.read.parquet(base_root)
    except AnalysisException:
        return None, -1
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return bases.where(F.col("upto") == upto).drop("upto"), int(upto)


def compact_log(spark: SparkSession, log: str, base_root: str) -> int:
    """Fold the update log, up to its latest batch, into a new base snapshot under ``base_root``.

    Readers then read the latest base and only the batches after it, so reading stays bounded however
    many micro-batches have run. Nothing is deleted; a base is written once per compaction.
    Returns the last batch folded in.
    """
    base, upto = _latest_base(spark, base_root)
    newer = spark.read.parquet(log).where(F.col("batch") > upto)
    last = newer.agg(F.max("batch")).first()[0]
    if last is None:
        return upto
    updates = newer.where(F.col("batch") <= last).drop("batch")
    folded = _fold(updates if base is None else base.unionByName(updates))
    folded.write.mode("overwrite").option("compression", "snappy").parquet(f"{base_root}/upto={int(last)}")
    return int(last)


def current_anomalies(spark: SparkSession, log: str, base_root: str | None = None) -> DataFrame:
    """Orders whose first completion day is before their first issue day: the latest base snapshot
    (if any) merged with the update-log batches written after it."""
    base, upto = _latest_base(spark, base_root)
    newer = spark.read.parquet(log).where(F.col("batch") > upto).drop("batch")
    latest = _fold(newer if base is None else base.unionByName(newer))
    return latest.where(F.col("first_completion_day") < F.col("first_issue_day")).select(*RESULT_COLUMNS)


# Reference SQL (DuckDB) for the result once every transaction has arrived.
WO_ANOMALY_STREAM_SQL = """
WITH days AS (
  SELECT m.transaction_source_id AS work_order_id,
    min(CASE WHEN contains(t.transaction_type_name, 'Product Completion') THEN CAST(m.transaction_date AS DATE) END)
      AS first_completion_day,
    min(CASE WHEN contains(t.transaction_type_name, 'Material Issue') THEN CAST(m.transaction_date AS DATE) END)
      AS first_issue_day
  FROM inv_material_txns m JOIN inv_transaction_types_vl t ON t.transaction_type_id = m.transaction_type_id
  WHERE m.transaction_source_type_id = 5
  GROUP BY 1)
SELECT * FROM days WHERE first_completion_day < first_issue_day"""
