"""Stored report extraction run continuously over newly landed responses.

Each micro-batch goes through the batch extraction (``plans.stored_reports``) and writes into its own
``batch`` partitions, replacing them if the batch is replayed after a restart, so the outputs hold each
response once whatever point the query was stopped at. Its rows join the typed tables in the same step, so those are
up to date after every batch, also when the query polls by the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.stored_reports import extract_batch, read_outcomes
from tallyworks.streaming.refresh_stream import landed_rows


def start_response_stream(spark: SparkSession, landing: str, schema: T.StructType, folder: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          file_glob: str | None = None) -> StreamingQuery:
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        extract_batch(batch, folder, batch_id)

    writer = (landed_rows(spark, landing, schema, files_per_batch, file_glob).writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def response_stream_extract(spark: SparkSession, landing: str, schema: T.StructType, folder: str,
                            checkpoint: str, files_per_batch: int | None = None,
                            file_glob: str | None = None) -> DataFrame:
    """Process everything landed so far and return one outcome row per response."""
    start_response_stream(spark, landing, schema, folder, checkpoint, files_per_batch,
                          file_glob=file_glob).awaitTermination()
    return read_outcomes(spark, folder)
