"""Continuous refresh: newly landed rows are cleaned and added to a published target.

Every micro-batch becomes a part of the target, saved together with the batch's number. A query stopped at any point and
restarted from the same checkpoint repeats at most its last batch, which the saved number tells apart, so no row is lost
or written twice. A target belongs to one checkpoint: a stream that starts over needs a new target too.

Frequent polls leave many small files. Once enough small parts have come together, they are rewritten as one between two
batches, without stopping the stream, so that readers open few files however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.cleaning import clean_extract
from tallyworks.sources.published import PublishedTable

MERGE_AFTER_PARTS = 24


def landed_rows(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Parquet files landed in the folder ``landing`` (only names matching ``file_glob`` when given), read
    as a stream of appended rows."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def add_batch(target: PublishedTable, rows: DataFrame, batch: int) -> None:
    """Add a batch's rows unless the target has them already; an empty batch only moves the saved number."""
    before = target.state()
    if batch <= before.notes.get("last_batch", -1):
        return
    done = target.write(rows, name=f"batch {batch}")
    target.save(before, before.parts | (done.parts if done.rows else {}), {"last_batch": batch})


def start_refresh_stream(spark: SparkSession, landing: str, schema: T.StructType, target: PublishedTable, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True, interval: str = "1 hour",
                         file_glob: str | None = None, merge_after_parts: int = MERGE_AFTER_PARTS) -> StreamingQuery:
    """Start adding cleaned landed rows to ``target``.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the query polls
    every ``interval``, as the hourly refresh does.
    """
    def run_batch(batch: DataFrame, number: int) -> None:
        add_batch(target, batch, number)
        target.merge_small_parts(batch.schema, merge_after_parts)

    cleaned = clean_extract(landed_rows(spark, landing, schema, files_per_batch, file_glob))
    writer = cleaned.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def refresh_stream(spark: SparkSession, landing: str, schema: T.StructType, target: PublishedTable, checkpoint: str,
                   files_per_batch: int | None = None, file_glob: str | None = None) -> None:
    """Run the stream over everything landed so far."""
    start_refresh_stream(spark, landing, schema, target, checkpoint, files_per_batch,
                         file_glob=file_glob).awaitTermination()
