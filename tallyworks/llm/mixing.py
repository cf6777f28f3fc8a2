"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but no more than ``most_repeats`` times what it has; the rest
is shared out again. Within a source each document is then expected ``target / size of the source`` times. The
expected copies are summed along the documents, one random offset per source is added, and a document is taken once
for every whole number its stretch crosses. The documents run in order of size, so each stretch of the order, and
with it the number of words taken, comes out close to its expectation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import in_files, places, read_table, repeated_in_place, written
from tallyworks.llm.words import word_count

def source_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Adds ``target`` to (source, weight, source_size): shares by weight, none above its limit.

    With the sources in order of limit over weight, the share per weight that is left once the first of them are at
    their limits rises up to the last one that reaches it; its highest value is the share of all others. One row per
    source goes through one task.
    """
    limit = F.col("source_size") * most_repeats
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_repeats
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - earlier)
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("share"))).drop("share"))


def mix_sources(sizes: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """Adds source_size, target, copies and taken to every row of ``sizes`` (doc_id, source, size).

    ``weights`` has (source, weight), weights above zero; documents of sources it lacks are left out. copies: how
    often the mix takes the document, 0 to ``most_repeats``. taken: copies times size. A null source is a source
    like any other. Reruns over the same rows agree. Repeated rows are taken independently. A source without
    words has target 0 and no copies.
    """
    sizes = written(sizes, "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    weights = weights.select(F.col("source").alias("named"), "weight")
    targets = source_targets(totals.join(weights, F.col("source").eqNullSafe(F.col("named"))).drop("named"), most_repeats)
    targets = written(targets.select(F.col("source").alias("named"), "source_size", "target"), "source-targets")

    # A document's place in its source: range partitions are numbered, and so are the rows within each.
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["source", "size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    placed = written(sizes.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ordered-documents")
    part = F.shiftrightunsigned("place", 33)
    parts = placed.groupBy("source", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.join(targets, F.col("source").eqNullSafe(F.col("named")))
             .select("named", F.col("part"), "source_size", "target",
                     (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    place = F.col("place") + F.col("shift")
    copies = F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset)
    return (placed.join(parts, (part == F.col("part")) & F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def cycling_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return documents.select("source").distinct().select("source", ((place - 1) % cycle + 1).alias("weight"))


def mixed_documents(documents: DataFrame, most_repeats: int = 3) -> DataFrame:
    """The documents as the mix takes them: some left out, some up to ``most_repeats`` times.

    Rows are told apart by id and text, so null and repeated ids do no harm; wholly equal rows are taken equally often.
    """
    documents = in_files(documents)
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    sizes = written(documents.select(row.alias("doc_id"), "source", word_count(F.col("text")).alias("size"), *places(documents)), "placed-sizes")
    taken = (mix_sources(sizes.select("doc_id", "source", "size"), cycling_weights(sizes), most_repeats).where("copies > 0")
             .groupBy(F.xxhash64("doc_id").alias("row")).agg(F.max("copies").alias("copies")))
    copies = sizes.select(F.xxhash64("doc_id").alias("row"), "file", "at").join(taken, "row")
    return repeated_in_place(documents, copies, most_repeats)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 takes, out of as many words as there are."""
    documents = read_table(spark, folder, "documents")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes, cycling_weights(documents)).select("doc_id", "source", "size", "source_size", "target", "taken")
