"""Shards against a search over all ways to cut, and slots without gaps."""

import itertools
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tallyworks.llm import sharding


def test_cuts_are_the_best_possible():
    draw = random.Random(3)
    for _ in range(200):
        sizes = [draw.choice([0, 1, 2, 5, 9, 30]) for _ in range(draw.randrange(1, 9))]
        shards = draw.randrange(1, 5)
        cuts = sharding.minimax_cuts(sizes, shards)
        ends = [0, *cuts]
        assert cuts[-1] == len(sizes) and ends == sorted(ends)
        ways = ([0, *way, len(sizes)] for way in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise(way)) for way in ways)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(ends)) == best


def test_a_giant_unit_leaves_the_others_equal():
    shard = sharding.shard_units({k: 10 for k in range(300)} | {300: 5000}, 16)
    held = defaultdict(int)
    for unit, number in shard.items():
        held[number] += 10 if unit < 300 else 5000
    assert sorted(held) == list(range(16)) and sorted(held.values())[-1] == 5000
    assert max(sorted(held.values())[:-1]) - min(held.values()) <= 10 * 15


def check(rows, documents, shards):
    """All documents are there, equal texts share a shard, and each shard's slots count from 0."""
    texts = {d.doc_id: (d.text or "").encode() for d in documents}
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in rows), key=str) == sorted(
        ((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in documents), key=str)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values()) and set(slots) <= set(range(shards))


def test_rows_of_every_document(spark, odd_documents, no_documents):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a text copied often")
                                      .otherwise(F.concat(F.lit("text ü "), F.col("id").cast("string"))).alias("text"))
    rows = sharding.shard_rows(copies, rows_per_task=50).collect()
    check(rows, copies.collect(), 16)
    size = defaultdict(int)
    for r in rows:
        size[r.shard] += r.size
    assert len(size) == 16 and sorted(size.values())[-2] < 1.1 * min(size.values())
    check(sharding.shard_rows(odd_documents, 4).collect(), odd_documents.collect(), 4)
    assert sharding.shard_rows(no_documents).count() == 0


def test_written_shards_hold_whole_documents(spark, odd_documents, tmp_path):
    sharding.write_shards(odd_documents.withColumn("unit", F.lit("own")).withColumn("a.b", F.lit(1)), str(tmp_path / "out"), 4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == [*odd_documents.columns, "unit", "a.b", "shard"]
    assert back.select(*odd_documents.columns).exceptAll(odd_documents).count() == 0 and back.count() == odd_documents.count()
