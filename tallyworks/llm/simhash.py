"""Near-duplicate documents by SimHash fingerprints, compared 64 at a time in bit-sliced form.

A document's fingerprint has a bit set where more than half of its shingles' hashes have it, so documents
that share most shingles differ in few bits. Two fingerprints within ``radius`` bits are linked, and linked
documents form groups.

Which fingerprints to compare: the 64 bits are cut into ``radius + agree`` blocks. Fingerprints within the
radius agree on at least ``agree`` whole blocks, so comparing those that share some choice of blocks loses no
link. How they are compared: the fingerprints of a bucket are stored as 64 bit planes, one machine word
holding one bit of 64 fingerprints; carry-save counters add up the differing bits of all 64 at once, and words
whose fingerprints are all beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table, written
from tallyworks.operators.groups import connected_components

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SMALL_BLOCK = 512   # rows compared together when their buckets are smaller than that
LARGE_BLOCK = 4096  # larger buckets are cut into parts of about this many rows, compared pair by pair


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> bytes:
    """The 8 fingerprint bytes, highest bit first; zeros for a text without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change and only ASCII white space separates
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(spans), 65536):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans[at : at + 65536]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(spans)).tobytes()


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)])
            values = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"doc_id {field_type(documents, id_column)}, fingerprint bigint")


def links_within(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of linked positions in ``prints`` (unsigned 64-bit): (positions, the position they hang on)."""
    n, width = len(prints), -(-len(prints) // 64)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    asked = np.uint64(0) - bits.T.astype(np.uint64)  # the same bit of one fingerprint, 64 times

    over = np.zeros((n, width), np.uint64)  # a set bit: beyond the radius
    each = np.arange(n)
    over[each, each // 64] = np.uint64(1) << (each % 64).astype(np.uint64)
    if n % 64:
        over[:, -1] |= ALL << np.uint64(n % 64)
    row, word, over = np.repeat(each, width), np.tile(np.arange(width), n), over.ravel()
    # Counters start so that one difference more than the radius carries out of the highest of them.
    size = max(1, radius.bit_length())
    start = 2**size - radius - 1
    counters = [np.full(len(over), ALL if start >> k & 1 else 0, np.uint64) for k in range(size)]
    for plane in range(0, 64, 2):
        first = planes[plane][word] ^ asked[plane][row]
        second = planes[plane + 1][word] ^ asked[plane + 1][row]
        one = first ^ second
        carry = (first & second) | (counters[0] & one)
        counters[0] ^= one
        for k in range(1, size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if plane >= 14 and plane % 8 == 6:
            open_ = np.flatnonzero(over != ALL)
            if len(open_) < 0.8 * len(over):
                row, word, over = row[open_], word[open_], over[open_]
                counters = [c[open_] for c in counters]

    found = np.flatnonzero(over != ALL)
    near = np.zeros((n if len(found) else 0, width), np.uint64)
    near[row[found], word[found]] = ~over[found]
    seen = np.zeros(n, bool)
    for first in np.unique(row[found]).tolist():
        if seen[first]:
            continue
        seen[first], frontier = True, np.array([first])
        while len(frontier):
            reached = np.bitwise_or.reduce(near[frontier], axis=0).view(np.uint8)
            reached = np.flatnonzero(np.unpackbits(reached, bitorder="little")[:n])
            frontier = reached[~seen[reached]]
            seen[frontier] = True
            if len(frontier):
                yield frontier, first


def _compare_buckets(radius: int):
    def links_of(prints: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Buckets lie one after another; small ones are compared together, since any link found is true."""
        ends = np.cumsum(sizes)
        at = done = 0
        while done < len(sizes):
            stop = max(done + 1, int(np.searchsorted(ends, at + SMALL_BLOCK, "right")))
            block = np.unique(prints[at : ends[stop - 1]])
            for members, root in links_within(block, radius):
                nodes = block[members].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(np.full(len(nodes), block[root].view(np.int64)))], ["a", "b"])
            at, done = ends[stop - 1], stop

    def complete(buckets: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(buckets):
            starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
            sizes = np.diff(np.append(starts, len(buckets)))
            shared = np.repeat(sizes > 1, sizes)
            yield from links_of(prints[shared], sizes[sizes > 1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            buckets = np.concatenate((buckets, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            last = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on in the next batch
            yield from complete(buckets[:last], prints[:last])
            buckets, prints = buckets[last:], prints[last:]
        yield from complete(buckets, prints)

    return compare


def fingerprint_links(prints: DataFrame, radius: int = 4, agree: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits into the right groups.

    ``prints`` has one column of distinct fingerprints. A group of mutually close fingerprints is given as a
    star, not as all its pairs. A bucket of over ``LARGE_BLOCK`` fingerprints is cut into parts, and each two
    parts meet in a task of their own.
    """
    edges = np.linspace(0, 64, radius + agree + 1).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(blocks, agree)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    bucketed = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    large = written(bucketed.groupBy("bucket").count().where(F.col("count") > 2 * LARGE_BLOCK)
                    .select("bucket", F.ceil(F.col("count") / LARGE_BLOCK).cast("int").alias("parts")), "large-buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.col("bucket"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != own),
        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))))
    dealt = bucketed.join(large, "bucket", "left").select(F.explode(meets).alias("bucket"), "fingerprint")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compare_buckets(radius), "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    fingerprint: 16 hex digits. component_id: the smallest id of the group that links of at most ``radius``
    bits reach, the row's own included. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Repeated rows stay repeated and fall into one group. Rows without an id take part; a group in
    which no row has an id has a null component_id. An empty table gives an empty result.
    """
    prints = written(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
