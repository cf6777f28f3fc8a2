"""Collocations: phrases whose words meet more often than chance, from exact counts over the whole corpus.

Counting every phrase is too much, so a sample first proposes those likely to be frequent (Toivonen's method). One pass
over all texts then counts exactly the proposed phrases and their negative border: phrases that were not proposed although
both phrases one word shorter were. Whatever turns out frequent on the border may have frequent extensions; further passes
count these, until no frequent phrase lacks its extensions. The sample thus only decides how many passes there are.

The proposed phrases are known to the tasks as one bit each in a table of fixed size. Where two share a bit, some phrases
more are counted, which costs time and changes nothing.

A text has pieces between punctuation marks and line ends, and a phrase lies within one. Upper-case A to Z count as lower
case. Null texts count as empty, a null language as ``und``. An empty table gives no phrases. Repeated rows count each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import in_chunks, read_table, written

END = b"\xff"  # ends a piece; no UTF-8 text has this byte
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")
SLICE_BYTES = 1_000_000
FILTER_BITS = 27
BLOCK_BITS = 15
COUNTS = "lang string, size int, phrase string, hash bigint, n bigint"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _slices(texts: list[bytes]) -> Iterator[bytes]:
    """The texts' pieces in runs of about ``SLICE_BYTES``; only a longer piece makes a longer run."""
    for some in in_chunks(texts, SLICE_BYTES):
        data = END.join(some).lower().translate(SEPARATORS)
        start = 0
        while start < len(data):
            end = len(data)
            if end - start > 2 * SLICE_BYTES:
                end = data.rfind(END, start + 1, start + SLICE_BYTES)
                end = end if end > 0 else data.find(END, start + SLICE_BYTES)
                end = end if end > 0 else len(data)
            yield data[start:end]
            start = end


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _count(data: bytes, lang: str, sizes: range, known: np.ndarray, before: np.ndarray | None = None,
           wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of a run's phrases of the given sizes whose two shorter phrases are ``known``, but not those where both were
    known ``before``. Those that are themselves ``wanted`` come with their text, and a row of size 0 holds the number of words;
    without such a choice every phrase comes as its hash only."""
    named = wanted is not None
    tokens = pc.split_pattern(pa.array([data.replace(END, b" " + END + b" ") + b" " + END], pa.large_binary()), " ")[0].values.dictionary_encode()
    words, codes = tokens.dictionary, tokens.indices.to_numpy()
    blank, end = words.index(b"").as_py(), words.index(END).as_py()
    if blank >= 0:
        codes = codes[codes != blank]
    language = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)
    word_hashes = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) ^ language) * MIX
    word = codes != end

    def counted(size: int, starts: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """One row for each phrase, given where it begins for the first time."""
        texts = pa.nulls(len(starts), pa.string())
        if named:
            texts = pc.binary_join_element_wise(*[words.take(pa.array(codes[starts + k])) for k in range(size)], pa.scalar(b" ", words.type)).cast(pa.string())
        columns = [pa.repeat(pa.scalar(lang), len(starts)), pa.repeat(pa.scalar(size, pa.int32()), len(starts)), texts,
                   pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "hash", "n"])

    if named and 1 in sizes:
        yield pa.RecordBatch.from_pydict({"lang": [lang], "size": pa.array([0], pa.int32()), "phrase": [""], "hash": [0], "n": [int(word.sum())]})
    # Per position: the number of the phrase that begins there, and whether it is known now, and was before. One that was not
    # counted before was not known either, even where its bit was set for another phrase.
    phrase, hashes, at = codes, word_hashes, np.flatnonzero(word)
    repeated, old = np.ones(len(at), bool), np.zeros(len(codes), bool)
    for size in range(1, sizes.stop):
        if size > 1:
            at = np.flatnonzero(now[:-1] & now[1:])
            repeated = (old[:-1] & old[1:])[at]
            numbers, pairs = pd.factorize(phrase[at].astype(np.int64) * len(words) + codes[at + size - 1])
            hashes = (hashes[pairs // len(words)] * MIX + word_hashes[pairs % len(words)]) * MIX
            hashes ^= hashes >> np.uint64(29)
            phrase = np.zeros(len(codes), np.int64)
            phrase[at] = numbers
        if not len(at):
            return
        if size in sizes:
            starts, fresh = np.full(len(hashes), -1), at if size == 1 else at[~repeated]
            starts[phrase[fresh][::-1]] = fresh[::-1]
            rows = np.flatnonzero((starts >= 0) & _known(wanted, hashes) if named else starts >= 0)
            yield counted(size, starts[rows], hashes[rows], np.bincount(phrase[at], minlength=len(hashes))[rows])
        begins = np.zeros(len(codes), bool)
        begins[at] = True
        now = begins & _known(known, hashes)[phrase]
        if before is not None:
            begins[at] = repeated
            old = begins & _known(before, hashes)[phrase]


def _counts(texts: DataFrame, sizes: range, *tables: np.ndarray | None) -> DataFrame:
    """What ``_count`` gives for every run of every language's texts; ``tables`` are known, before and wanted phrases."""
    packed = [None if bits is None else zlib.compress(bits.tobytes(), 1) for bits in tables]  # mostly zeros
    share = texts.sparkSession.sparkContext.broadcast(packed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [None if bits is None else np.frombuffer(zlib.decompress(bits), np.uint8) for bits in share.value]
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                same = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.large_binary()).to_pylist()
                for data in _slices(same):
                    yield from _count(data, lang, sizes, *tables)

    return texts.mapInArrow(count, COUNTS)


def _hash_totals(counts: DataFrame, least: int) -> DataFrame:
    """Hashes with ``least`` occurrences or more; no phrase occurs more often than its hash. Forty bits of it are enough."""
    short = F.col("hash").bitwiseAND(F.lit(-(2**24)).cast("bigint"))
    return counts.groupBy(short.alias("hash")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    """Phrases with ``least`` occurrences or more over all texts."""
    total = counts.groupBy("lang", "size", "phrase").agg(F.max("hash").alias("hash"), F.sum("n").alias("n"))
    return written(total.where(F.col("n") >= least), "phrase-counts")


def _with_bits(known: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The table of known phrases with the bits of these added; only blocks of bits reach the driver, 16 MB at most."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    blocks = (phrases.groupBy(F.shiftright(place, BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(2**BLOCK_BITS - 1))).alias("bits")).collect())
    known = known.copy()
    for row in blocks:
        start = row.block * 2**BLOCK_BITS // 8
        known[start:start + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return known


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, sample: float = 0.2) -> DataFrame:
    """Rows (lang, size, phrase, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more in its
    language, with its exact count. A row of size 0 per language holds its number of words."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    drawn = written(texts.sample(sample, seed=1), "phrase-sample")
    none, every_size = np.zeros(2**FILTER_BITS // 8, np.uint8), range(1, longest + 1)
    known = none
    for size in range(1, longest):  # a little below the expected count, so that few frequent phrases are missed
        proposed = _hash_totals(_counts(drawn, range(size, size + 1), known), max(2, int(0.6 * least * sample)))
        known = _with_bits(known, proposed)
    # Most phrases on the border are rare. Short hashes are enough to rule them out before texts are counted.
    likely = _with_bits(none, _hash_totals(_counts(texts, every_size, known), least))
    found = [_frequent(_counts(texts, every_size, known, None, likely), least)]
    while True:
        wider = _with_bits(known, found[-1].where(F.col("size").between(1, longest - 1)))
        if np.array_equal(wider, known):
            break
        found.append(_frequent(_counts(texts, range(2, longest + 1), wider, known, ~none), least))
        known = wider
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.drop("hash")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) of phrases of two words or more.

    A phrase that occurs a times is cut where that explains it best: 1000 * a * n / (l * r) compares a with what the
    counts l and r of the two parts and the n words of the language make likely, and the lowest value counts. Phrases that
    only ever occur inside one longer phrase are left out.
    """
    counts = frequent.where("size > 0").select("lang", "phrase", F.col("n").alias("f"))
    words = F.split("phrase", " ")
    phrases = frequent.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"))

    def part(start, length) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inside = phrases.where("size > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
                                              .alias("phrase"), "a")
    cuts = phrases.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    totals = frequent.where("size = 0").select("lang", F.col("n").cast("decimal(16,0)").alias("n"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(F.broadcast(totals), "lang"))
    score = F.expr("(1000 * cast(a AS decimal(16,0)) * n) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return (scored.groupBy("lang", "phrase", "a", F.col("n").cast("bigint").alias("n")).agg(best.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """Each language's ``most`` highest scores with their rank; ties go to the more frequent, then to the smaller phrase."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # the best of each share first, so that no task sorts a whole language
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words of every language in the folder's documents."""
    return top_phrases(score_phrases(written(frequent_phrases(read_table(spark, folder, "documents")), "frequent-phrases")))
