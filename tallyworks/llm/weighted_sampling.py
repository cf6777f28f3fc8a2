"""Document fingerprints by consistent weighted sampling.

A document is a bag of word pairs, each weighing as often as it occurs. For each of the fingerprint's samples, every
pair draws fixed gamma-distributed numbers and the pair with the least draw for its weight wins. Two documents agree on
a sample with a probability equal to their generalised Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table, written

SAMPLES = 64
DRAWS = 1 << 14  # rows in each table of draws; a pair combines three independent rows
TERMS_AT_ONCE = 1 << 13


@functools.cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    step = random.gamma(2, 1, (DRAWS, SAMPLES)).astype(np.float32)
    shift = random.random((DRAWS, SAMPLES), np.float32)
    height = np.log(random.gamma(2, 1, (DRAWS, SAMPLES))).astype(np.float32)
    return step, shift, height


def _scattered(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct word pairs (of its word, if it has one only) and how often they occur."""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if len(words) > 1:
        hashes = (hashes[:-1] << np.uint64(32)) | hashes[1:]
    return np.unique(_scattered(hashes), return_counts=True)


def signature(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 16-bit value per sample; zeros for a text without words."""
    best, value = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint16)
    step_table, shift_table, height_table = _draws()
    each, low = np.arange(SAMPLES), np.uint64(DRAWS - 1)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        term = terms[at : at + TERMS_AT_ONCE]
        weight = np.log(weights[at : at + TERMS_AT_ONCE]).astype(np.float32)[:, None]
        step = step_table[term & low]
        shift = shift_table[(term >> np.uint64(14)) & low]
        level = np.floor(weight / step + shift)
        draw = height_table[(term >> np.uint64(28)) & low] - step * (level - shift + 1)
        winner = draw.argmin(axis=0)
        least = draw[winner, each]
        chosen = _scattered(term[winner] + level[winner, each].astype(np.int64).astype(np.uint64)) >> np.uint64(48)
        value = np.where(least < best, chosen.astype(np.uint16), value)
        best = np.minimum(least, best)
    return value


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the start of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
RESULT_TYPE = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(text: str, own: np.ndarray, following: str, next_: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    changed = signature(*weighted_terms(edited))
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, own.byteswap().tobytes().hex(), changed.byteswap().tobytes().hex(), likeness(own, changed), likeness(own, next_)


def compare_with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every document and of its text with the last third taken from the next document.

    Documents follow each other by descending id, null ids last, and equal ids by text; the first follows the last. A
    null text counts as empty; texts without words have equal fingerprints. The texts are shuffled once, into ranges
    of ids. A range's last document meets the first one of the next range in a second, small step.
    """
    id_type = field_type(documents, id_column)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            ids, results, edges = [], [], []
            for id_, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py() or ""
                now = id_, text, signature(*weighted_terms(text))
                if held is None:
                    ids, results, edges = [id_], [(None,) * len(RESULT)], [("first", text)]
                else:
                    ids.append(held[0])
                    results.append(_compared(held[1], held[2], text, now[2]))
                    edges.append((None, None))
                held = now
            yield table(ids, results, edges, part)
        if held:
            yield table([held[0]], [(None,) * len(RESULT)], [("last", held[1])], part)

    def table(ids: list, results: list[tuple], edges: list[tuple], part: int) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)] if results else [pa.array([], t) for t in types]
        edge = [pa.array([e[k] for e in edges], pa.string()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], id_column_type), *columns, *edge, pa.array([part] * len(ids), pa.int32())],
                                          ["doc_id", *RESULT, "edge", "text", "part"])

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, following in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                results.append(_compared(text, signature(*weighted_terms(text)), following, signature(*weighted_terms(following))))
            whole = table(batch.column(0), results, [(None, None)] * len(results), 0)
            yield whole.select(["doc_id", *RESULT])

    from pyspark.sql.pandas.types import to_arrow_type
    id_column_type = to_arrow_type(documents.schema[id_column].dataType)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ranges = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
              .repartitionByRange(tasks, *order).sortWithinPartitions(*order))
    rows = written(ranges.mapInArrow(compare, f"doc_id {id_type}, {RESULT_TYPE}, edge string, text string, part int"), "compared-documents")

    firsts = rows.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("following"))
    parts, whole = Window.orderBy("next"), Window.partitionBy()
    following = firsts.select(F.col("next").alias("part"), F.coalesce(F.lead("next").over(parts), F.min("next").over(whole)).alias("next"))
    edges = (rows.where("edge = 'last'").select("doc_id", "text", "part").join(following, "part").join(firsts, "next")
             .select("doc_id", "text", "following"))
    return rows.where("edge IS NULL").select("doc_id", *RESULT).union(edges.mapInArrow(join_edges, f"doc_id {id_type}, {RESULT_TYPE}"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of all documents, how they hold up under an edit, and how near the next document is."""
    return compare_with_next(read_table(spark, folder, "documents"))
