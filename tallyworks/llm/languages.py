"""Language identification for documents that may mix languages.

A model holds how often each letter trigram (of UTF-8 bytes, hashed) occurs in each language. A document is cut
into short segments; each segment has a likelihood under every language. Expectation-maximisation then finds the
share of each language that explains the segments best. More languages always fit better, so the set of
languages is chosen by penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.llm.tables import field_type, in_chunks, read_table

BUCKETS = 1 << 15
SEGMENT = 64          # trigrams a segment
CHUNK_BYTES = 1 << 21
UNKNOWN = "und"

# Bytes as the model sees them: letters in lower case and bytes of non-ASCII letters stay, the rest is a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihood: np.ndarray  # one row per trigram bucket and a last row of zeros, one column per language


def trigram_codes(text: bytes) -> np.ndarray:
    """The bucket of every trigram around a letter; ``BUCKETS`` for the others."""
    seen = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    mixed = (seen[:-2] * np.uint32(0x9E3779B1)) ^ (seen[1:-1] * np.uint32(0x85EBCA77)) ^ (seen[2:] * np.uint32(0xC2B2AE3D))
    return np.where(seen[1:-1] == 32, BUCKETS, (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17))


def train_languages(labelled: DataFrame, text_column: str, language_column: str, key_column: str,
                    documents_per_language: int = 2000) -> LanguageModel | None:
    """Count trigrams by language in about ``documents_per_language`` documents of each language.

    The sample follows a hash of ``key_column``. Every language is learned; the model takes 128 KB for each.
    Rows without language or text are left out; without any row there is no model.
    """
    rows = labelled.select(F.lower(text_column).cast("binary").alias("text"), F.col(language_column).alias("language"),
                           F.pmod(F.xxhash64(key_column), F.lit(1 << 20)).alias("draw")).dropna(subset=["text", "language"])
    limits = rows.groupBy("language").agg((documents_per_language / F.count("*") * (1 << 20)).alias("limit"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                for at in range(0, len(text), CHUNK_BYTES):
                    total += np.bincount(trigram_codes(text[at : at + CHUNK_BYTES]), minlength=BUCKETS + 1)
        for language, total in totals.items():
            codes = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes),
                                              pa.array(total[codes])], ["language", "code", "n"])

    counts = (rows.join(F.broadcast(limits), "language").where("draw < limit").select("text", "language")
              .mapInArrow(count, "language string, code bigint, n bigint")
              .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["language"].unique()))
    if not languages:
        return None
    table = np.full((BUCKETS + 1, len(languages)), 0.5, np.float32)
    table[counts["code"], np.searchsorted(languages, counts["language"])] += counts["n"]
    table /= table[:BUCKETS].sum(axis=0, dtype=np.float64).astype(np.float32)
    scores = np.log(table, out=table)
    scores[BUCKETS] = 0
    scores /= 3  # each byte lies in three trigrams
    return LanguageModel(languages, scores)


def _mixture(likelihood: np.ndarray, document: np.ndarray, starts: np.ndarray, allowed: np.ndarray,
             rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood they reach."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    counts = np.diff(np.append(starts, len(document)))[:, None]
    for _ in range(rounds):
        part = likelihood * share[document]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, starts, axis=0) / counts
    total = np.log((likelihood * share[document]).sum(axis=1))
    return share, np.add.reduceat(total, starts)


def language_shares(texts: list[bytes], model: LanguageModel, penalty: float = 3.0) -> np.ndarray:
    """Each document's share of every language, zero for languages outside its chosen set.

    A further language is taken in only if it raises the log-likelihood by over ``penalty`` times the logarithm
    of the number of segments. Sets grow until that stops; up to three languages are always tried.
    """
    step = max(1, (CHUNK_BYTES * 4 // len(model.languages)) // SEGMENT) * SEGMENT  # bounds the table of looked-up values
    scores, sizes = [], []
    for text in texts:
        size = 0
        for at in range(0, max(1, len(text)), CHUNK_BYTES):
            codes = trigram_codes(text[at : at + CHUNK_BYTES])
            if not len(codes):
                codes = np.array([BUCKETS])
            for first in range(0, len(codes), step):
                values = model.log_likelihood[codes[first : first + step]]
                scores.append(np.add.reduceat(values, np.arange(0, len(values), SEGMENT), axis=0))
                size += len(scores[-1])
        sizes.append(size)
    scores = np.concatenate(scores).astype(np.float64)
    best = scores.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(scores - best, -50))
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    document = np.repeat(np.arange(len(texts)), sizes)

    whole, _ = _mixture(likelihood, document, starts, np.ones((len(texts), len(model.languages))))
    rank = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1)
    sizes, chosen, reached = np.array(sizes), np.zeros_like(whole), np.full(len(texts), -np.inf)
    rising = np.arange(len(texts))
    for size in range(1, len(model.languages) + 1):
        part = np.repeat(np.arange(len(rising)), sizes[rising])
        share, fit = _mixture(likelihood[np.isin(document, rising)], part, np.cumsum(sizes[rising]) - sizes[rising],
                              (rank[rising] < size).astype(float), rounds=12 if size > 1 else 0)
        fit = fit - penalty * (size - 1) * np.log(sizes[rising] + 1)
        better = fit > reached[rising]
        chosen[rising[better]], reached[rising[better]] = share[better], fit[better]
        rising = rising[better | (size < 3)]
        # No log-likelihood is above 0, so a larger set can't win where its penalty alone is too much.
        rising = rising[reached[rising] < -penalty * size * np.log(sizes[rising] + 1)]
        if not len(rising):
            break
    return chosen


def identify_languages(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """(document, language, score, languages) for every row.

    document: the whole row as a struct without the text's lower-case copy. language: the one with the largest
    share, or ``und`` if the text is null or has no letter, or if there is no model. score: that share, 0 for
    ``und``. languages: all languages of the document with their shares, such as ``en:0.75 fr:0.25``.
    """
    most_bytes = min(CHUNK_BYTES, CHUNK_BYTES * 50 // len(model.languages)) if model else CHUNK_BYTES

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, mixed = [], [], []
            for texts in in_chunks((t.as_py() or b"" for t in batch.column(1)), most_bytes):
                if model is None:
                    shares = np.zeros((len(texts), 1))
                else:
                    shares = language_shares(texts, model)
                top = shares.argmax(axis=1)
                score += shares[np.arange(len(texts)), top].tolist()
                best += [model.languages[k] for k in top] if model else [None] * len(texts)
                for row in shares:
                    order = [k for k in np.argsort(-row, kind="stable") if row[k] >= 0.005]
                    mixed.append(" ".join(f"{model.languages[k]}:{row[k]:.2f}" for k in order))
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False) & np.array([b is not None for b in best])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(np.where(known, np.clip(score, 0, 1), 0.0)),
                 pa.array([m if k else "" for m, k in zip(mixed, known, strict=True)], pa.string())],
                ["document", "language", "score", "languages"])
        pa.default_memory_pool().release_unused()  # the Python process stays for later tasks

    lettered = F.when(F.col(text_column).rlike(r"\p{L}"), F.lower(text_column).cast("binary"))
    rows = documents.select(F.struct("*").alias("document"), lettered.alias("text"))
    found = T.StructType([rows.schema["document"]]).add("language", "string").add("score", "double").add("languages", "string")
    return rows.mapInArrow(predict, found)


def held_out(key_column: str) -> F.Column:
    """Whether a document belongs to the fifth that no model learns from; null ids do."""
    return F.crc32(F.coalesce(F.col(key_column).cast("string"), F.lit(""))) % 5 == 0


def corpus_model(documents: DataFrame) -> LanguageModel | None:
    return train_languages(documents.where(~held_out("doc_id")), "text", "lang", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents.select("doc_id", "text"), corpus_model(documents))
    return found.select("document.doc_id", held_out("document.doc_id").alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "languages")
