"""A quality classifier trained by co-training on two views of a document.

One classifier sees the text's character trigrams, the other the page's metadata: source, language, length, lines and
how its characters are made up. Both start from the labelled documents. In every round each one labels the documents of
an unlabelled pool that it is most certain of, and the other learns from them. At the end both are calibrated on
labelled documents that neither has seen, and the calibrated views are combined into one score.

Toxicity is learned in the same way from labels of its own. A few words make a text toxic, so there the text's view is
which words it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table, written

TRIGRAMS = 2048
WORDS = 8192
NAMES = 64  # hashed sources and languages
PIECE = 1 << 20


def text_view(text: bytes) -> np.ndarray:
    """Square roots of the shares of all hashed trigrams; zeros for texts under three bytes."""
    counts = np.zeros(TRIGRAMS)
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE], np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=TRIGRAMS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def word_view(text: bytes) -> np.ndarray:
    """Which hashed words the text holds, in lower case, scaled to length one."""
    held = np.zeros(WORDS, np.float32)
    held[[zlib.crc32(word) % WORDS for word in set(re.findall(rb"[a-z\x80-\xff]+", text.lower()))]] = 1
    return held / np.sqrt(max(1, held.sum()))


def metadata_view(text: bytes, source: str | None, language: str | None) -> np.ndarray:
    """Hashed source and language, length, lines, and shares of capitals, digits, marks, blanks and other letters."""
    names = np.zeros(2 * NAMES)
    names[zlib.crc32((source or "").encode()) % NAMES] = 1
    names[NAMES + zlib.crc32((language or "").encode()) % NAMES] = 1
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, lines = max(1, len(text)), count[10] + 1
    blanks, capitals, digits = count[[9, 10, 13, 32]].sum(), count[65:91].sum(), count[48:58].sum()
    marks = count[33:127].sum() - count[97:123].sum() - capitals - digits
    shares = np.array([blanks, capitals, digits, marks, count[128:].sum()]) / size
    return np.concatenate((names, [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 5], 3 * np.sqrt(shares))).astype(np.float32)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, decay: float = 1e-4, steps: int = 120) -> np.ndarray:
    """Weights with the intercept last; both classes weigh the same. Rows with a negative label are left out."""
    known = np.flatnonzero(labels >= 0)
    x, labels = np.ones((len(known), rows.shape[1] + 1), rows.dtype), labels[known]
    np.take(rows, known, axis=0, out=x[:, :-1], mode="clip")  # this mode copies straight into place
    positive = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    importance = np.where(labels > 0, 0.5 / positive, 0.5 / (1 - positive)) / len(labels)
    weights, mean, square = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        wrong = importance * (_sigmoid(x @ weights.astype(x.dtype)) - labels)
        slope = wrong.astype(x.dtype) @ x + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def _logit(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    metadata: np.ndarray
    combination: np.ndarray  # weights of the two views' values and an intercept

    def score(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        views = np.column_stack([_logit(text_rows, self.text), _logit(metadata_rows, self.metadata)])
        return _sigmoid(_logit(np.clip(views, -20, 20), self.combination))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 4, share: float = 0.1,
             certainty: float = 0.95) -> QualityModel | None:
    """Train on rows labelled 0 or 1; rows labelled -1 are the pool. Without both classes there is no model.

    In each round a view labels up to ``share`` of the pool for the other, its most certain rows of each class, if it
    gives them a probability of at least ``certainty``. Every fourth labelled row is kept for calibration.
    """
    labelled = np.flatnonzero(labels >= 0)
    if len(set(labels[labelled])) < 2:
        return None
    check = labelled[3::4] if len(set(labels[labelled[3::4]])) == 2 else labelled
    start = labels.astype(float)
    if len(check) < len(labelled) and len(set(np.delete(labels[labelled], np.s_[3::4]))) == 2:
        start[check] = -1
    pool = np.flatnonzero(labels < 0)
    known = [start.copy(), start.copy()]
    for round_ in range(rounds + 1):
        models = [fit_logistic(view, seen) for view, seen in zip(views, known, strict=True)]
        if round_ == rounds or not len(pool):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            chance = _sigmoid(_logit(views[teacher][pool], models[teacher]))
            order = np.argsort(chance, kind="stable")
            most = max(1, int(share * len(pool) / 2))
            for sure, label in ((order[:most][chance[order[:most]] <= 1 - certainty], 0),
                                (order[-most:][chance[order[-most:]] >= certainty], 1)):
                known[pupil][pool[sure]] = label
    values = np.column_stack([np.clip(_logit(view[check], model), -20, 20) for view, model in zip(views, models, strict=True)])
    return QualityModel(*models, fit_logistic(values, labels[check].astype(float), decay=1e-2))


def _view_rows(batch: pa.RecordBatch, of_text: Callable[[bytes], np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Both views of every row of (id, text, source, language)."""
    columns = [batch.column(k).to_pylist() for k in (1, 2, 3)]
    texts = [t or b"" for t in columns[0]]
    return [of_text(t) for t in texts], [metadata_view(t, *names) for t, *names in zip(texts, *columns[1:], strict=True)]


def _inputs(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id"), F.col("text").cast("binary").alias("text"), F.col("source").cast("string"),
                            F.col("lang").cast("string"))


def _sampled_views(documents: DataFrame, labels: DataFrame, groups: list[Column], labelled: int, pool: int,
                   of_text: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Both views and the labels (-1 for the pool) of a sample chosen by a hash of the ids; None if it is empty.

    ``labels`` has (doc_id, label). Each of the ``groups`` of labels gives an equal part of the ``labelled`` documents.
    """
    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text, metadata = _view_rows(part, of_text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([zlib.compress(row.astype(np.float16).tobytes(), 1) for row in text]), pa.array([row.tobytes() for row in metadata]),
                     part.column(4)], ["text", "metadata", "label"])

    def chosen(rows: DataFrame, most: int, available: int) -> DataFrame:
        limit = int(min(1.0, most / max(1, available)) * (1 << 20))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < limit)

    known = labels.dropna()
    parts = [known.where(group) for group in groups]
    sample = written(reduce(DataFrame.union, [chosen(part, labelled // len(parts), part.count()) for part in parts]), "sampled-labels")
    known = _inputs(documents).join(sample, "doc_id")
    rest = chosen(_inputs(documents), pool, documents.count()).join(sample, "doc_id", "left_anti").withColumn("label", F.lit(-1))
    rows = known.unionByName(rest).mapInArrow(views, "text binary, metadata binary, label int").toPandas()
    if rows.empty:
        return None
    rows["text"] = rows["text"].map(zlib.decompress)
    rows = rows.sort_values(["label", "text", "metadata"])
    text = np.frombuffer(b"".join(rows["text"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    metadata = np.frombuffer(b"".join(rows["metadata"]), np.float32).reshape(len(rows), -1)
    return text, metadata, rows["label"].to_numpy()


def train_quality(documents: DataFrame, labels: DataFrame, labelled: int = 2000, pool: int = 2000) -> QualityModel | None:
    """Co-train on about ``labelled`` labelled documents and a pool of about ``pool`` others, chosen by a hash of their ids.

    Null labels and ids are left out; a document with several labels counts with each of them.
    """
    good = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = _sampled_views(documents, good, [F.lit(True)], labelled, pool, text_view)
    return co_train(sample[:2], sample[2]) if sample else None


def train_toxicity(documents: DataFrame, labels: DataFrame, labelled: int = 4000, pool: int = 1000) -> QualityModel | None:
    """As ``train_quality``, from the toxic labels; toxic texts are rare, so up to half of the labelled ones are toxic.

    Words weigh by how much more often toxic texts hold them than others.
    """
    toxic = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = _sampled_views(documents, toxic, [F.col("label") == 1, F.col("label") == 0], labelled, pool, word_view)
    if not sample:
        return None
    words, metadata, known = sample
    held = [np.count_nonzero(words[known == label], axis=0) + 1 for label in (1, 0)]
    weight = np.log(held[0] / held[0].sum() / (held[1] / held[1].sum())).astype(np.float32)
    words *= weight
    model = co_train((words, metadata), known)
    return replace(model, text=model.text * np.append(weight, 1)) if model else None


def score_quality(documents: DataFrame, model: QualityModel | None, least: float = 0.5,
                  toxicity: QualityModel | None = None) -> DataFrame:
    """(doc_id, quality, kept, toxicity) of every row.

    quality, toxicity: the calibrated chances that the document is good and that it is toxic. kept: quality reaches
    ``least`` and the document is not toxic (under 0.5). Null and empty texts score 0. Without a model for it, the
    quality of every other document is 0.5 and toxicity is null. Repeated rows score alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text, metadata = _view_rows(part, text_view)
                filled = np.array([bool(t) for t in part.column(1).to_pylist()])
                quality = model.score(np.stack(text), np.stack(metadata)) if model else np.full(len(text), 0.5)
                quality = np.where(filled, quality, 0.0)
                toxic = np.full(len(text), np.nan)
                if toxicity:
                    words = np.stack([word_view(t or b"") for t in part.column(1).to_pylist()])
                    toxic = np.where(filled, toxicity.score(words, np.stack(metadata)), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(quality), pa.array((quality >= least) & ~(toxic >= 0.5)),
                                                  pa.array(toxic, from_pandas=True)], ["doc_id", "quality", "kept", "toxicity"])

    return _inputs(documents).mapInArrow(score, f"doc_id {field_type(documents, 'doc_id')}, quality double, kept boolean, toxicity double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, learned from the labels table."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(documents, train_quality(documents, labels), toxicity=train_toxicity(documents, labels))
