"""Personal data in documents: e-mail addresses, IP addresses, card numbers and phone numbers.

Rules find the well-formed ones. A character tagger (a bidirectional LSTM with a conditional random field) finds those
written otherwise, such as an address with spaces around its at-sign. It learns from spans that the rules mark in a sample,
as they are and rewritten. It reads overlapping windows around digits and at-signs, since every kind holds one. Where windows
overlap their scores are averaged, and each stretch of text is then decoded as a whole.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table, written
from tallyworks.llm.tagger import SequenceTagger

KINDS = ["email", "ip", "card", "phone"]
# A run that doesn't go on as an address is taken whole, so that long runs are read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WINDOW, MARGIN = 64, 20
STEP = WINDOW - 2 * MARGIN
SIGHT = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None] + 1.0  # a window's weight falls towards its edges
WINDOWS_TOGETHER = 4096
CLASSES = " \n@.+-()_:/%,#'\""  # characters with a code of their own; the rest goes by its class
CODES = len(CLASSES) + 6

# Per kind, how the tagger's examples are rewritten: what is replaced, and by what.
REWRITTEN = [[("@", " @ "), ("([@.])", r" \1 ")], [(r"\.", " . "), (r"\.", "-")],
             [(r"[\x20-]?([0-9]{4})[\x20-]?(?=[0-9])", r"\1."), (r"[\x20-]?([0-9]{4})[\x20-]?(?=[0-9])", r"\1/")],
             [(r"^\+", "00"), (r"[\x20().-]+", "/")]]


def luhn_valid(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the rules find, by kind and start."""
    spans = []
    if "@" in text:
        spans += [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if re.search("[0-9]", text):
        spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append((2, m.start(), m.end()))
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


@cache
def character_code(c: str) -> int:
    own = len(CLASSES)
    if c in CLASSES:
        return CLASSES.index(c)
    return own if c in "0123456789" else own + 1 if c.islower() else own + 2 if c.isupper() else own + 3 if c.isspace() else own + 4


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text within ``MARGIN`` characters of a digit or an at-sign."""
    start = end = None
    for m in re.finditer("[0-9@]+", text):
        if end is not None and m.start() - MARGIN <= end:
            end = m.end() + MARGIN
            continue
        if end is not None:
            yield start, min(end, len(text))
        start, end = max(0, m.start() - MARGIN), m.end() + MARGIN
    if end is not None:
        yield start, min(end, len(text))


def window_starts(size: int) -> range:
    return range(0, max(1, size - MARGIN), STEP)


def windows_of(stretch: str) -> np.ndarray:
    """Codes of the stretch's windows, one row each, padded behind its end."""
    starts = window_starts(len(stretch))
    codes = np.full(starts[-1] + WINDOW, CODES - 1, np.uint8)
    codes[: len(stretch)] = [character_code(c) for c in stretch]
    return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[::STEP]


def merged_scores(scores: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """One row of scores for each character of every stretch, from the ``counts`` windows that it has in ``scores``."""
    room = (counts - 1) * STEP + WINDOW
    number = np.arange(len(scores)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (np.repeat(np.cumsum(room) - room, counts) + number * STEP)[:, None] + np.arange(WINDOW)
    total, weight = np.zeros((room.sum(), scores.shape[2])), np.zeros((room.sum(), 1))
    apart = -(-WINDOW // STEP)  # windows so many places apart don't overlap
    for turn in range(apart):
        rows = number % apart == turn
        total[places[rows]] += SIGHT * scores[rows]
        weight[places[rows]] += SIGHT
    return np.split(total / weight, np.cumsum(room)[:-1])


def decoded(pieces: list[str], tagger: SequenceTagger) -> list[np.ndarray]:
    """The most likely tags of every stretch's characters; stretches of similar length are decoded together."""
    windows = [windows_of(s) for s in pieces]
    codes = np.concatenate(windows)
    scores = merged_scores(np.concatenate([tagger.scores(codes[k : k + 512]) for k in range(0, len(codes), 512)]), np.array(list(map(len, windows))))
    tags: list[np.ndarray] = [np.empty(0)] * len(windows)
    widths = np.array([1 << len(s).bit_length() for s in pieces])
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width).tolist()
        padded = np.full((len(rows), width, scores[0].shape[1]), -1e6)
        padded[:, :, 0] = 0  # behind its end a stretch holds nothing
        for at, row in enumerate(rows):
            padded[at, : len(pieces[row])] = scores[row][: len(pieces[row])]
        for row, best in zip(rows, tagger.best_tags(padded), strict=True):
            tags[row] = best[: len(pieces[row])]
    return tags


def tagged_spans(tags: np.ndarray, offset: int) -> Iterator[tuple[int, int, int]]:
    """Runs of one kind; tag 0 is no kind, then each kind has one for its first character and one for the others."""
    start = kind = None
    for at, tag in enumerate([*tags.tolist(), 0]):
        inside = start is not None and tag == 2 * kind + 2
        if start is not None and not inside:
            yield kind, offset + start, offset + at
            start = None
        if tag % 2:
            start, kind = at, tag // 2


def _plausible(kind: int, text: str) -> bool:
    """What holds for every instance of a kind, however it is written."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == 0:
        return re.search(r"[^\s]\s?@\s?[^\s].*\.\s?[A-Za-z0-9]", text) is not None
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 13 <= len(digits) <= 19 and luhn_valid(digits) if kind == 2 else 8 <= len(digits) <= 15


def tagger_spans(texts: Iterable[str], tagger: SequenceTagger) -> Iterator[tuple[int, int, int, int]]:
    """(text's number, kind, start, end) of what the tagger finds; short stretches go through it together."""
    held, windows = [], 0

    def found() -> Iterator[tuple[int, int, int, int]]:
        for (row, start, stretch), tags in zip(held, decoded([h[2] for h in held], tagger), strict=True):
            for kind, a, b in tagged_spans(tags, 0):
                if _plausible(kind, stretch[a:b]):
                    yield row, kind, start + a, start + b

    for row, text in enumerate(texts):
        for start, end in stretches(text):
            held.append((row, start, text[start:end]))
            windows += len(window_starts(end - start))
            if windows >= WINDOWS_TOGETHER:
                yield from found()
                held, windows = [], 0
    if held:
        yield from found()


def with_more(base: list[tuple[int, int, int]], more: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The rules' spans, and with them those others that overlap none of them."""
    taken = sorted((a, b) for _, a, b in base)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    return sorted(base + [(k, a, b) for k, a, b in more if not (before := bisect_left(starts, b)) or ends[before - 1] <= a])


def rewritten(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its spans written otherwise, and where they are then; of overlapping spans only the first stays."""
    parts, moved, size, done = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < done:
            continue
        forms = REWRITTEN[kind]
        new = re.sub(*forms[crc32(text[start:end].encode()) % len(forms)], text[start:end])
        parts += [text[done:start], new]
        size += start - done + len(new)
        moved.append((kind, size - len(new), size))
        done = end
    return "".join([*parts, text[done:]]), moved


def train_tagger(documents: DataFrame, text_column: str = "text", key_column: str = "doc_id", sampled: int = 20_000,
                 most_windows: int = 3000) -> SequenceTagger | None:
    """Learn from windows of about ``sampled`` documents, labelled by the rules' spans; None if they hold no span.

    Texts with spans are read twice, the second time with the spans rewritten. Equal windows count once. Up to half of the windows hold spans, the same number for every kind that has enough.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kinds = [], []
            for text in batch.column(0).to_pylist():
                spans = rule_spans(text)
                for version, marked in [(text, spans), rewritten(text, spans)][: 2 if spans else 1]:
                    tags = np.zeros(len(version) + WINDOW, np.uint8)
                    for kind, start, end in marked:
                        tags[start], tags[start + 1 : end] = 2 * kind + 1, 2 * kind + 2
                    for start, end in stretches(version):
                        for codes, at in zip(windows_of(version[start:end]), window_starts(end - start), strict=True):
                            own = tags[start + at : start + at + WINDOW] * (np.arange(at, at + WINDOW) < end - start).astype(np.uint8)
                            rows.append(codes.tobytes() + own.tobytes())
                            kinds.append(sum(1 << k for k in range(len(KINDS)) if ((own + 1) // 2 == k + 1).any()))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(kinds, pa.int32())], ["row", "kinds"])

    share = int(min(1.0, sampled / max(1, documents.count())) * (1 << 20))
    windows = written(documents.where(F.pmod(F.xxhash64(key_column, F.lit(9)), F.lit(1 << 20)) < share).where(F.col(text_column).rlike("[0-9@]"))
                      .select(text_column).mapInArrow(label, "row binary, kinds int").distinct(), "labelled-windows")

    def drawn(group: Column, most: int) -> list[bytes]:
        return [bytes(r.row) for r in windows.where(group).orderBy(F.xxhash64("row"), "row").limit(most).collect()]

    kinds = [drawn(F.col("kinds").bitwiseAND(1 << k) != 0, most_windows // (2 * len(KINDS))) for k in range(len(KINDS))]
    held = sorted({row for kind in kinds for row in kind})
    rows = held + drawn(F.col("kinds") == 0, most_windows - len(held))
    table = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), 2, WINDOW).astype(np.int64)
    if not table[:, 1].any():
        return None
    tagger = SequenceTagger(CODES, 2 * len(KINDS) + 1)
    tagger.fit(table[:, 0], table[:, 1])
    return tagger


def find_personal_data(documents: DataFrame, tagger: SequenceTagger | None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Counts and a digest of the rules' spans of every row, and all spans as text (kind:start:end, code points).

    Null and empty texts have none. Repeated rows get the same result; an empty table gives an empty one.
    """
    def named(spans: list) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            more = defaultdict(list)
            for row, *span in tagger_spans(texts, tagger) if tagger else ():
                more[row].append(tuple(span))
            counts, digests, spans = [], [], []
            for row, text in enumerate(batch.column(1)):
                base = rule_spans(text.as_py() or "")
                counts.append([sum(s[0] == k for s in base) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(named(base).encode()).hexdigest())
                spans.append(named(with_more(base, more[row])))
            numbers = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                                             ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, f"doc_id {field_type(documents, id_column)}, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the tagger learns from a sample of them."""
    documents = read_table(spark, folder, "documents")
    return find_personal_data(documents, train_tagger(documents))
