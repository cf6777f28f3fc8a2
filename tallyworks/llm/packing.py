"""Packing documents into as few fixed-length token sequences as possible.

Documents are cut only where they are longer than a sequence. Each task packs its share best-fit decreasing: the
longest piece first, into the fullest sequence with room for it. Dual-feasible functions give a lower bound on the
number of sequences a share needs. A share that meets its bound keeps all but its emptiest sequence; one with a gap
hands on more of them. What is handed on meets in fewer tasks and is packed again, until one task settles the rest.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import field_type, read_table, written

CACHED_WORDS = 500_000
SLICE_BYTES = 4_000_000
END_ID = 1
MARKS = ".,:;!?$%&*#)\"'"
# Byte-level tokenizers write each byte as a printable character: itself where it has one, else from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ends_as_letter(character: str) -> bool:
    """Whether a letter still ends in a letter once the tokenizer has normalised it. Some, such as the dotted capital I, end
    in a combining mark then, which joins the punctuation behind it."""
    return character.isalpha() and unicodedata.normalize("NFC", character).lower()[-1].isalpha()


def plain_letters(word: str) -> str:
    """The word as the tokenizer's model takes it if it has only letters that normalising just lower-cases, else nothing."""
    if word.isascii():
        return word.lower() if word.isalpha() else ""
    small = word.lower()
    # Python lower-cases a capital sigma at a word's end to another letter than elsewhere.
    if not (word.isalpha() and small.isalpha() and small.islower() and "Σ" not in word and unicodedata.is_normalized("NFC", word)):
        return ""
    return "".join([BYTE_CHARACTERS[b] for b in small.encode()])


class WordIds(dict):
    """Token ids of words as bytes, looked up by word; for tokenizers that never join text across white space."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if letters and letters != word and ends_as_letter(letters[-1]):
            # Letters and marks are always tokens of their own, so only these are remembered, not every word with marks behind it.
            return self[letters] + self[word[len(letters):]]
        if plain := plain_letters(word):
            ids = little_endian([t.id for t in self.model.tokenize(plain)])
        else:
            ids = little_endian(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Little-endian 32-bit ids of every text; each different word is looked up once for all of them."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.values.dictionary_encode()
        ids = pa.array(map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), pa.scalar(b"", pa.large_binary()))


def in_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices whose texts, in the second column, begin within ``most_bytes`` of each other."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        slices = (np.cumsum(sizes) - sizes) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for every piece of every document; a null text counts as empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_json)
        for batch in in_slices(batches):
            rows, pieces = [], []
            for row, text_ids in enumerate(words.encode(batch.column(1).fill_null(""))):
                ids = text_ids.as_py() + END_ID.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece.astype(np.int32)),
                                              pa.array(start), pa.array(length), pa.array(crc)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
        pa.default_memory_pool().release_unused()  # the Python process stays for later tasks

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {field_type(documents, id_column)}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each length, given from the longest to the shortest, and the free room of each bin."""
    bins, offsets, free = [], [], []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins.append(chosen)
        offsets.append(capacity - room)
        free[chosen] = room - length
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets, free


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """The best lower bound on the number of bins over a family of dual-feasible functions.

    For a threshold t up to half the capacity, lengths over ``capacity - t`` count as whole bins, lengths under t
    as nothing and the others as they are; no bin can hold more than one by that measure. Nor can it if lengths are
    rounded down to halves, thirds, ... of a bin, after counting over a third as a half, over a quarter as a third, and so on.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, volume = (np.concatenate(([0], np.cumsum(v))) for v in (count, count * np.arange(capacity + 1)))
    t = np.arange(capacity // 2 + 1)
    upper = capacity - t
    measure = capacity * (number[-1] - number[upper + 1]) + volume[upper + 1] - volume[t]
    parts = np.arange(2, 11)[:, None]  # a length that is a whole multiple of its share counts as it is
    share = (parts + 1) * np.arange(capacity + 1)
    rounded = np.where(share % (capacity), share // capacity * capacity, parts * np.arange(capacity + 1)) @ count
    return int(max(-(-measure.max() // capacity), (-(-rounded // (parts[:, 0] * capacity))).max()))


def pack_pieces(pieces: DataFrame, capacity: int = 4096, merged_tasks: int = 8) -> DataFrame:
    """Adds sequence_id and offset to rows with doc_id, piece and length (1 to ``capacity``).

    Sequences have no gaps. Repeated rows are packed each on its own. A task holds its share of the pieces' lengths,
    not the texts. Tasks stop merging once a round saves no sequence. An empty table gives an empty result.
    """
    fields = pieces.schema.names

    def packer(round_: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            share = pa.Table.from_batches(batches)
            share = share.take(pc.sort_indices(share, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]))
            lengths = share["length"].to_numpy()
            bins, offsets, free = best_fit(lengths.tolist(), capacity)
            gap = len(free) - fewest_bins(lengths, capacity)
            handed = np.zeros(len(free), bool)
            if not last:
                emptiest = np.argsort(free, kind="stable")[::-1][: 1 + 2 * gap]
                handed[emptiest[np.array(free)[emptiest] > 0]] = True
            ids = (round_ << 56) + (TaskContext.get().partitionId() << 32) + np.array(bins, np.int64)
            whole = share.append_column("sequence_id", pa.array(ids)).append_column(
                "offset", pa.array(np.array(offsets, np.int64))).append_column("settled", pa.array(~handed[bins]))
            yield from whole.to_batches(10_000)
        return pack

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    tasks, round_, settled, open_ = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")), 0, None, pieces
    handed = None
    while True:
        packed = written(open_.repartition(tasks, F.xxhash64("doc_id", "piece", F.lit(round_)))
                         .mapInArrow(packer(round_, tasks == 1), f"{schema}, sequence_id bigint, offset bigint, settled boolean"),
                         "packed-pieces")
        now, still_open = packed.select(F.countDistinct("sequence_id"), F.countDistinct(F.when(~F.col("settled"), F.col("sequence_id")))).first()
        done = tasks == 1 or not still_open or now == handed
        kept = packed.where(F.lit(done) | F.col("settled")).drop("settled")
        settled = kept if settled is None else settled.union(kept)
        if done:
            return settled
        handed = still_open
        open_ = packed.where("not settled").select(*fields)
        tasks, round_ = -(-tasks // merged_tasks), round_ + 1


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's description; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(documents: DataFrame, capacity: int = 4096, tokenizer_folder: str | None = None) -> DataFrame:
    pieces = written(token_pieces(documents, read_tokenizer(tokenizer_folder), capacity), "token-pieces")
    return pack_pieces(pieces, capacity)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
