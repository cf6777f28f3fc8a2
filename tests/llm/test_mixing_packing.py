"""Mixing and packing: targets, round trips of token ids, bounds, and the pipeline from end to end."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyworks.llm import mixing, packing
from tallyworks.llm.tables import in_chunks, in_files, written
from tests.conftest import table_dir


def plain_targets(sizes, weights, most=3):
    """Share by weight, hold sources at their limit, share the excess again until none is above."""
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else weights[s] * unit
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(2)
    rows = [(k, s, int(random.integers(0, 200))) for k, s in enumerate([None] * 900 + ["a"] * 40 + ["b"] * 5 + ["c"] * 300 + ["ä"] * 700)]
    sizes = spark.createDataFrame([*rows, (5000, "empty", 0)], "doc_id bigint, source string, size bigint")
    got = mixing.mix_sources(sizes, mixing.cycling_weights(sizes)).collect()
    total, taken = defaultdict(int), defaultdict(int)
    for r in got:
        total[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    want = plain_targets(total, dict(zip(["a", "b", "c", "empty", "ä", None], [1, 2, 3, 1, 2, 3])))
    assert len(got) == len(rows) + 1
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == total[r.source]
    assert all(abs(taken[s] - want[s]) <= 400 for s in total)
    assert sorted(got, key=lambda r: r.doc_id) == sorted(mixing.mix_sources(sizes, mixing.cycling_weights(sizes)).collect(), key=lambda r: r.doc_id)


def test_mixed_documents_keep_whole_rows(odd_documents, odd_rows, no_documents):
    got = mixing.mixed_documents(odd_documents)
    assert got.columns == odd_documents.columns and {tuple(r) for r in got.collect()} <= {tuple(r) for r in odd_rows}
    assert mixing.mixed_documents(no_documents).count() == 0


def test_pieces_rebuild_every_document(spark, odd_documents, odd_rows, no_documents):
    extra = [(90, "It's DON'T <|endoftext|>x... end.,! naïve İstanbul ΣΑΣ 1234 e\u0301 \u2003wide!!", None, None, None, None, None, None)]
    documents = odd_documents.union(spark.createDataFrame(extra, odd_documents.schema))
    packed = packing.packed_documents(documents, capacity=512).collect()
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    pieces = defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
    for row in [*odd_rows, *extra]:
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1], "<u4")
        want = {(k, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for k, at in enumerate(range(0, len(ids), 512))}
        assert {(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[row[0]]} == want
    assert len(pieces[4]) == 2  # the repeated row is packed twice
    check_sequences(packed, 512)
    assert packing.packed_documents(no_documents).count() == 0


def check_sequences(packed, capacity):
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_few_sequences_are_needed(spark):
    pieces = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).alias("length"))
    lengths = np.array([r.length for r in pieces.collect()])
    number = check_sequences(packing.pack_pieces(pieces, 1000).collect(), 1000)
    least = packing.fewest_bins(lengths, 1000)
    assert least <= number <= 1.01 * least + 1


def test_bound_never_exceeds_an_exact_packing():
    random = np.random.default_rng(5)
    for _ in range(200):
        cuts = [np.diff(np.concatenate(([0], np.sort(random.choice(np.arange(1, 50), random.integers(0, 4), replace=False)), [50]))) for _ in range(6)]
        lengths = np.concatenate(cuts)  # fills six bins of 50 exactly
        assert packing.fewest_bins(lengths, 50) == 6
        assert packing.fewest_bins(np.array([26, 30, 40]), 50) == 3


def test_every_letter_before_a_mark_has_the_tokenizers_ids():
    text = packing.read_tokenizer()
    words, tokenizer = packing.WordIds(text), Tokenizer.from_str(text)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and not 0x3500 < ord(c) < 0xA000 and not 0xAC80 < ord(c) < 0xD780 and ord(c) < 0x17000]
    assert len(letters) > 10_000
    for mark in ".,!":
        wrong = [c for c, found in zip(letters, tokenizer.encode_batch([f"a{c}{mark}" for c in letters], add_special_tokens=False))
                 if words[f"a{c}{mark}"] != np.array(found.ids, "<u4").tobytes()]
        assert not wrong


def test_texts_of_any_characters_have_the_tokenizers_ids():
    random = np.random.default_rng(8)  # the texts are made up for this test
    characters = [*"aaabbcdelmrstv", *"AZΣςσßİıñÉéǅ漢", *".,:;!?$%&*#)\"'(<>|=-_’", *"07²", "\u0301", "\u212a", "\t", "\u2003", *"    \n"]
    texts = ["", " ", "ΑΣ. ΑΣ", *["".join(random.choice(characters, random.integers(1, 60))) for _ in range(5000)]]
    text = packing.read_tokenizer()
    found = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    got = packing.WordIds(text).encode(pa.array(["left out", *texts])[1:]).to_pylist()
    assert not [t for t, ids, want in zip(texts, got, found, strict=True) if ids != np.array(want.ids, "<u4").tobytes()]


def test_letters_with_marks_behind_need_no_normalising():
    """Normalising a word costs several times what finding its tokens does."""
    words, normalised = packing.WordIds(packing.read_tokenizer()), []
    tokenizer = words.tokenizer

    class Counted:
        model = tokenizer.model

        def encode(self, word, **options):
            normalised.append(word)
            return tokenizer.encode(word, **options)

    words.tokenizer = Counted()
    for word in ("plain", "Capital", "CAPITALS!!", "naïve?", "Élan...", "amount$$$", "quoted.\"", "bracket)"):
        assert words[word] == np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    assert not [w for w in normalised if any(c.isalpha() for c in w)]


def test_slices_hold_every_row_in_order():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 100, "d", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], ["doc_id", "text"])
    slices = list(packing.in_slices(iter([batch, batch.slice(0, 0)]), 32))
    assert [r["text"] for s in slices for r in s.to_pylist()] == texts
    assert [s.num_rows for s in slices] == [4, 1, 2]


def test_encoding_takes_little_memory_beside_its_texts():
    texts = pa.array(["some words that come again and again " * 50] * 10_000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    words, usual = packing.WordIds(packing.read_tokenizer()), pa.default_memory_pool()
    counted = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(counted)
    try:
        assert sum(len(words.encode(part.column(1))) for part in packing.in_slices(iter([batch]))) == len(texts)
    finally:
        pa.set_memory_pool(usual)
    assert 0 < counted.max_memory() < 3 * texts.nbytes


def test_chunks_take_texts_as_they_are_needed():
    taken = []
    chunks = in_chunks((taken.append(n) or b"x" * n for n in (5, 5, 1, 30, 0, 2, 9)), 10)
    assert next(chunks) == [b"x" * 5] * 2 and taken == [5, 5, 1]
    assert [list(map(len, c)) for c in chunks] == [[1], [30], [0, 2], [9]]


def test_the_last_task_does_not_grow_with_pieces_over_a_third(spark, monkeypatch):
    """Two pieces of about 1,400 fill a sequence of 4096 as well as any packing can; nearly all settle in the first round."""
    handed = []
    merge = packing.written
    monkeypatch.setattr(packing, "written", lambda frame, label: handed.append(merge(frame, label)) or handed[-1])
    for number in (4000, 8000):
        handed.clear()
        pieces = spark.range(number).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (1366 + F.col("id") % 130).alias("length"))
        assert check_sequences(packing.pack_pieces(pieces, 4096).collect(), 4096) <= number // 2 + 8
        assert handed[-1].count() < 100 or len(handed) == 1


def test_stages_take_any_column_name_and_any_ids(spark):
    text = " ".join(f"word{k}" for k in range(80))
    rows = [(None, text, "en", "s"), (None, text + " end", "en", "s"), (7, text.replace("word", "other"), "en", "s"), (7, text.replace("word", "third"), "en", "t"),
            (7, text.replace("word", "third"), "en", "t")]
    columns = ["doc_id", "text", "lang", "source", "_id", "_key", "_live", "_copies", "row", "text_key", "document", "meta.url", "n_chars"]
    documents = spark.createDataFrame([(*r, *"abcdefgh", 1) for r in rows], "doc_id bigint, text string, lang string, source string, "
                                      + ", ".join(f"`{c}` string" for c in columns[4:-1]) + ", n_chars bigint")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert sorted(r.text[:5] for r in kept.collect()) == ["other", "third", "word0"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.written(stage(spark, documents, ""), "any-columns")
        assert documents.columns == columns and set(documents.select(*[f"`{c}`" for c in columns[4:-1]]).distinct().collect()) <= {tuple("abcdefgh")}


def test_language_stage_keeps_mixtures_and_unlabelled_tables(spark):
    # Three made-up languages with different words.
    texts = {"aa": "alto brano cantare dolo " * 30, "bb": "thick whisk fjord glyph " * 30, "cc": "muzeum pokój krzesło " * 30}
    rows = [(k, t, name) for k, (name, t) in enumerate([*texts.items()] * 10)] + [(100, "".join(texts.values()), None), (101, "12 34", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "").collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows} - {101}
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()) == sorted(unlabelled.collect())


def test_pipeline_stages_return_documents(spark, odd_documents, no_documents):
    documents = spark.read.parquet(f"{table_dir('sf0.001')}/documents.parquet")
    for source in (documents, odd_documents, no_documents):
        docs = source
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, table_dir("sf0.001")), "test-stage")
            assert docs.columns == source.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, table_dir("sf0.001"))
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        if source is documents:
            assert 0.5 * documents.count() < docs.select("doc_id").distinct().count() < documents.count()


def test_choosing_documents_does_not_shuffle_their_texts(spark, capsys):
    """The list of all chosen documents would be too large to send to every task here; their marks are not."""
    text = F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(k))) for k in range(12)])
    documents = written(spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.format_string("s%d", F.col("id") % 2).alias("source")), "many-texts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        for chosen in (corpus_pipeline.keep_one_of_each_group(spark, documents, ""), mixing.mixed_documents(documents)):
            capsys.readouterr()
            chosen.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
            assert chosen.select("doc_id").distinct().count() > 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_that_share_a_place_in_a_file_are_told_apart(spark):
    texts = [(k, " ".join(f"word{k}x{n}" for n in range(60)), "s") for k in range(100)]
    files = written(spark.createDataFrame([*texts, texts[0]], "doc_id bigint, text string, source string"), "repeated-rows")
    assert in_files(files) is files
    twice = files.distinct().crossJoin(spark.range(2)).select((F.col("doc_id") * 2 + F.col("id")).alias("doc_id"), "text", "source")
    kept = corpus_pipeline.keep_one_of_each_group(spark, twice, "").collect()
    assert sorted(r.doc_id for r in kept) == [2 * k for k in range(100)]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, files, "").collect()) == list(range(100))
    assert sorted(r.doc_id for r in mixing.mixed_documents(files.distinct()).collect()) == list(range(100))
