"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np

from tallyworks.llm import phrases


def plain_counts(rows, longest=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, least, most):
    counts, totals = plain_counts(rows)
    frequent = {key: a for key, a in counts.items() if a >= least}
    result = {}
    for (lang, words), a in frequent.items():
        longer = [w for (other, w), f in frequent.items() if other == lang and len(w) > len(words) and f >= a]
        if len(words) < 2 or any(words == w[k:k + len(words)] for w in longer for k in range(len(w))):
            continue
        n = totals[lang]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        result.setdefault(lang, []).append((" ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], n, score))
    return {(lang, rank, *row) for lang, found in result.items()
            for rank, row in enumerate(sorted(found, key=lambda r: (-r[5], -r[1], r[0].encode()))[:most], 1)}


def made_up_rows():
    """Sentences that mix fixed phrases with loose words, in two languages and without one."""
    draw = random.Random(5)
    fixed = ["New York City hall", "a b a b a", "once upon a time there", "São Paulo", "x\x1cy z", "in the end"]
    rows = []
    for k in range(400):
        parts = [draw.choice(fixed + [f"w{draw.randrange(30)}"] * 6) + draw.choice([" "] * 6 + [", ", ".\n", "\t", "\x0b"]) for _ in range(30)]
        rows.append((["en", "fr", None][k % 3], "".join(parts)))
    return rows + [("en", None), ("en", ""), ("fr", " ,. \n"), ("en", "a b " * 3000)]


def test_collocations_match_a_plain_count(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for sample in (0.3, 0.0):  # without a sample every frequent phrase has to come from the border
        found = phrases.frequent_phrases(documents, least=12, sample=sample)
        counts, totals = plain_counts(rows)
        assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in found.where("size > 0").collect()} == {k: n for k, n in counts.items() if n >= 12}
        assert {r.lang: r.n for r in found.where("size = 0").collect()} == dict(totals)
    got = phrases.top_phrases(phrases.score_phrases(found), most=40)
    assert {tuple(r[c] for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")) for r in got.collect()} == plain_collocations(rows, 12, 40)


def test_long_texts_are_read_in_slices(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
    texts = [b"one two, three four. " * 20, b"x" * 120, b"", b"a.b"]
    slices = list(phrases._slices(texts))
    assert len(slices) > 8 and b"".join(slices).replace(phrases.END, b"") == b"".join(texts).translate(None, b".,")
    pieces = [piece for s in slices for piece in s.split(phrases.END) if piece.strip()]
    assert pieces == [b"one two", b" three four"] + [b" one two", b" three four"] * 19 + [b"x" * 120, b"a", b"b"]


def test_a_phrase_reached_late_is_extended_though_it_shares_its_bit():
    """``new york`` was not counted before, as ``new`` was not known, but another phrase had set its bit."""
    none, every = np.zeros(2**phrases.FILTER_BITS // 8, np.uint8), np.full(2**phrases.FILTER_BITS // 8, 255, np.uint8)

    def counted(*choice):
        return {r["phrase"]: r["hash"] for b in phrases._count(b"new york city", "en", *choice) for r in b.to_pylist()}

    hashes, before = counted(range(1, 6), every, None, every), none.copy()
    for phrase in ("york", "city", "york city", "new york"):
        place = (hashes[phrase] % 2**64) >> (64 - phrases.FILTER_BITS)
        before[place >> 3] |= 1 << (place & 7)
    assert set(counted(range(2, 6), every, before, every)) == {"new york", "new york city"}


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 7 * 10**11 + 1, 8 * 10**11 + 3, 9 * 10**11 + 7, 9 * 10**15 + 11
    rows = [("en", 0, "", n), ("en", 1, "p", l), ("en", 1, "q", r), ("en", 2, "p q", a)]
    row = phrases.score_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, n bigint")).first()
    assert row.score == 1000 * a * n // (l * r)


def test_odd_tables(spark, odd_documents, no_documents):
    assert phrases.frequent_phrases(no_documents).count() == 0
    assert phrases.top_phrases(phrases.score_phrases(phrases.frequent_phrases(odd_documents, least=2))).count() > 0
