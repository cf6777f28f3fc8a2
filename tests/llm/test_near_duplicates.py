"""SimHash groups and weighted fingerprints against plain readings of their definitions."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyworks.llm import simhash, weighted_sampling
from tallyworks.operators.groups import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    names = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                old, new = names[i], names[j]
                names = [new if n == old else n for n in names]
    return names


def test_fingerprints_and_groups_match_a_plain_reading(odd_documents, odd_rows):
    got = simhash.near_duplicates(odd_documents).collect()
    prints = [plain_fingerprint(r[1]) for r in odd_rows]
    names = plain_groups(prints, 4)
    first = {n: min((r[0] for r, m in zip(odd_rows, names) if m == n and r[0] is not None), default=None) for n in names}
    want = [(r[0], f"{p:016x}", first[n]) for r, p, n in zip(odd_rows, prints, names)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_no_documents_give_no_groups(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_sliced_comparison_finds_every_link(radius):
    random = np.random.default_rng(radius)
    base = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in random.choice(64, random.integers(0, 9), replace=False)) for b in base for _ in range(4)]
    prints = np.unique(np.concatenate((base, np.array(near, np.uint64))))
    names = list(range(len(prints)))
    for members, root in simhash.links_within(prints, radius):
        for m in members.tolist():
            names[m] = root
    want = plain_groups(prints.tolist(), radius)
    assert len(set(zip(names, want))) == len(set(names)) == len(set(want))


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_BLOCK", 8)
    random = np.random.default_rng(3)
    prints = sorted({int(np.bitwise_xor.reduce([1 << int(k) for k in random.choice(16, 3)])) for _ in range(200)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), radius=2)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups(prints, 2)
    got = [roots.get(p, p) for p in prints]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 61)}


def test_agreement_equals_generalised_jaccard():
    random = np.random.default_rng(1)
    wanted, found = [], []
    for _ in range(60):
        a, b = (" ".join(random.choice(["ab", "cd", "ef", "gh"], 60)) for _ in range(2))
        (ta, wa), (tb, wb) = weighted_sampling.weighted_terms(a), weighted_sampling.weighted_terms(b)
        x, y = Counter(dict(zip(ta.tolist(), wa.tolist()))), Counter(dict(zip(tb.tolist(), wb.tolist())))
        wanted.append(sum((x & y).values()) / sum((x | y).values()))
        found.append(weighted_sampling.likeness(weighted_sampling.signature(ta, wa), weighted_sampling.signature(tb, wb)))
    assert abs(np.mean(wanted) - np.mean(found)) < 0.03


def test_each_document_meets_the_next_one(odd_documents, odd_rows, no_documents):
    got = weighted_sampling.compare_with_next(odd_documents).collect()
    assert len(got) == len(odd_rows) and weighted_sampling.compare_with_next(no_documents).count() == 0
    texts = {r[0]: r[1] or "" for r in odd_rows}
    by_id = {r.doc_id: r for r in got}
    for id_, text in texts.items():
        assert by_id[id_].n_chars == len(text)
    edited = weighted_sampling.edited_text(texts[7], texts[6])
    assert by_id[7].edited_sha256 == weighted_sampling.hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[4].fingerprint == by_id[5].fingerprint and by_id[5].near_next == 1
    wrapped = weighted_sampling.edited_text("a row without an id", texts[8])
    assert by_id[None].edited_sha256 == weighted_sampling.hashlib.sha256(wrapped.encode()).hexdigest()
