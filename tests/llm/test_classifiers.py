"""Held-out accuracy of language identification and the quality classifier, and their odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tallyworks.llm import cotraining, languages
from tests.conftest import table_dir


def test_languages_of_held_out_documents(spark):
    found = languages.document_languages(spark, table_dir("sf0.01"))
    truth = spark.read.parquet(f"{table_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang_pred != 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_mixed_documents_get_both_languages(spark):
    # Two made-up languages with different words.
    first, second = "alto brano cantare dolo " * 30, "thick whisk fjord glyph " * 30
    labelled = spark.createDataFrame([(k, t * 3, name) for k in range(5) for t, name in ((first, "aa"), (second, "bb"))], "doc_id int, text string, lang string")
    model = languages.train_languages(labelled, "text", "lang", "doc_id")
    shares = languages.language_shares([(first * 3 + second).encode(), first.encode()], model)
    assert 0.65 < shares[0, 0] < 0.85 and abs(shares.sum(axis=1) - 1).max() < 1e-6 and shares[1].tolist() == [1, 0]


def made_up_languages(number):
    """A text in each of so many made-up languages, whose words share no trigram."""
    random = np.random.default_rng(1)
    return {f"l{k:03}": " ".join("".join(chr(97 + c) for c in random.integers(0, 26, 7)) for _ in range(12)) + " " for k in range(number)}


def test_every_labelled_language_is_learned(spark):
    texts = made_up_languages(230)
    labelled = spark.createDataFrame([(k, t * 5, name) for k, (name, t) in enumerate(texts.items())], "doc_id int, text string, lang string")
    model = languages.train_languages(labelled, "text", "lang", "doc_id")
    shares = languages.language_shares([(t * 5).encode() for t in texts.values()], model)
    assert [model.languages[k] for k in shares.argmax(axis=1)] == list(texts)


def test_five_languages_of_a_document_are_all_found(spark):
    texts = made_up_languages(8)
    labelled = spark.createDataFrame([(k, t * 5, name) for k, (name, t) in enumerate(texts.items())], "doc_id int, text string, lang string")
    model = languages.train_languages(labelled, "text", "lang", "doc_id")
    shares = languages.language_shares(["".join(t * 20 for t in list(texts.values())[:5]).encode()], model)[0]
    assert abs(shares[:5] - 0.2).max() < 0.03 and shares[5:].max() < 0.005


def test_odd_rows_have_a_language(odd_documents, odd_rows, no_documents):
    model = languages.corpus_model(odd_documents)
    got = languages.identify_languages(odd_documents, model).select("document.doc_id", "language", "score").collect()
    assert len(got) == len(odd_rows)
    assert {r.language for r in got if r.doc_id in (0, 1, 2, 8)} == {"und"} and all(0 <= r.score <= 1 for r in got)
    assert languages.corpus_model(no_documents) is None
    assert {r.language for r in languages.identify_languages(odd_documents, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    folder = table_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = cotraining.train_quality(documents.where(~held), labels, labelled=800, pool=800)
    rows = cotraining.score_quality(documents.where(held), model).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.label == label] for label in (1, 0))
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.1


def test_toxic_documents_are_not_kept(spark):
    folder = table_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    toxicity = cotraining.train_toxicity(documents.where(~held), labels)
    scored = cotraining.score_quality(documents.where(held), cotraining.train_quality(documents.where(~held), labels), toxicity=toxicity)
    rows = scored.join(labels.select("doc_id", F.col("quality").alias("label"), "toxic"), "doc_id").where("label = 1").collect()
    toxic, clean = ([r.kept for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) < 0.3 and np.mean(clean) > 0.9


def test_pool_teaches_the_other_view():
    random = np.random.default_rng(0)
    truth = random.integers(0, 2, 600)
    views = tuple((truth[:, None] * 2 - 1 + random.normal(0, s, (600, 3))).astype(np.float32) for s in (0.7, 1.5))
    labels = np.where(np.arange(600) < 40, truth, -1)
    assert np.mean((cotraining.co_train(views, labels).score(*views) >= 0.5) == truth) > 0.95
    assert cotraining.co_train(views, np.full(600, -1)) is None


def test_quality_of_odd_rows(spark, odd_documents, odd_rows, no_documents):
    labels = spark.createDataFrame([(4, 1), (None, 1), (3, None)], "doc_id bigint, quality int")
    model = cotraining.train_quality(odd_documents, labels)
    assert model is None and cotraining.train_quality(no_documents, labels.limit(0)) is None
    got = cotraining.score_quality(odd_documents, model).collect()
    assert len(got) == len(odd_rows) and {r.quality for r in got if r.doc_id in (0, 1, 8)} == {0.0}
