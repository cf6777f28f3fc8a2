"""Small document tables with odd rows for every operator's tests."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, score string, rule string"
LONG = " ".join(f"word{k % 5000}" for k in range(40_000))


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, ties, repeated rows, null ids and columns with names that operators use."""
    texts = [None, "", " \n\t ", "one", "The same short text of eight plain words", "The same short text of eight plain words", LONG,
             "Ünïcode wörds \U0001F600 and no\u00a0break spaces here now", None]
    rows = [(k, t, None if k % 4 == 0 else "en", None if k % 3 == 0 else f"s{k % 3}", None, "x", "y", None) for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, "a row without an id", "en", "s1", 3, "x", "y", None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
