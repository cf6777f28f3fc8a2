"""Extract cleaning, CSV export round trip, registry round trip and the column functions under them."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions import rules
from tallyworks.functions.names import dedupe_names, dedupe_names_col, normalize_name
from tallyworks.functions.text import double_text
from tallyworks.operators.cleaning import blank_to_null, clean_extract
from tallyworks.sources import files
from tests.conftest import table_dir


def plain(x: float) -> str | None:
    """Shortest round-trip decimal text without exponent or trailing .0 (the reference form)."""
    if x is None or math.isnan(x):
        return None
    text = format(Decimal(repr(x)), "f")
    return text[:-2] if text.endswith(".0") else text


@pytest.mark.parametrize("x", [1509.0, 0.1, 1e-5, 3.00000012345678e14, -2.5, 1e22, 123456789012.25, 0.0,
                               -0.001, 5e-324, 4.8036995278304384e16, 1.2e-310,
                               1.7976931348623157e308, float("nan")])
def test_double_text_edges(spark, x):
    got = spark.createDataFrame([(x,)], "d double").select(double_text(F.col("d"))).first()[0]
    assert got == plain(x)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30))
def test_double_text_matches_reference(spark, xs):
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "d double").select(double_text(F.col("d"))).collect()]
    assert got == [plain(x) for x in xs]


def test_clean_extract_hand_built(spark):
    # Made-up rows for the test covering blanks, placeholders and number forms.
    rows = [("", 1.0, 5, dt.datetime(2025, 1, 2, 3, 4, 5, 600000)), ("\t  ", float("nan"), None, None),
            ("nan", 2.5, -7, None), ("None", None, None, None), ("NaT", 1e-7, 0, None),
            ("none", 3.0, 1, None), ("NULL", 0.5, 2, None), (" padded ", -0.0, 3, None)]
    df = spark.createDataFrame(rows, "t string, d double, n bigint, ts timestamp_ntz")
    got = [tuple(r) for r in clean_extract(df).collect()]
    assert got == [(None, "1", "5", "2025-01-02 03:04:05"), (None, None, None, None), (None, "2.5", "-7", None),
                   (None, None, None, None), (None, "0.0000001", "0", None), ("none", "3", "1", None),
                   ("NULL", "0.5", "2", None), (" padded ", "-0", "3", None)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clean_extract_matches_reference_and_is_idempotent(spark, name):
    path = os.path.join(table_dir(name), "egp_system_items_b.parquet")
    df = spark.read.parquet(path)
    once = clean_extract(df)
    twice = clean_extract(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    pdf = pd.read_parquet(path)

    def ref(value, kind):
        if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT:
            return None
        if kind == "f":
            return plain(float(value))
        if kind == "M":
            return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S")
        if kind in "iu":
            return str(int(value))
        if value == "" or value.isspace() or value in ("nan", "None", "NaT"):
            return None
        return value

    kinds = {c: pdf[c].dtype.kind for c in pdf.columns}
    want = sorted(tuple(ref(None if pd.isna(v) and not isinstance(v, str) else v, kinds[c]) for c, v in row.items())
                  for _, row in pdf.astype(object).iterrows())
    got = sorted(tuple(r) for r in once.collect())

    def key(r):
        return tuple((x is None, x or "") for x in r)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark):
    # Made-up rows for the test.
    rows = [(1, 'say "hi", then go', dt.datetime(2025, 1, 2, 3, 4, 5, 123)), (2, "  padded  ", None),
            (3, "multi\nline", dt.datetime(2025, 1, 1)), (4, None, None), (5, "", None)]
    df = spark.createDataFrame(rows, "id bigint, text string, ts timestamp_ntz")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    files.csv_sink(df, folder)
    back = sorted(tuple(r) for r in files.csv_scan_text(spark, folder, df.columns).collect())
    assert back == [("1", 'say "hi", then go', "2025-01-02 03:04:05"), ("2", "  padded  ", None),
                    ("3", "multi\nline", "2025-01-01 00:00:00"), ("4", None, None), ("5", None, None)]


def test_registry_round_trip_keeps_every_row(spark):
    registry = spark.read.parquet(os.path.join(table_dir("sf0.01"), "etl_registry.parquet"))
    version = os.path.join(tempfile.mkdtemp(prefix="reg-"), "v1")
    files.registry_sink(registry, version)
    back = files.registry_scan(spark, version)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, registry.collect()), key=str)
    active = files.active_targets(back)
    assert active.count() == registry.where(F.col("is_active")).count()


def test_name_rules():
    assert normalize_name(" Item_x0020_Name ") == "itemname"
    assert normalize_name("-Org-") == "org"
    assert normalize_name("Last-Update Date") == "last_update_date"
    assert dedupe_names(["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]
    assert dedupe_names(["qty", "qty", "qty"]) == ["qty", "qty_1", "qty_2"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["a", "a_1", "a_2", "b", "a_1_1", "x"]), max_size=8))
def test_dedupe_names_column_matches_driver_rule(spark, names):
    got = spark.createDataFrame([(names,)], "n array<string>").select(dedupe_names_col(F.col("n"))).first()[0]
    assert got == dedupe_names(names)
    assert len(set(got)) == len(got)


@pytest.mark.parametrize("req,shp,dlv,rcv,status,want", [
    (10, 5, 3, 10, "X", "Shipped and Received"),
    (10, 5, None, None, "X", "In Transit Shipped"),
    (10, 5, 3, None, "X", "In Transit Delivered"),
    (10, 5, None, 5, "X", "Partially Shipped and Partially Received"),
    (10, 8, None, 5, "X", "Shipped and Partially Received"),
    (10, None, None, None, "OPEN", "Awaiting Fulfillment"),
    (10, 0, None, None, "CLOSED", "CLOSED"),
])
def test_fulfillment_status(spark, req, shp, dlv, rcv, status, want):
    values = tuple(None if v is None else float(v) for v in (req, shp, dlv, rcv))
    df = spark.createDataFrame([(*values, status)], "r double, s double, d double, c double, st string")
    got = df.select(rules.fulfillment_status(F.col("r"), F.col("s"), F.col("d"), F.col("c"), F.col("st"))).first()[0]
    assert got == want


def test_code_labels(spark):
    df = spark.createDataFrame([("INT_WSH", "R", "NOT PRINTED", 2), ("ERR_OM", "Q", "y", None),
                                (None, None, "Y", 1)], "i string, r string, p string, l bigint")
    got = df.select(rules.interface_status_label(F.col("i")), rules.release_status_label(F.col("r")),
                    rules.printed_flag(F.col("p")), rules.lot_control_label(F.col("l"))).collect()
    assert [tuple(r) for r in got] == [
        ("Interfaced to Shipping", "Ready to Release", "PRINTED", "Full Lot Control"),
        ("Order Management interface error", "Q", "NOT PRINTED", "No Control"),
        (None, None, "PRINTED", "No Control")]


def test_column_steps_check_names(spark):
    from tallyworks.operators.columns import drop_columns, lowercase_names, rename_columns, reorder_columns

    df = spark.createDataFrame([(1, 2, 3, 4)], "A bigint, B bigint, C bigint, D bigint")
    assert reorder_columns(df, ["D", "B"]).columns == ["A", "D", "C", "B"]
    assert rename_columns(df, {"A": "Inventory Organization"}).columns[0] == "Inventory Organization"
    assert drop_columns(df, ["C"]).columns == ["A", "B", "D"]
    assert lowercase_names(df).columns == ["a", "b", "c", "d"]
    for step, arg in ((drop_columns, ["X"]), (rename_columns, {"X": "Y"}), (reorder_columns, ["X"])):
        with pytest.raises(KeyError):
            step(df, arg)


def test_csv_scan_infer(spark):
    # Made-up CSV for the test.
    folder = tempfile.mkdtemp(prefix="infer-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write('id,qty,code,gap,power,plus,big,none,note\n1,1.5,007,NA,1,+1,9223372036854775807,,"a, b"\n'
                 '2,2,08,,1e3,2,9223372036854775808,NULL,x\n3,-0.25,12,-4,2,3,1,nan,\n')
    df = files.csv_scan_infer(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "qty": "double", "code": "string", "gap": "bigint", "power": "string",
                               "plus": "string", "big": "string", "none": "string", "note": "string"}
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [(1, 1.5, "007", None, "1", "+1", "9223372036854775807", None, "a, b"),
                    (2, 2.0, "08", None, "1e3", "2", "9223372036854775808", None, "x"),
                    (3, -0.25, "12", -4, "2", "3", "1", None, None)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cleaned_text_matches_reference_sql(spark, name):
    from tallyworks import jobs
    from tallyworks.plans import refresh
    from tallyworks.tables import ParquetTables
    from tests.conftest import assert_same_rows, duck_for

    tables = ParquetTables(spark, table_dir(name))
    duck = duck_for(table_dir(name))
    assert_same_rows(clean_extract(tables("egp_system_items_b")), duck.execute(jobs.CLEAN_EXTRACT_TEXT_SQL))
    assert_same_rows(refresh.windowed_extract(tables("inv_material_txns"), "transaction_date", "2025-06-01",
                                              "2025-06-15"), duck.execute(refresh.INCREMENTAL_EXTRACT_SQL))
    assert_same_rows(refresh.windowed_extract(tables("wie_wo_status_history"), "status_change_date", "2025-12-01",
                                              "2025-12-31"), duck.execute(refresh.ROLLING_REFRESH_SNAPSHOT_SQL))
    assert_same_rows(clean_extract(tables("wie_wo_status_history")), duck.execute(refresh.REFRESH_STREAM_SQL))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-10**15, max_value=10**15), min_size=1, max_size=20))
def test_id_text_gives_digits(spark, ids):
    from tallyworks.functions.text import id_text

    written = [(f"{n}.0", f"{float(n):.15E}", str(n)) for n in ids]
    df = spark.createDataFrame(written, "a string, b string, c string")
    got = df.select(*[id_text(F.col(c)).alias(c) for c in "abc"]).collect()
    assert [tuple(r) for r in got] == [(str(n), str(n), str(n)) for n in ids]


def _free_form_date(text):
    import re as _re
    if text is None:
        return None
    m = _re.match(r"\s*(\d{4})-(\d{2})-(\d{2})", text)
    if m:
        try:
            return dt.date(*map(int, m.groups()))
        except ValueError:
            pass
    m = _re.match(r"\s*(\d{1,2})/(\d{1,2})/(\d{4})", text)
    if m:
        month, day, year = map(int, m.groups())
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None
    return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31)).map(lambda d: d.isoformat() + "T10:00:00+07:00"),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31)).map(lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.sampled_from(["2025-02-30", "13/45/2025", "N/A", "", "2025/01/02", None])), min_size=1, max_size=20))
def test_free_form_dates_match_rule(spark, texts):
    from tallyworks.functions.temporal import parse_any_date

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_any_date(F.col("t"))).collect()]
    assert got == [_free_form_date(t) for t in texts]


def _bucket(hours):
    if hours is None:
        return ""
    for bound, label in rules.AGEING_BUCKETS:
        if hours < bound:
            return label
    return rules.AGEING_OVERFLOW


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1000, max_value=5000, allow_nan=False),
                          st.sampled_from([24.0, 48.0, 72.0, 120.0, 720.0, 23.999999])), min_size=1, max_size=25))
def test_ageing_buckets_match_thresholds(spark, hours):
    got = [r[0] for r in spark.createDataFrame([(h,) for h in hours], "h double")
           .select(rules.ageing_bucket(F.col("h"))).collect()]
    assert got == [_bucket(h) for h in hours]


def test_quick_texts_equal_the_careful_ones(spark):
    """Numbers and texts on both sides of the limits up to which the JVM's text or a plain comparison is enough."""
    numbers = {0.0: "0", 5.0: "5", -12.5: "-12.5", 0.001: "0.001", 0.002: "0.002", 0.0001: "0.0001", 1e7: "10000000", 1234567.0: "1234567",
               0.1 + 0.2: "0.30000000000000004", 123456.789012345: "123456.789012345", -1234.56789012345: "-1234.56789012345",
               2.0**60: "1152921504606847000", float("inf"): "Infinity", float("nan"): None}
    frame = spark.createDataFrame([(k, n) for k, n in enumerate([*numbers, -0.0])], "k int, n double").orderBy("k")
    assert [r[0] for r in frame.select(double_text(F.col("n"))).collect()] == [*numbers.values(), "-0"]
    texts = {"": None, " ": None, "\t \x1c": None, "nan": None, "None": None, " a": " a", "!": "!", "~ ": "~ ", "\x7f": "\x7f", "é": "é"}
    frame = spark.createDataFrame(list(enumerate(texts)), "k int, t string").orderBy("k")
    assert [r[0] for r in frame.select(blank_to_null(F.col("t"))).collect()] == list(texts.values())
