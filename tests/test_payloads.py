"""Report payload decoding agrees with a plain-Python reading of the same responses."""

from __future__ import annotations

import base64
import binascii
import csv
import datetime as dt
import io
import json
import os
import re

import pandas as pd
import pytest

from tallyworks.functions.names import dedupe_names, normalize_name
from tallyworks.sources import payloads
from tests.conftest import table_dir


def _element(body: str):
    for tag in ("ns2:reportBytes", "reportBytes"):
        m = re.search(rf"<{tag}(?:\s[^>]*)?>(.*?)</{tag}>", body, re.S)
        if m:
            return tag, m.group(1)
    return None, None


def reference(responses: pd.DataFrame) -> dict[int, dict]:
    """Expected outcome per response, read with the standard library only."""
    out = {}
    for row in responses.itertuples():
        tag, text = _element(row.body)
        data = None
        if text is not None:
            try:
                data = base64.b64decode(re.sub(r"\s", "", text), validate=True)
            except (binascii.Error, ValueError):
                data = None
        kind = None if data is None else (
            "spreadsheet" if data[:4].hex().upper() == "D0CF11E0" else "zip" if data[:4].hex().upper() == "504B0304"
            else "csv")
        if row.status != 200:
            reason = "http_error"
        elif tag is None:
            reason = "no_payload_tag"
        elif data is None:
            reason = "bad_base64"
        elif kind != "csv":
            reason = f"{kind}_payload"
        else:
            reason = None
        message = None
        if reason == "http_error":
            try:
                detail = json.loads(row.body).get("detail")
                detail = detail if isinstance(detail, str) or detail is None else json.dumps(
                    detail, separators=(",", ":"))
            except (ValueError, AttributeError):
                detail = None
            message = "API Error Details: " + (detail if detail is not None else "Unknown Extraction Error")
        rows = None
        if reason is None:
            rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8-sig"), newline="")) if r]
        out[row.response_id] = {"status": row.status, "tag": tag, "bytes": None if data is None else len(data),
                                "kind": kind, "reason": reason, "message": message, "rows": rows,
                                "path": row.report_path}
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def responses(request, spark):
    path = os.path.join(table_dir(request.param), "report_responses.parquet")
    return spark.read.parquet(path), reference(pd.read_parquet(path))


def test_decode_and_quarantine(responses):
    df, ref = responses
    got = {r.response_id: r for r in payloads.payload_decode(df).collect()}
    assert set(got) == {k for k, v in ref.items() if v["status"] == 200}
    for rid, r in got.items():
        assert (r.tag, r.payload_bytes, r.kind) == (ref[rid]["tag"], ref[rid]["bytes"], ref[rid]["kind"])
    bad = {r.response_id: r for r in payloads.response_quarantine(df).collect()}
    assert set(bad) == {k for k, v in ref.items() if v["reason"] is not None}
    for rid, r in bad.items():
        assert (r.reason, r.message) == (ref[rid]["reason"], ref[rid]["message"])


def test_cells_header_names_and_counts(responses):
    df, ref = responses
    records = payloads.records_of(df)
    cells = {(r.response_id, r.line_no, r.column_no): (r.column_name, r.value)
             for r in payloads.payload_cells(records).collect()}
    want = {}
    for rid, v in ref.items():
        if v["rows"] is None:
            continue
        header = v["rows"][0]
        for line_no, rec in enumerate(v["rows"][1:], start=1):
            for i, name in enumerate(header):
                value = rec[i] if i < len(rec) else None
                want[(rid, line_no, i + 1)] = (name, value if value != "" else None)
    assert cells == want
    names = {(r.response_id, r.position): (r.raw_name, r.clean_name)
             for r in payloads.payload_header_names(records).collect()}
    want_names = {}
    for rid, v in ref.items():
        if v["rows"] is not None:
            header = v["rows"][0]
            clean = dedupe_names([normalize_name(h) for h in header])
            for i, (raw, c) in enumerate(zip(header, clean), start=1):
                want_names[(rid, i)] = (raw, c)
    assert names == want_names
    outcomes = {r.response_id: r for r in payloads.stored_report_outcomes(
        payloads.decode_responses(df), records).collect()}
    for rid, v in ref.items():
        assert outcomes[rid].outcome == ("ok" if v["reason"] is None else "quarantined")
        assert outcomes[rid].data_rows == (None if v["rows"] is None else len(v["rows"]) - 1)


def _infer(values: list[str | None]) -> tuple[str, int]:
    tokens = set(payloads.NA_TOKENS_INFER)
    present = [v for v in values if v is not None and v not in tokens]
    nulls = len(values) - len(present)
    if not values:
        return "string", 0
    ints = all(re.fullmatch(r"[+-]?\d+", v) and -2**63 <= int(v) < 2**63 for v in present)
    nums = all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in present)
    if ints and nulls == 0:
        return "bigint", 0
    return ("double" if nums else "string"), nulls


def test_inferred_types(responses):
    df, ref = responses
    got = {(r.response_id, r.position): (r.column_name, r.inferred_type, r.null_cells)
           for r in payloads.csv_infer_types(payloads.records_of(df)).collect()}
    want = {}
    for rid, v in ref.items():
        if v["rows"] is None:
            continue
        header = v["rows"][0]
        for i, name in enumerate(header):
            values = [(rec[i] if i < len(rec) and rec[i] != "" else None) for rec in v["rows"][1:]]
            want[(rid, i + 1)] = (name, *_infer(values))
    assert got == want


def _response(spark, rid, body, status=200, path="/x/REPORT.xdo"):
    return (rid, path, status, dt.datetime(2025, 1, 1), {}, body)


def _wrap(data: bytes, tag="ns2:reportBytes", wrap=False) -> str:
    text = base64.b64encode(data).decode()
    if wrap:
        text = "\n".join(text[i:i + 10] for i in range(0, len(text), 10))
    return f"<env><{tag}>{text}</{tag}></env>"


def test_hand_built_edge_cases(spark):
    # Made-up responses for the test: quoting, CRLF, a short record, wrapped base64, error bodies.
    csv_text = 'A,B,A\r\n"x, ""y""",  padded ,1\r\n"multi\nline",,\r\nshort\r\n'.encode()
    rows = [
        _response(spark, 1, _wrap(csv_text, wrap=True)),
        _response(spark, 2, _wrap(csv_text, tag="reportBytes")),
        _response(spark, 3, "<env><reportBytes>@@not base64@@</reportBytes></env>"),
        _response(spark, 4, _wrap(b"PK\x03\x04rest")),
        _response(spark, 5, _wrap(bytes.fromhex("D0CF11E0") + b"xls")),
        _response(spark, 6, '{"detail": {"code": 7}}', status=422),
        _response(spark, 7, "<html>502</html>", status=502),
        _response(spark, 8, "<env>no payload</env>"),
        _response(spark, 9, _wrap(b"ONLY,HEADER\n")),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, report_path string, status bigint, received_at "
                                     "timestamp_ntz, params map<string,string>, body string")
    reasons = {r.response_id: (r.reason, r.message) for r in payloads.response_quarantine(df).collect()}
    assert reasons == {3: ("bad_base64", None), 4: ("zip_payload", None), 5: ("spreadsheet_payload", None),
                       6: ("http_error", 'API Error Details: {"code":7}'),
                       7: ("http_error", "API Error Details: Unknown Extraction Error"),
                       8: ("no_payload_tag", None)}
    records = payloads.records_of(df)
    cells = {(r.response_id, r.line_no, r.column_no): r.value for r in payloads.payload_cells(records).collect()}
    assert cells[(1, 1, 1)] == 'x, "y"' and cells[(1, 1, 2)] == "  padded " and cells[(1, 2, 1)] == "multi\nline"
    assert cells[(1, 2, 2)] is None and cells[(1, 3, 2)] is None and cells[(1, 3, 3)] is None
    names = [r.clean_name for r in payloads.payload_header_names(records).where("response_id = 1")
             .orderBy("position").collect()]
    assert names == ["a", "b", "a_1"]
    typed = {(r.response_id, r.position): r.inferred_type for r in payloads.csv_infer_types(records).collect()}
    assert typed[(9, 1)] == "string" and typed[(1, 3)] == "double"
    maps = payloads.record_values(records).where("response_id = 1 AND line_no = 1").first().cells
    assert maps == {"A": 'x, "y"', "B": "  padded ", "A_1": "1"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_decode_matches_reference_sql(spark, name):
    from tests.conftest import assert_same_rows, duck_for

    df = spark.read.parquet(os.path.join(table_dir(name), "report_responses.parquet"))
    duck = duck_for(table_dir(name))
    assert_same_rows(payloads.payload_decode(df), duck.execute(payloads.PAYLOAD_DECODE_SQL))
    assert_same_rows(payloads.response_quarantine(df), duck.execute(payloads.RESPONSE_QUARANTINE_SQL))
