"""Exchange-rate documents: parsing rules and the load's first-value-wins rule."""

import datetime as dt

import pytest

from ledgerlark.plans import rates
from ledgerlark.sources.tables import read_table

SCHEMA = "doc_idx long, fetched_at timestamp, status int, body string"


def doc(base, when, rates_json):
    return (
        '{"result":"success","base_code":"%s","time_last_update_utc":"%s","time_next_update_utc":"x","conversion_rates":%s}'
        % (base, when, rates_json)
    )


@pytest.fixture
def docs(spark):
    rows = [
        (1, dt.datetime(2025, 1, 2, 1), 200, doc("USD", "Thu, 02 Jan 2025 06:30:00 +0700", '{"USD":1,"VND":25000,"EUR":0.9,"VND":25100,"JPY":null}')),
        (1, dt.datetime(2025, 1, 2, 1), 200, doc("USD", "Thu, 02 Jan 2025 06:30:00 +0700", '{"USD":1,"VND":25000,"EUR":0.9,"VND":25100,"JPY":null}')),
        (2, dt.datetime(2025, 1, 1, 23), 200, doc("USD", "Wed, 01 Jan 2025 23:00:00 -0500", '{"USD":1,"VND":24000,"EUR":0.8}')),
        (3, dt.datetime(2025, 1, 3, 1), 200, doc("USD", "Thu, 02 Jan 2025 08:00:00 +0700", '{"USD":1,"VND":1,"EUR":1}')),
        (4, dt.datetime(2025, 1, 3, 1), 429, '{"result":"error","error-type":"quota-reached"}'),
        (5, dt.datetime(2025, 1, 3, 1), 200, '{"result":"success","base_code":"USD","conversion_rat'),
        (6, dt.datetime(2025, 1, 3, 1), 200, '{"result":"success","base_code":"USD","conversion_rates":{"A":1}}'),
        (7, dt.datetime(2025, 1, 2, 2), 200, doc("EUR", "Thu, 02 Jan 2025 06:30:00 +0700", '{"USD":1.111,"VND":30000}')),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rate_rows(docs):
    rows = {(r["doc_idx"], r["currency"]): r for r in rates.rate_rows(docs).collect()}
    assert rows[(1, "VND")]["pos"] == 1 and rows[(1, "VND")]["rate"] == 25100
    assert rows[(1, "EUR")]["pos"] == 2 and rows[(1, "JPY")]["pos"] == 3 and rows[(1, "JPY")]["rate"] is None
    assert rows[(2, "VND")]["date_key"] == dt.date(2025, 1, 1)
    assert len([k for k in rows if k[0] == 1]) == 4


def test_doc_errors(docs):
    got = sorted((r["doc_idx"], r["reason"], r["error_type"]) for r in rates.doc_errors(docs).collect())
    assert got == [(4, "error_result", "quota-reached"), (5, "malformed_json", None), (6, "missing_field", None)]


def test_staging_first_value_wins(docs):
    staged = {(r["base_code"], r["currency"], r["date_key"]): r for r in rates.staging_rows(rates.rate_rows(docs), dt.datetime(2026, 1, 1)).collect()}
    assert staged[("USD", "VND", dt.date(2025, 1, 2))]["rate"] == 25100
    assert ("USD", "JPY", dt.date(2025, 1, 2)) not in staged
    assert staged[("USD", "EUR", dt.date(2025, 1, 2))]["etl_date"] == dt.date(2026, 1, 1)


def test_analytics(docs):
    staged = rates.staging_rows(rates.rate_rows(docs), dt.datetime(2026, 1, 1))
    cross = {(r["date_key"], r["currency"]): r["vnd_per_unit"] for r in rates.vnd_cross(staged).collect()}
    assert cross[(dt.date(2025, 1, 2), "VND")] == 1 and cross[(dt.date(2025, 1, 2), "USD")] == 25100
    gaps = rates.coverage_gaps(staged).collect()
    assert gaps == []
    change = {(r["currency"], r["date_key"]): r for r in rates.daily_change(staged).where("base_code = 'USD'").collect()}
    assert change[("VND", dt.date(2025, 1, 2))]["prev_rate"] == 24000
    bad = rates.consistency_check(staged, 0.01).collect()
    assert {(r["base_code"], r["currency"]) for r in bad} == {("EUR", "VND")}


def _value_rejects_brute(docs):
    import json

    kinds = {str: "string", bool: "boolean", list: "array"}
    out = []
    for doc_idx, status, body in docs:
        try:
            top = json.loads(body, object_pairs_hook=lambda pairs: ("obj", pairs))
        except ValueError:
            continue
        if not (isinstance(top, tuple)):
            continue
        rates_obj = dict(top[1]).get("conversion_rates")
        if not isinstance(rates_obj, tuple):
            continue
        for pos, (k, v) in enumerate(rates_obj[1]):
            if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
                continue
            kind = "object" if isinstance(v, tuple) else kinds[type(v)]
            out.append((doc_idx, pos, k, kind))
    return sorted(out)


def test_value_rejects_name_non_numbers(spark):
    # made-up rate documents, some deliberately broken
    docs = [
        (1, 200, '{"base_code":"USD","conversion_rates":{"USD":1,"VND":25000.5,"EUR":"0.9","JPY":null,"GBP":true}}'),
        (2, 200, '{"conversion_rates":{"A":[1,2],"B":{"x":1},"A":"again","C":-1.5e-3}}'),
        (3, 200, '{"conversion_rates":7}'),
        (4, 200, "not json"),
        (5, 200, '{"conversion_rates":{}}'),
        (5, 200, '{"conversion_rates":{}}'),
    ]
    df = spark.createDataFrame(docs, "doc_idx long, status int, body string")
    got = sorted((r["doc_idx"], r["pos"], r["currency"], r["value_type"]) for r in rates.value_rejects(df).collect())
    assert got == _value_rejects_brute(docs)
    assert got == [(1, 2, "EUR", "string"), (1, 4, "GBP", "boolean"), (2, 0, "A", "array"), (2, 1, "B", "object"), (2, 2, "A", "string")]
    raw = {(r["doc_idx"], r["pos"]): r["raw_value"] for r in rates.value_rejects(df).collect()}
    assert raw[(1, 2)] == '"0.9"'


def test_value_rejects_on_stored_documents(spark, sf001):
    docs = read_table(spark, sf001, "rate_docs", ["doc_idx", "status", "body"])
    got = sorted((r["doc_idx"], r["pos"], r["currency"], r["value_type"]) for r in rates.value_rejects(docs).collect())
    assert got == _value_rejects_brute([tuple(r) for r in docs.dropDuplicates(["doc_idx"]).collect()])
