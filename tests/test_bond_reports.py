"""Bond reports (yield curve, latest yields, spread, change check) against
plain-Python versions of their rules, over the quotes extracted from the
stored pages and over hand-written quotes with ties and nulls."""

import datetime as dt

import pytest

from ledgerlark.plans import bond
from ledgerlark.sources.tables import read_table

from .frames import spark_rows

QUOTE_COLS = "doc_idx long, fetched_at timestamp, table_pos int, row_pos int, country string, name string, tenor string, yield_value double, previous double, change double, time string"


def _curve_brute(quotes):
    pages = {}
    for q in quotes:
        if q["country"] is None:
            continue
        key = (q["country"], q["fetched_at"].date())
        page = (q["fetched_at"], q["doc_idx"])
        pages[key] = max(pages.get(key, page), page)
    best = {}
    for q in quotes:
        if q["country"] is None or q["tenor"] not in bond.CURVE_TENORS:
            continue
        key = (q["country"], q["fetched_at"].date())
        if (q["fetched_at"], q["doc_idx"]) != pages[key]:
            continue
        pos = (q["table_pos"], q["row_pos"])
        cur = best.setdefault(key, {})
        if q["tenor"] not in cur or pos < cur[q["tenor"]][0]:
            cur[q["tenor"]] = (pos, q["yield_value"])
    out = []
    for key in pages:
        cur = best.get(key, {})
        out.append((key[0], key[1]) + tuple(cur[t][1] if t in cur else None for t in bond.CURVE_TENORS))
    return out


def _latest_brute(quotes):
    best = {}
    for q in quotes:
        if q["country"] is None:
            continue
        key = (q["country"], q["name"])
        rank = (q["fetched_at"], q["doc_idx"], -q["table_pos"], -q["row_pos"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, q)
    return [(k[0], k[1], q["tenor"], q["yield_value"], q["change"], q["time"], q["fetched_at"]) for k, (_, q) in best.items()]


def _spread_brute(curve, benchmark):
    long = {}
    for row in curve:
        for t, y in zip(bond.CURVE_TENORS, row[2:]):
            if y is not None:
                long[(row[0], row[1], t)] = y
    out = []
    for (country, day, t), y in long.items():
        b = long.get((benchmark, day, t))
        if country != benchmark and b is not None:
            out.append((country, day, t, y, b, (y - b) * 100))
    return out


def _norm(rows):
    from .frames import _norm as n

    return sorted((tuple(n(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _check_reports(q):
    quotes = [r.asDict() for r in q.collect()]
    curve = bond.yield_curve(q)
    expected_curve = _curve_brute(quotes)
    assert spark_rows(curve) == _norm(expected_curve)
    assert spark_rows(bond.latest_yields(q)) == _norm(_latest_brute(quotes))
    for benchmark in [bond.DEFAULT_BENCHMARK, "Vietnam"]:
        assert spark_rows(bond.spread_to_benchmark(curve, benchmark)) == _norm(_spread_brute(expected_curve, benchmark))
    expected_check = [
        (r["doc_idx"], r["table_pos"], r["row_pos"], r["name"], r["yield_value"], r["previous"], r["change"], r["yield_value"] - r["previous"] - r["change"])
        for r in quotes
        if None not in (r["yield_value"], r["previous"], r["change"]) and abs(r["yield_value"] - r["previous"] - r["change"]) > 0.0005
    ]
    assert spark_rows(bond.change_check(q)) == _norm(expected_check)
    return len(expected_curve)


def test_bond_reports_match_brute_force_on_stored_pages(spark, sf001):
    q = bond.quotes(read_table(spark, sf001, "bond_pages"))
    assert _check_reports(q) > 0


def test_bond_reports_on_hand_quotes(spark):
    t1, t2 = dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 1, 18)
    rows = [
        # two pages at the same time: the greater doc_idx wins the day
        (1, t2, 0, 1, "Vietnam", "VN 10Y", "10Y", 3.1, 3.0, 0.1, "18:00"),
        (2, t2, 0, 1, "Vietnam", "VN 10Y", "10Y", 3.2, 3.0, 0.1, "18:00"),
        # a tenor listed twice on a page: the first position wins
        (2, t2, 1, 0, "Vietnam", "VN 2Y", "2Y", 2.5, None, None, None),
        (2, t2, 0, 5, "Vietnam", "VN 2Y b", "2Y", 2.4, 2.4, 0.0, None),
        # an earlier page of the day is ignored for the curve
        (3, t1, 0, 1, "Vietnam", "VN 5Y", "5Y", 2.9, 2.8, 0.1, None),
        (4, t2, 0, 1, "United States", "US 10Y", "10Y", 4.0, 4.1, -0.1, None),
        (4, t2, 0, 2, "United States", "US 2Y", "2Y", 3.5, 3.5, 0.0, None),
        # unknown tenor and missing country are ignored by the curve
        (4, t2, 0, 3, "United States", "US 4W", "4W", 5.0, 5.0, 0.0, None),
        (5, t2, 0, 1, None, "?? 10Y", "10Y", 1.0, 1.0, 0.0, None),
        # next day, US only
        (6, t2 + dt.timedelta(days=1), 0, 1, "United States", "US 10Y", "10Y", 4.2, 4.0, 0.2, None),
    ]
    q = spark.createDataFrame(rows, QUOTE_COLS)
    assert _check_reports(q) == 3
    curve = {(r["country"], r["fetch_day"]): r for r in bond.yield_curve(q).collect()}
    vn = curve[("Vietnam", dt.date(2025, 3, 1))]
    assert vn["y_10y"] == pytest.approx(3.2) and vn["y_2y"] == pytest.approx(2.4) and vn["y_5y"] is None
