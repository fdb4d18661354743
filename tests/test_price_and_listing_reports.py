"""Reports over staged prices and listing histories, on hand-written rows."""

import datetime as dt
from decimal import Decimal

from ledgerlark.operators import change_counts
from ledgerlark.plans import gold, listing

DAY = dt.date(2026, 1, 5)
UTC = dt.timezone.utc


def quote(product, day, buy, sell, before=(None, None)):
    prices = [None if p is None else Decimal(p) for p in (buy, sell, *before)]
    return (f"{product}{day}", product, *prices, DAY + dt.timedelta(day), dt.datetime(2026, 1, 9))


def staged(spark, *quotes):
    return spark.createDataFrame(quotes, gold.GOLD_SCHEMA)


def test_daily_spread(spark):
    got = gold.daily_spread(staged(spark, quote("a", 0, 80, 82), quote("b", 0, 0, 5))).collect()
    assert {(r.loai_vang, r.spread, r.spread_pct) for r in got} == {("a", Decimal(2), 2.5), ("b", Decimal(5), None)}


def test_yesterday_check(spark):
    rows = staged(spark, quote("a", 0, 80, 82), quote("a", 1, 81, 83, (80, 82)), quote("a", 2, 85, 86, (81, 84)), quote("a", 4, 1, 1, (9, 9)), quote("b", 1, 1, 1, (80, 82)))
    got = gold.yesterday_check(rows).collect()
    assert [tuple(r) for r in got] == [(DAY + dt.timedelta(2), "a", *map(Decimal, (81, 81, 84, 83)))]


def test_price_quantiles(spark):
    rows = staged(spark, *(quote("a", i, 1, 100 + i) for i in range(10)), quote("b", 0, 1, 7))
    got = {tuple(r) for r in gold.price_quantiles(rows).collect()}
    assert got == {("a", 10, 104.0, 108.0), ("b", 1, 7.0, 7.0)}


def test_mirror_counts(spark):
    new = staged(spark, quote("a", 0, 80, 82), quote("b", 0, 1, 2), quote("c", 0, 1, 2))
    old = staged(spark, quote("b", 0, 1, 2), quote("c", 0, 1, 3), quote("d", 0, 1, 2), quote("e", 0, 1, 2))
    got = {r[0]: r[1] for r in change_counts(gold.mirror_actions(new, old)).collect()}
    assert {k: n for k, n in got.items() if n} == {"insert": 1, "unchanged": 1, "update": 1, "delete": 2}


def test_page_requests(spark):
    day = dt.date(2026, 1, 5)
    pages = spark.createDataFrame([("s", 10, day, 1, 200), ("s", 10, day, 2, 500), ("s", 10, day, 3, 200), ("s", 10, day, 3, 200), ("s", 10, day, 9, 200)], "site string, report_type int, crawl_date date, page int, status int")
    last = spark.createDataFrame([("s", 10, day, 3), ("t", 11, day, 0)], "site string, report_type int, crawl_date date, last_page int")
    got = sorted((r.site, r.page, r.available) for r in listing.page_requests(pages, last).collect())
    assert got == [("s", 1, True), ("s", 2, False), ("s", 3, True)]


def history(spark):
    def at(day):
        return day and dt.datetime(2026, 1, day, tzinfo=UTC)

    def version(news, number, current, deleted, start, end):
        return (news, number, 10, f"title {number}", "05/01/2026", "link", current, deleted, at(start), at(end))

    return spark.createDataFrame([version("a", 1, 0, 0, 1, 3), version("a", 2, 0, 1, 3, 5), version("a", 3, 1, 0, 7, None), version("b", 1, 0, 1, 2, 4)], listing.HISTORY_SCHEMA)


def test_history_as_of(spark):
    live = {day: sorted((r.news_id, r.title) for r in listing.as_of(history(spark), dt.datetime(2026, 1, day, tzinfo=UTC)).collect()) for day in (1, 3, 5, 8)}
    assert live == {1: [("a", "title 1")], 3: [("a", "title 2"), ("b", "title 1")], 5: [], 8: [("a", "title 3")]}


def test_version_log(spark):
    got = {r.news_id: (r.n_versions, r.n_deletions, r.first_seen.day, r.last_change.day, r.is_live) for r in listing.version_log(history(spark)).collect()}
    assert got == {"a": (3, 1, 1, 7, True), "b": (1, 1, 2, 4, False)}


def test_publication_counts(spark):
    rows = [("a", 10, "05/01/2026"), ("b", 10, "31/01/2026"), ("c", 10, "01/02/2026"), ("d", 11, "no date")]
    got = listing.publication_counts(spark.createDataFrame(rows, "news_id string, report_type int, date_publish string")).collect()
    assert {tuple(r) for r in got} == {(10, dt.date(2026, 1, 1), 2), (10, dt.date(2026, 2, 1), 1), (11, None, 1)}


def test_pages_without_entries(spark):
    rows = [("f1", "s", 10, DAY, 1, "<html></html>"), ("f2", "s", 10, DAY, 2, None)]
    pages = spark.createDataFrame(rows, "fetch_id string, site string, report_type int, crawl_date date, page int, body string")
    assert listing.blocks(pages).collect() == []
    assert [r.last_page for r in listing.last_pages(pages).collect()] == [1]
