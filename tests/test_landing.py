"""Bodies are stored before they are parsed: nothing is fetched or parsed twice."""

import datetime as dt
import os
import tempfile
import uuid

import pytest

from ledgerlark.plans import gold, listing, rates
from ledgerlark.sources.fetch import fetch_documents
from ledgerlark.sources.tables import Warehouse, read_table

RUN1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="landing-"))


def test_each_address_is_fetched_once(spark, wh, tmp_path):
    body = '{"result": "success", "time_last_update_utc": "Mon, 05 Jan 2026 00:00:01 +0000", "time_next_update_utc": "Tue, 06 Jan 2026 00:00:01 +0000", "base_code": "USD", "conversion_rates": {"VND": 26000.5, "EUR": 0.9}}'
    calls = str(tmp_path)

    def transport(url, timeout):
        with open(f"{calls}/{url}-{uuid.uuid4().hex}", "w"):
            return 200, body

    asked = spark.createDataFrame([(i, f"doc{i}") for i in range(6)], "doc_idx long, url string")
    _, counts = rates.RateLoad(spark, wh).run(fetch_documents(asked, transport=transport), RUN1)
    assert sorted(f.split("-")[0] for f in os.listdir(calls)) == [f"doc{i}" for i in range(6)]
    assert counts == {"staging": 2, "atomic": 2}


def test_stored_pages_are_not_parsed_again(spark, wh, sf001, monkeypatch):
    pages = read_table(spark, sf001, "gold_pages")
    gold.GoldLoad(spark, wh).run(pages, RUN1)
    parsed = []
    monkeypatch.setattr(gold, "candidate_rows", lambda p, own=gold.candidate_rows: parsed.append(p.count()) or own(p))
    assert gold.GoldLoad(spark, wh).stage(pages, RUN2).count() == 0
    assert parsed == [0]


def test_stop_after_landing_is_made_up_for(spark, wh, sf001):
    from ledgerlark.plans.common import Landing

    docs = read_table(spark, sf001, "rate_docs")
    Landing(wh, "rate_docs").land(docs, "doc_idx")  # all that a stopped run has left
    got, _ = rates.RateLoad(spark, wh).run(docs.limit(0), RUN1)
    want = rates.exchange_rate_load_job(spark, sf001, RUN1)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_listing_pages_in_any_order_of_runs(spark, wh, sf001):
    pages = read_table(spark, sf001, "listing_pages")
    load = listing.ListingLoad(spark, wh)
    for part in ("page > 2", "page = 1", "page = 2"):
        load.stage(pages.where(part), RUN1)
    got = wh.read("staging", "listing", listing.STAGING_SCHEMA).select("news_id")
    want = listing.listing_staging_load_job(spark, sf001).select("news_id")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
