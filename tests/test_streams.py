"""Streaming loads: any batching and a restart give the batch job's result."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from ledgerlark.plans import gold, rates
from ledgerlark.sources.tables import Warehouse, read_table
from ledgerlark.streaming import Source, gold_quote_stream, rate_doc_stream
from ledgerlark.streaming.jobs import STAMP_SCHEMA


def _split(src: str, folder: str, order: str, parts: int, prefix: str) -> list[str]:
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(chunk, p + ".tmp")
        paths.append((p + ".tmp", p))
    return paths


def _compare(a, b, drop):
    cols = [c for c in b.columns if c not in drop]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_gold_stream_restart_equals_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="gold-in-")
    parts = _split(f"{sf001}/gold_pages.parquet", folder, "fetched_at", 4, "pages")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="gold-wh-"))
    cp = os.path.join(wh.root, "_cp")
    for tmp, final in parts[:2]:
        os.rename(tmp, final)
    gold_quote_stream(spark, Source(folder, "pages-*.parquet"), wh, cp, max_files_per_trigger=1)
    for tmp, final in parts[2:]:
        os.rename(tmp, final)
    out = gold_quote_stream(spark, Source(folder, "pages-*.parquet"), wh, cp, max_files_per_trigger=1)
    expected = gold.gold_price_load_job(spark, sf001)
    _compare(out, expected, {"ngay_update"})
    assert wh.read("meta", "gold_stamps", STAMP_SCHEMA).count() == 4


def test_rate_stream_never_forgets_ids(spark, sf001):
    folder = tempfile.mkdtemp(prefix="rate-in-")
    parts = _split(f"{sf001}/rate_docs.parquet", folder, "fetched_at", 3, "docs")
    for tmp, final in parts:
        os.rename(tmp, final)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="rate-wh-"))
    out = rate_doc_stream(spark, Source(folder, "docs-*.parquet"), wh, os.path.join(wh.root, "_cp"), max_files_per_trigger=1)
    expected = rates.exchange_rate_load_job(spark, sf001)
    _compare(out, expected, {"etl_date"})
    # a replay of the whole input adds nothing
    again = rate_doc_stream(spark, Source(folder, "docs-*.parquet"), wh, os.path.join(wh.root, "_cp2"))
    assert again.count() == out.count()
    assert read_table(spark, sf001, "rate_docs").count() > 0


def test_batch_stamps_are_stable(spark):
    from ledgerlark.streaming import BatchStamps

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="stamps-"))
    ticks = iter([dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)])
    s = BatchStamps(wh, "x", clock=lambda: next(ticks))
    assert s.stamp(0) == dt.datetime(2025, 1, 1)
    assert s.stamp(0) == dt.datetime(2025, 1, 1)
    assert s.stamp(1) == dt.datetime(2025, 1, 2)


def test_listing_stream_waits_for_first_pages(spark, sf001):
    from ledgerlark.plans import listing
    from ledgerlark.streaming import listing_page_stream

    folder = tempfile.mkdtemp(prefix="listing-in-")
    t = pq.read_table(f"{sf001}/listing_pages.parquet").to_pandas()
    t = t.sort_values(["crawl_date", "page"], ascending=[True, False])
    import pyarrow as pa

    # later pages of every crawl arrive one file ahead of the first pages
    first, rest = t[t["page"] == 1], t[t["page"] != 1]
    batches = [rest.iloc[: len(rest) // 2], first.iloc[: len(first) // 2], rest.iloc[len(rest) // 2 :], first.iloc[len(first) // 2 :]]
    schema = pq.read_schema(f"{sf001}/listing_pages.parquet")
    for i, b in enumerate(batches):
        pq.write_table(pa.Table.from_pandas(b, schema=schema, preserve_index=False), os.path.join(folder, f"pages-{i:03d}.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="listing-wh-"))
    out = listing_page_stream(spark, Source(folder, "pages-*.parquet"), wh, os.path.join(wh.root, "_cp"), max_files_per_trigger=1)
    expected = listing.listing_staging_load_job(spark, sf001)
    cols = ["news_id", "report_type", "title", "date_publish", "link"]
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_listing_stream_does_not_depend_on_batches(spark, sf001):
    from ledgerlark.plans import listing
    from ledgerlark.streaming import listing_page_stream

    # one page on two sites, so each entry has two places; the later site arrives first
    t = pq.read_table(f"{sf001}/listing_pages.parquet").to_pandas()
    page = t[(t["page"] == 1) & (t["status"] == 200)].sort_values("body", key=lambda b: b.str.len()).iloc[-1:]
    folder = tempfile.mkdtemp(prefix="sites-in-")
    schema = pq.read_schema(f"{sf001}/listing_pages.parquet")
    import pyarrow as pa

    for i, (site, kind) in enumerate([("b", 11), ("a", 12)]):
        one = page.assign(site=site, report_type=kind, fetch_id=page["fetch_id"] + i)
        pq.write_table(pa.Table.from_pandas(one, schema=schema, preserve_index=False), os.path.join(folder, f"pages-{i}.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sites-wh-"))
    out = listing_page_stream(spark, Source(folder, "pages-*.parquet"), wh, os.path.join(wh.root, "_cp"), max_files_per_trigger=1)
    expected = listing.staging_rows(listing.blocks(spark.read.parquet(folder)), dt.datetime(2026, 1, 1))
    _compare(out, expected, {"date_update"})
    assert {r.report_type for r in out.collect()} == {12}


def test_balance_file_stream_restart(spark, sf001):
    from ledgerlark.plans import balance
    from ledgerlark.streaming import balance_file_stream

    folder = tempfile.mkdtemp(prefix="drive-in-")
    parts = _split(f"{sf001}/drive_files.parquet", folder, "modified_time", 3, "files")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="drive-wh-"))
    cp = os.path.join(wh.root, "_cp")
    grid = read_table(spark, sf001, "sheet_rows", balance.GRID_COLUMNS)
    ledger = read_table(spark, sf001, "file_ledger")
    os.rename(*parts[0])
    balance_file_stream(spark, Source(folder, "files-*.parquet"), grid, wh, cp, ledger_seed=ledger)
    for tmp, final in parts[1:]:
        os.rename(tmp, final)
    out = balance_file_stream(spark, Source(folder, "files-*.parquet"), grid, wh, cp, ledger_seed=ledger, max_files_per_trigger=1)
    expected = balance.balance_landing_load_job(spark, sf001)
    _compare(out, expected, {"created_date"})
    ledger_rows = wh.read("meta", "file_ledger", balance.LEDGER_SCHEMA)
    assert ledger_rows.count() == balance.balance_new_files_job(spark, sf001).count()
