"""Stream jobs over input tables that are stored as folders of part files."""

import os

import pytest

from ledgerlark.plans import balance, bond, gold, listing, rates
from ledgerlark.streaming import jobs

# per stream: its job, the batch job that gives the same rows, the table it reads as a
# stream, the tables it reads besides, and the column with the time of the load
STREAMS = {
    "balance_file": (jobs.balance_file_stream_job, balance.balance_landing_load_job, "drive_files", ["sheet_rows", "file_ledger"], "created_date"),
    "bond_quote": (jobs.bond_quote_stream_job, bond.bond_yield_load_job, "bond_pages", [], "etl_timestamp"),
    "gold_quote": (jobs.gold_quote_stream_job, gold.gold_price_load_job, "gold_pages", [], "ngay_update"),
    "listing_page": (jobs.listing_page_stream_job, listing.listing_staging_load_job, "listing_pages", [], "date_update"),
    "rate_doc": (jobs.rate_doc_stream_job, rates.exchange_rate_load_job, "rate_docs", [], "etl_date"),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_table_of_part_files(spark, sf001, tmp_path, stream):
    job, batch_job, table, others, stamp = STREAMS[stream]
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for other in others:
        os.symlink(f"{sf001}/{other}.parquet", f"{tmp_path}/{other}.parquet")
    got, expected = job(spark, str(tmp_path)).drop(stamp), batch_job(spark, sf001).drop(stamp)
    assert expected.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
