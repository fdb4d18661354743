"""Replays and recovery: a second run over the same inputs changes nothing,
and a run that stopped between two writes is completed by the next one."""

import datetime as dt
import os
import tempfile

from ledgerlark.plans import balance, bond, gold, listing, rates
from ledgerlark.sources.tables import Warehouse, read_table

RUN1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="replay-"))


def test_balance_replay_changes_nothing(spark, sf001):
    wh = warehouse(spark)
    files, grid = read_table(spark, sf001, "drive_files"), read_table(spark, sf001, "sheet_rows")
    seed = dict(ledger_seed=read_table(spark, sf001, "file_ledger"), fact_seed=read_table(spark, sf001, "balance_fact"))
    first = balance.BalanceLoad(spark, wh, **seed).run(files, grid, RUN1)
    landing = wh.read("landing", "balance_lines", balance.LANDING_SCHEMA).count()
    staging = wh.read("staging", "balance_lines", balance.STAGING_SCHEMA).count()
    ledger = wh.read("meta", "file_ledger", balance.LEDGER_SCHEMA).count()
    second = balance.BalanceLoad(spark, wh, **seed).run(files, grid, RUN2)
    same(first, second)
    assert wh.read("landing", "balance_lines", balance.LANDING_SCHEMA).count() == landing
    assert wh.read("staging", "balance_lines", balance.STAGING_SCHEMA).count() == staging
    assert wh.read("meta", "file_ledger", balance.LEDGER_SCHEMA).count() == ledger


def test_balance_recovers_after_stop_before_ledger(spark, sf001):
    files, grid = read_table(spark, sf001, "drive_files"), read_table(spark, sf001, "sheet_rows")
    seed = dict(ledger_seed=read_table(spark, sf001, "file_ledger"), fact_seed=read_table(spark, sf001, "balance_fact"))
    clean = balance.BalanceLoad(spark, warehouse(spark), **seed).run(files, grid, RUN1)
    wh = warehouse(spark)
    load = balance.BalanceLoad(spark, wh, **seed)
    # a run that wrote its landing rows and stopped before the ledger append
    todo = balance.new_files(balance.file_listing(files), load.ledger())
    partial = balance.landing_rows(balance.lines_of_files(grid, todo), todo, RUN1)
    wh.append(partial, "landing", "balance_lines")
    recovered = balance.BalanceLoad(spark, wh, **seed).run(files, grid, RUN1)
    same(clean, recovered)
    landing = wh.read("landing", "balance_lines", balance.LANDING_SCHEMA)
    assert landing.count() == landing.select("unique_id").distinct().count()


def test_page_loads_replay_changes_nothing(spark, sf001):
    for load_cls, table in [(gold.GoldLoad, "gold_pages"), (bond.BondLoad, "bond_pages")]:
        wh = warehouse(spark)
        pages = read_table(spark, sf001, table)
        first = load_cls(spark, wh).run(pages, RUN1)
        second = load_cls(spark, wh).run(pages, RUN2)
        same(first, second)
    wh = warehouse(spark)
    pages = read_table(spark, sf001, "listing_pages")
    first = listing.ListingLoad(spark, wh).run(pages, RUN1)
    second = listing.ListingLoad(spark, wh).run(pages, RUN2)
    same(first, second)
    wh = warehouse(spark)
    docs = read_table(spark, sf001, "rate_docs")
    first, counts1 = rates.RateLoad(spark, wh).run(docs, RUN1)
    second, counts2 = rates.RateLoad(spark, wh).run(docs, RUN2)
    same(first, second)
    assert counts1["staging"] > 0 and counts2 == {"staging": 0, "atomic": 0}


def test_repartitioning_changes_nothing(spark, sf001):
    grid = read_table(spark, sf001, "sheet_rows", balance.GRID_COLUMNS)
    a = balance.balance_lines(balance.sheet_body(grid))
    b = balance.balance_lines(balance.sheet_body(grid.repartition(13, "row_idx")))
    same(a, b)


def test_backdated_run_reaches_the_fact(spark, sf001):
    files, grid = read_table(spark, sf001, "drive_files"), read_table(spark, sf001, "sheet_rows")
    seed = dict(ledger_seed=read_table(spark, sf001, "file_ledger"), fact_seed=read_table(spark, sf001, "balance_fact"))
    wh = warehouse(spark)
    load = balance.BalanceLoad(spark, wh, **seed)
    load.run(files.where("crc32(file_id) % 2 = 0"), grid, RUN2)
    load.run(files, grid, RUN1)
    landed = balance.staging_rows(wh.read("landing", "balance_lines", balance.LANDING_SCHEMA)).select("row_id")
    same(landed, wh.read("staging", "balance_lines", balance.STAGING_SCHEMA).select("row_id"))


def test_write_after_a_failed_version(spark):
    wh = warehouse(spark)
    rows = spark.range(3)
    assert wh.write_next(rows, "atomic", "t") == 1
    os.makedirs(f"{wh.path('atomic', 't')}/v=2")  # what a write that stopped leaves
    assert wh.write_next(rows, "atomic", "t") == 3
    assert wh.current_version("atomic", "t") == 3


def test_resync_with_a_stored_gold_table(spark, sf001):
    stored = read_table(spark, sf001, "gold_atomic")
    got = {r["id"]: r for r in gold.gold_warehouse_resync_job(spark, sf001, RUN1).collect()}
    staged = {r["id"]: r for r in gold.gold_staging_load_job(spark, sf001, RUN1).collect()}
    old = {r["id"]: r for r in stored.collect()}
    assert set(got) == set(staged) and set(old) - set(got) and set(got) - set(old)
    for i, r in got.items():
        if i not in old:
            assert r == staged[i]
        elif any(old[i][c] != staged[i][c] for c in ("loai_vang", "gia_mua", "gia_ban")):
            assert (r["gia_mua"], r["gia_ban_homqua"], r["ngay"]) == (staged[i]["gia_mua"], staged[i]["gia_ban_homqua"], old[i]["ngay"])
        else:
            assert (r["gia_mua_homqua"], r["ngay_update"]) == (old[i]["gia_mua_homqua"], old[i]["ngay_update"])


def test_resync_with_stored_bonds_and_rates(spark, sf001):
    old = read_table(spark, sf001, "bond_atomic")
    got = bond.bond_warehouse_resync_job(spark, sf001, RUN1)
    assert old.join(got, "id", "left_anti").count() == 0 and got.count() > old.count()
    old = read_table(spark, sf001, "rate_atomic").select(*rates.RATE_SCHEMA.names)
    got = rates.rate_warehouse_resync_job(spark, sf001, RUN1)
    assert old.exceptAll(got).count() == 0 and got.count() == got.select("id").distinct().count() > old.count()
