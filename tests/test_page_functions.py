"""Pages read in SQL give the rows of the page flows."""

from ledgerlark.plans import bond, gold, listing
from ledgerlark.sources.page_functions import register_page_functions
from ledgerlark.sources.tables import read_table
from tests.frames import spark_rows


def test_sql_gives_the_rows_of_each_flow(spark, sf001):
    register_page_functions(spark)
    tables = {t: read_table(spark, sf001, t) for t in ("gold_pages", "bond_pages", "listing_pages")}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

    got = spark.sql("SELECT DISTINCT p.doc_idx, r.* FROM gold_pages p, LATERAL gold_page_rows(p.body) r")
    assert spark_rows(got) == spark_rows(gold.candidate_rows(tables["gold_pages"]), got.columns)

    got = spark.sql("SELECT p.doc_idx, r.* FROM bond_pages p, LATERAL bond_page_rows(p.body) r WHERE p.status = 200")
    assert spark_rows(got) == spark_rows(bond.candidate_rows(tables["bond_pages"]), got.columns)

    listing.last_pages(tables["listing_pages"]).createOrReplaceTempView("last_pages")
    got = spark.sql("""
        SELECT p.fetch_id, r.block_pos, r.title, r.date_publish,
               'https://' || p.site || '/document/' || p.report_type || '/vi/' || r.href AS link
        FROM listing_pages p JOIN last_pages USING (site, report_type, crawl_date), LATERAL listing_page_entries(p.body) r
        WHERE p.page <= last_page""")
    assert spark_rows(got) == spark_rows(listing.blocks(tables["listing_pages"]), got.columns)
