"""Balance sheets by company.

The balance fact is keyed by account and period, so it mixes companies. A workbook
names its company in the free text above a sheet's table; these reports read it there
and keep one line per company, period and account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions import clean_text, contains_markers
from ledgerlark.operators import dedup_first, dedup_latest, latest_before
from ledgerlark.plans import rates
from ledgerlark.plans.balance import GRID_COLUMNS, HEADER_MARKERS, HEADER_SEARCH_ROWS, balance_lines, file_listing, sheet_body
from ledgerlark.plans.common import parsed_once
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.tables import read_table

# How a company's name begins ("company"), in upper case.
COMPANY_MARK = "CÔNG TY"
KEY = ["company", "period", "code"]
AMOUNT = T.DecimalType(38, 0)

# Account codes of a balance sheet, compared as text.
CURRENT_ASSETS, CASH, SHORT_INVESTMENTS, RECEIVABLES, INVENTORIES, OTHER_CURRENT = "100", "110", "120", "130", "140", "150"
NON_CURRENT_ASSETS, TOTAL_ASSETS = "200", "270"
LIABILITIES, CURRENT_LIABILITIES, LONG_LIABILITIES = "300", "310", "330"
EQUITY, TOTAL_SOURCES = "400", "440"


def sheet_heads(sheet_rows: DataFrame) -> DataFrame:
    """Header row and company of every sheet that has both: the company is the first
    row above the header whose first cell begins like a company's name, in upper case.
    Both are found in one pass over the top rows."""
    name = F.upper(clean_text(F.get("cells", F.lit(0))))
    is_header, is_company = contains_markers("cells", HEADER_MARKERS), F.coalesce(name.startswith(COMPANY_MARK), F.lit(False))
    heads = (
        sheet_rows.where(F.col("row_idx") < HEADER_SEARCH_ROWS)
        .where(is_header | is_company)
        .groupBy("file_id", "sheet_idx")
        .agg(F.min(F.when(is_header, F.col("row_idx"))).alias("header_row"), F.min(F.when(is_company, F.struct("row_idx", name.alias("company")))).alias("named"))
    )
    return heads.where(F.col("named.row_idx") < F.col("header_row")).select("file_id", "sheet_idx", "header_row", "named.company")


def company_lines(sheet_rows: DataFrame, drive_files: DataFrame) -> DataFrame:
    """Balance lines of all listed workbooks with an amount other than 0, each with its
    sheet's company and the file's modified time. Sheets without a company have none."""
    # The listing joins the heads, one row per sheet, so that sheet rows are moved for one join only.
    heads = sheet_heads(sheet_rows).join(file_listing(drive_files).select("file_id", "modified_time"), "file_id")
    lines = balance_lines(sheet_body(sheet_rows.select(*GRID_COLUMNS), heads))
    some = (F.coalesce("end_of_period", F.lit(0)) != 0) | (F.coalesce("begin_of_period", F.lit(0)) != 0)
    return lines.where(some).select(*KEY, "account_name", F.col("end_of_period").alias("closing"), F.col("begin_of_period").alias("opening"), "file_id", "modified_time", "sheet_idx", "row_idx")


def balance_mart(lines: DataFrame) -> DataFrame:
    """One line per company, period and code: of the file modified last, its first."""
    ordered = lines.withColumns({"_sheet": -F.col("sheet_idx"), "_row": -F.col("row_idx")})
    return dedup_latest(ordered, KEY, ["modified_time", "file_id", "_sheet", "_row"]).select(*KEY, "account_name", "closing", "opening", "file_id")


def balance_history(lines: DataFrame) -> DataFrame:
    """Every version of each line, as files reported it one after another. A version
    holds from the time of the file that brought its amounts until other amounts came.

    Every step looks at one company, period and code, so rows are moved once, by these. A
    file has one modified time; grouping by it too sorts rows as all later steps need them."""
    per_file = dedup_first(lines.repartition(*KEY), [*KEY, "modified_time", "file_id"], ["sheet_idx", "row_idx"])
    reports = dedup_latest(per_file, [*KEY, "modified_time"], ["file_id"])
    order = Window.partitionBy(*KEY).orderBy("modified_time")
    amounts = F.struct("closing", "opening")
    news = reports.withColumn("_before", F.lag(amounts).over(order)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(amounts))
    return news.select(*KEY, F.row_number().over(order).alias("version"), "closing", "opening", "file_id", F.col("modified_time").alias("valid_from"), F.lead("modified_time").over(order).alias("valid_to"))


def _closing(code: str):
    return F.max(F.when(F.col("code") == code, F.col("closing")))


def financial_ratios(mart: DataFrame) -> DataFrame:
    """Liquidity and debt ratios per company and period. A ratio with a missing amount
    or a divisor of 0 is null; ``imbalance`` is what the sheet's two sides differ by."""
    codes = {"current": CURRENT_ASSETS, "cash": CASH, "stock": INVENTORIES, "assets": TOTAL_ASSETS, "debt": LIABILITIES, "due": CURRENT_LIABILITIES, "equity": EQUITY, "sources": TOTAL_SOURCES}
    a = mart.groupBy("company", "period").agg(*(_closing(code).alias(name) for name, code in codes.items()))

    def ratio(part, whole: str):
        return F.try_divide(part.cast("double"), F.col(whole).cast("double"))

    return a.select(
        "company",
        "period",
        ratio(F.col("current"), "due").alias("current_ratio"),
        ratio(F.col("current") - F.col("stock"), "due").alias("quick_ratio"),
        ratio(F.col("cash"), "due").alias("cash_ratio"),
        ratio(F.col("debt"), "equity").alias("debt_to_equity"),
        ratio(F.col("debt"), "assets").alias("debt_to_assets"),
        (F.col("assets") - F.col("sources")).cast(AMOUNT).alias("imbalance"),
    )


def account_trend(mart: DataFrame) -> DataFrame:
    """Each account's share of its company's total assets, and its growth since the
    same date one year earlier. No other period stands in for a missing one."""
    sheet = Window.partitionBy("company", "period")
    year_before = Window.partitionBy("company", "code").orderBy("period").rangeBetween(-10000, -10000)  # periods are yyyymmdd
    x = mart.select(*KEY, "closing", F.max(F.when(F.col("code") == TOTAL_ASSETS, F.col("closing"))).over(sheet).alias("total"), F.max("closing").over(year_before).alias("prior_closing"))
    closing, prior = F.col("closing").cast("double"), F.col("prior_closing").cast("double")
    growth = F.try_divide((F.col("closing") - F.col("prior_closing")).cast("double"), F.abs(prior)) * 100
    return x.select(*KEY, "closing", F.try_divide(closing, F.col("total").cast("double")).alias("asset_share"), "prior_closing", growth.alias("growth_pct"))


def cash_flow(mart: DataFrame) -> DataFrame:
    """What changed a company's cash between the opening and the closing date of one
    balance sheet. An account that the sheet leaves out has not moved; one with an
    amount missing makes every result that needs it null."""

    def moved(code: str):
        own = F.col("code") == code
        change = F.max(F.when(own, F.col("closing") - F.col("opening")))
        return F.when(F.max(own), change).otherwise(F.lit(0)).cast(AMOUNT)

    codes = [CASH, SHORT_INVESTMENTS, RECEIVABLES, INVENTORIES, OTHER_CURRENT, NON_CURRENT_ASSETS, CURRENT_LIABILITIES, LONG_LIABILITIES, EQUITY]
    m = {c: F.col(f"m{c}") for c in codes}
    flows = {
        "cash_change": m[CASH],
        "working_capital": m[CURRENT_LIABILITIES] - m[RECEIVABLES] - m[INVENTORIES] - m[OTHER_CURRENT],
        "investments": -m[SHORT_INVESTMENTS] - m[NON_CURRENT_ASSETS],
        "long_term_debt": m[LONG_LIABILITIES],
        "equity": m[EQUITY],
    }
    x = mart.groupBy("company", "period").agg(*(moved(c).alias(f"m{c}") for c in codes))
    x = x.select("company", "period", *(f.cast(AMOUNT).alias(name) for name, f in flows.items()))
    unexplained = F.col("cash_change") - F.col("working_capital") - F.col("investments") - F.col("long_term_debt") - F.col("equity")
    return x.withColumn("unexplained", unexplained.cast(AMOUNT))


def balance_totals(mart: DataFrame) -> DataFrame:
    """Totals per account by company and period, by period, and by company, from one
    scan. Amounts are added over companies only: a company's total shows its latest
    closing and its earliest opening balance."""
    x = mart.select(*KEY, "closing", "opening", F.col("period").alias("at"))
    totals = x.groupingSets([["company", "period", "code"], ["period", "code"], ["company", "code"]], "company", "period", "code").agg(
        F.grouping("company").alias("all_companies"),
        F.grouping("period").alias("all_periods"),
        F.count("*").alias("n_lines"),
        F.sum("closing").alias("closing_sum"),
        F.sum("opening").alias("opening_sum"),
        F.max(F.struct("at", "closing")).alias("last"),
        F.min(F.struct("at", "opening")).alias("first"),
    )
    over_time = F.col("all_periods") == 1
    level = F.when(over_time, "company").when(F.col("all_companies") == 1, "period").otherwise("company_period")
    return totals.select(
        level.alias("level"),
        *KEY,
        "n_lines",
        F.when(over_time, F.col("last.closing")).otherwise(F.col("closing_sum")).cast(AMOUNT).alias("closing"),
        F.when(over_time, F.col("first.opening")).otherwise(F.col("opening_sum")).cast(AMOUNT).alias("opening"),
    )


def balance_in_dollars(mart: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Balance sheets in US dollars at the latest rate known at the period's end. Lines
    stay where no rate is early enough, without dollar amounts.

    ``mart`` is read twice; pass stored rows. Periods and rate dates are days, so the
    pass that brings them together is bounded by the calendar."""
    dong = staged_rates.where((F.col("base_code") == rates.USD) & (F.col("currency") == rates.VND) & (F.col("rate") != 0))
    dong = dong.select(F.col("date_key").alias("day"), F.col("date_key").alias("rate_date"), F.col("rate").alias("vnd_rate"))
    ends = mart.select("period", F.try_to_date(F.col("period").cast("string"), "yyyyMMdd").alias("day")).distinct().where("day IS NOT NULL")
    known = latest_before(ends, dong, "day").select("period", "rate_date", "vnd_rate")
    return mart.join(known, "period", "left").select(
        *KEY, "rate_date", "vnd_rate", *(F.try_divide(F.col(c).cast("double"), F.col("vnd_rate")).alias(f"{c}_usd") for c in ("closing", "opening")))


# ------------------------------------------------------- jobs over a data folder
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_lines(read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "drive_files"))


def company_balance_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sheets of all companies, the latest report of each line."""
    return balance_mart(_lines(spark, data_dir))


def company_balance_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance sheets of all companies as they were known at any time."""
    return balance_history(_lines(spark, data_dir))


def company_financial_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial_ratios(company_balance_mart_job(spark, data_dir))


def company_account_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_trend(company_balance_mart_job(spark, data_dir))


def company_cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cash_flow(company_balance_mart_job(spark, data_dir))


def company_balance_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_totals(company_balance_mart_job(spark, data_dir))


def company_balance_usd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = rates.staging_rows(rates.rate_rows(read_table(spark, data_dir, "rate_docs")), REPLAY_RUN_TS)
    return balance_in_dollars(parsed_once(company_balance_mart_job(spark, data_dir), "company-balances"), staged)
