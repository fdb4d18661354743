"""Reporting over the balance fact and the extracted balance lines.

The fact carries no company, so reports never sum across periods or account
codes; company is a caller's label. Every aggregate is a hash aggregate with
map-side partial aggregation; dimension joins are on small derived tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.operators import dedup_first
from ledgerlark.plans.balance import GRID_COLUMNS, balance_lines, sheet_body
from ledgerlark.plans.common import approx_rank_quantiles
from ledgerlark.sources.tables import read_table

DEFAULT_COMPANY = "company"


def live(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_delete") == 0)


def account_names(lines: DataFrame) -> DataFrame:
    """Most frequent non-null account name per account number (code read as
    an integer); ties go to the smallest name by code point."""
    named = lines.where(F.col("account_name").isNotNull()).select(F.col("code").try_cast("int").alias("account_nk"), "account_name")
    counts = named.where(F.col("account_nk").isNotNull()).groupBy("account_nk", "account_name").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("account_nk").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "account_name")).alias("b"))
    return best.select("account_nk", F.col("b.account_name").alias("account_name"))


def star(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Live facts with calendar attributes of ``date_sk`` and the account name."""
    period_end = F.try_to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    return (
        live(fact)
        .join(account_names(lines), on="account_nk", how="left")
        .select(
            "row_id",
            "account_nk",
            "account_name",
            "date_sk",
            period_end.alias("period_end"),
            F.year(period_end).alias("year"),
            F.quarter(period_end).alias("quarter"),
            "end_value",
            "begin_value",
        )
    )


def account_period_sums(fact: DataFrame) -> DataFrame:
    return live(fact).groupBy("date_sk", "account_nk").agg(F.sum("begin_value").alias("opening"), F.sum("end_value").alias("closing"))


def statement_report(fact: DataFrame, company: str = DEFAULT_COMPANY) -> DataFrame:
    s = account_period_sums(fact)
    return s.select(
        F.lit(company).alias("company"), "date_sk", "account_nk", "opening", "closing", (F.col("closing") - F.col("opening")).alias("movement")
    )


def continuity_check(fact: DataFrame) -> DataFrame:
    """Accounts whose opening differs from the closing at the previous year end."""
    s = account_period_sums(fact)
    prior = s.select(
        "account_nk", F.col("date_sk").alias("prior_sk"), F.col("closing").alias("prior_closing")
    )
    cur = s.withColumn("prior_sk", (F.floor(F.col("date_sk") / 10000).cast("int") - 1) * 10000 + 1231)
    j = cur.join(prior, on=["account_nk", "prior_sk"])
    return j.where(~F.col("opening").eqNullSafe(F.col("prior_closing"))).select(
        "account_nk", "date_sk", "opening", "prior_closing", (F.col("opening") - F.col("prior_closing")).alias("difference")
    )


def restatements(lines: DataFrame) -> DataFrame:
    """(code, period) reported with two or more distinct amount pairs."""
    return (
        lines.groupBy("code", "period")
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count_distinct(F.struct("end_of_period", "begin_of_period")).alias("n_values"),
            F.min("end_of_period").alias("min_end"),
            F.max("end_of_period").alias("max_end"),
        )
        .where(F.col("n_values") >= 2)
    )


def amount_quantiles(lines: DataFrame) -> DataFrame:
    x = lines.where(F.col("end_of_period").isNotNull())
    q = approx_rank_quantiles(F.col("end_of_period"), [0.5, 0.9, 0.99])
    return x.groupBy("code").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "code", "n", *[F.col("q")[i].cast("decimal(38,0)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def rollup_check(lines: DataFrame) -> DataFrame:
    """Per sheet, period and parent line: the parent's amounts beside the sums
    of its direct child lines, level by level, and whether they agree. A
    three-digit code rolls up into the next round one: ``111`` into ``110``,
    ``110`` and ``101`` into ``100``; a code ending in ``00`` is a top line.
    Lines of one sheet are summed only within that sheet, so different
    companies are never mixed.

    The keys go from sheet to line, so one sort of the lines serves every step."""
    ten = ["file_id", "sheet_idx", "period", "hundred", "ten"]
    n = F.col("code").try_cast("int")
    x = lines.where(n.between(0, 999)).withColumns({"hundred": F.floor(n / 100).cast("int"), "ten": F.floor(n / 10).cast("int")})
    x = dedup_first(x.select(*ten, "code", "row_idx", "end_of_period", "begin_of_period"), [*ten, "code"], ["row_idx"])  # a repeated line counts once
    is_round, is_child = n % 10 == 0, F.col("code").rlike(r"\A[0-9]{3}\z")
    unit, amounts = is_child & ~is_round, F.struct("end_of_period", "begin_of_period")
    x = x.groupBy(*ten).agg(
        F.min(F.when(is_round, F.struct("row_idx", "end_of_period", "begin_of_period"))).alias("line"),
        F.max(F.when(is_round & is_child & (n % 100 != 0), amounts)).alias("child"),
        F.count_if(unit).alias("n_units"),
        F.sum(F.when(unit, F.col("end_of_period"))).alias("units_end"),
        F.sum(F.when(unit, F.col("begin_of_period"))).alias("units_begin"),
    )
    top, block = F.col("ten") % 10 == 0, Window.partitionBy(*ten[:-1])

    def children(amount: str) -> Column:
        units, tens = F.col(f"units_{amount}"), F.when(top, F.sum(f"child.{amount}_of_period").over(block))
        return F.coalesce(units + tens, units, tens)

    x = x.withColumns(
        {
            "n_children": F.col("n_units") + F.when(top, F.count("child").over(block)).otherwise(0),
            "children_end": children("end"),
            "children_begin": children("begin"),
            "parent_end": F.col("line.end_of_period"),
            "parent_begin": F.col("line.begin_of_period"),
        }
    ).where("line IS NOT NULL AND n_children > 0")
    ok = F.col("parent_end").eqNullSafe(F.col("children_end")) & F.col("parent_begin").eqNullSafe(F.col("children_begin"))
    return x.select(
        "file_id",
        "sheet_idx",
        "period",
        (F.col("ten") * 10).alias("parent_code"),
        F.when(top, 1).otherwise(2).alias("level"),
        "n_children",
        "parent_end",
        "children_end",
        "parent_begin",
        "children_begin",
        ok.alias("matches"),
    )


# ------------------------------------------------------- jobs over a data folder
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_lines(sheet_body(read_table(spark, data_dir, "sheet_rows", GRID_COLUMNS)))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "balance_fact")


def balance_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(_fact(spark, data_dir), _lines(spark, data_dir))


def balance_statement_report_job(spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY) -> DataFrame:
    return statement_report(_fact(spark, data_dir), company)


def balance_continuity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return continuity_check(_fact(spark, data_dir))


def balance_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements(_lines(spark, data_dir))


def balance_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_quantiles(_lines(spark, data_dir))


def account_rollup_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_check(_lines(spark, data_dir))
