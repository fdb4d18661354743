"""Reports over all market feeds together: gold prices, bond yields and dollar rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.plans import bond, gold, rates
from ledgerlark.plans.common import parsed_once
from ledgerlark.session import REPLAY_RUN_TS
from ledgerlark.sources.tables import read_table

SERIES = ["kind", "series"]
LEAST_SHARED_MONTHS = 3


def daily_values(gold_staging: DataFrame, curve: DataFrame, rate_staging: DataFrame) -> DataFrame:
    """One value per day of every series: the selling price of each gold product, the
    yield of each country and tenor, and each currency's rate to the dollar."""
    prices = gold_staging.select(F.lit("gold").alias("kind"), F.col("loai_vang").alias("series"), F.col("ngay").alias("day"), F.col("gia_ban").cast("double").alias("value"))
    yields = bond.long_curve(curve).select(F.lit("bond"), F.concat_ws(" ", "country", "tenor"), "fetch_day", "yield_value")
    dollar = rate_staging.where(F.col("base_code") == rates.USD).select(F.lit("rate"), "currency", "date_key", "rate")
    return prices.union(yields).union(dollar)


def monthly_report(values: DataFrame) -> DataFrame:
    """First, last, lowest, highest and mean value of each series and month with one,
    and the last value's change since the calendar month before, if that has any."""
    months = values.groupBy(*SERIES, F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.min(F.struct("day", "value")).getField("value").alias("first_value"),
        F.max(F.struct("day", "value")).getField("value").alias("last_value"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
    )
    month_number = 12 * F.year("month") + F.month("month")
    before = F.max("last_value").over(Window.partitionBy(*SERIES).orderBy(month_number).rangeBetween(-1, -1))
    return months.withColumn("change_pct", (F.try_divide(F.col("last_value"), before) - 1) * 100)


def correlations(months: DataFrame, least_months: int = LEAST_SHARED_MONTHS) -> DataFrame:
    """Pearson correlation of the monthly changes of every two series that share
    ``least_months`` months or more; null where one of them never varies.

    Series meet month by month and pairs are summed up where they arise, so what is
    shuffled grows with the number of series, not with the length of their history."""
    x = months.where("change_pct IS NOT NULL").select("month", F.struct(*SERIES).alias("s"), "change_pct")
    a, b = (x.select("month", F.col("s").alias(f"s_{n}"), F.col("change_pct").alias(n)) for n in "ab")
    pairs = a.join(b, "month").where("s_a < s_b").groupBy("s_a", "s_b").agg(
        F.count("*").alias("n_months"),
        F.covar_pop("a", "b").alias("both"),
        *(F.stddev_pop(n).alias(f"dev_{n}") for n in "ab"),
        *((F.min(n) == F.max(n)).alias(f"flat_{n}") for n in "ab"),
    )
    r = F.when(~F.col("flat_a") & ~F.col("flat_b"), F.try_divide(F.col("both"), F.col("dev_a") * F.col("dev_b")))
    return pairs.where(F.col("n_months") >= least_months).select(
        *(F.col(f"s_{n}.{c}").alias(f"{c}_{n}") for n in "ab" for c in SERIES), "n_months", r.alias("correlation"))


# ------------------------------------------------------- jobs over a data folder
def market_monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report over all three feeds."""
    quotes = gold.staging_rows(gold.quotes(read_table(spark, data_dir, "gold_pages")), REPLAY_RUN_TS)
    staged = rates.staging_rows(rates.rate_rows(read_table(spark, data_dir, "rate_docs")), REPLAY_RUN_TS)
    return monthly_report(daily_values(quotes, bond.bond_yield_curve_job(spark, data_dir), staged))


def market_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which series move together from month to month."""
    return correlations(parsed_once(market_monthly_report_job(spark, data_dir), "market-months"))
