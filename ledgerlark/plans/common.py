"""Pieces shared by the page and document flows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.operators.joins import new_rows
from ledgerlark.session import fresh_folder
from ledgerlark.sources.tables import Warehouse

MARK_SCHEMA = T.StructType([T.StructField("load", T.StringType())])


def ts_lit(run_ts: datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def fresh_warehouse(spark: SparkSession, label: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or fresh_folder(spark, label))


def append_new(wh: Warehouse, rows: DataFrame, layer: str, table: str, key: list[str], schema) -> DataFrame:
    """Insert-only load: append the rows whose key the stored table lacks and
    return them as stored."""
    from ledgerlark.operators import insert_if_absent

    stored = wh.read(layer, table, schema)
    return wh.append(insert_if_absent(rows.select(*schema.names), stored, key), layer, table)


def quarantine(wh: Warehouse, rejects: DataFrame, table: str) -> None:
    """Store the rejects of documents that have none stored yet. A load that stopped
    after this step and is run again adds nothing twice."""
    wh.append(new_rows(rejects, wh.read("quarantine", table, rejects.schema), ["doc_idx"]), "quarantine", table)


class Landing:
    """Fetched bodies of one feed, stored as they came before anything parses them.

    Staging takes the landed loads that aren't marked as staged and marks them
    last, by name. A run that stopped in between is completed by the next one."""

    def __init__(self, wh: Warehouse, table: str):
        self.wh, self.table = wh, table

    def land(self, bodies: DataFrame, key: str) -> None:
        """Store the bodies whose ``key`` isn't landed yet. ``bodies`` is computed
        once, so each address behind it is fetched once."""
        seen = self.wh.read("landing", self.table, bodies.schema)
        self.wh.append(new_rows(bodies, seen, [key]).select(*bodies.columns), "landing", self.table)

    def unstaged(self) -> list[str]:
        """Names of the landed loads that staging hasn't taken yet."""
        marks = self.wh.read("meta", f"{self.table}_staged_loads", MARK_SCHEMA)
        loads = self.wh.spark.createDataFrame([(x,) for x in self.wh.loads("landing", self.table)], MARK_SCHEMA)
        return [r["load"] for r in loads.join(marks, "load", "left_anti").collect()]

    def read(self, schema: T.StructType, loads: list[str] | None = None) -> DataFrame:
        return self.wh.read("landing", self.table, schema, loads)

    def mark_staged(self, loads: list[str]) -> None:
        self.wh.append(self.wh.spark.createDataFrame([(x,) for x in loads], MARK_SCHEMA), "meta", f"{self.table}_staged_loads")


def parsed_once(rows: DataFrame, label: str) -> DataFrame:
    """Rows parsed from pages, stored, for plans that read them more than once."""
    return fresh_warehouse(rows.sparkSession, label).materialize(rows, label)


def approx_rank_quantiles(values: Column, quantiles: list[float]) -> Column:
    """Approximate quantiles from a mergeable sketch (partial aggregation, so a
    hot group is summarised on the map side); the rank error is below 1/10000
    of the group's size."""
    return F.percentile_approx(values, quantiles, 10000)
