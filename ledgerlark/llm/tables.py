"""Intermediate tables in the cluster's shared folder, and Python steps over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlark.session import fresh_folder, ship_package, work_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work root and read it back.

    This ends the lineage: later steps read the written rows, wherever they run
    and whichever executors have been lost since."""
    path = f"{work_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that are needed inside a ``with`` block only: they are
    removed when it ends. What is made from them has to be stored by then."""
    folder = fresh_folder(spark, "scratch")

    def keep(df: DataFrame, label: str) -> DataFrame:
        df.write.parquet(f"{folder}/{label}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{label}")

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def over_batches(df: DataFrame, step: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable by the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)
