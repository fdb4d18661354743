"""Input tables and the landing / staging / atomic layers.

Inputs are Parquet tables named ``<name>.parquet`` under a data folder.

A ``Warehouse`` keeps the layer tables under one root. Append-only tables
(landing, staging, the file ledger) grow by one folder per load. Tables that a
merge rewrites (atomic tables, histories) are versioned: each merge writes a
new ``v=<n>`` folder next to the one it read, and readers take the newest
folder whose write committed (it holds ``_SUCCESS``). A table is never
overwritten while it is being read, and a failed write leaves the previous
version in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read input table ``name`` from ``data_dir``; optionally project columns
    (the projection reaches the Parquet scan)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class Warehouse:
    """Layer tables under ``root``: ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._appended: dict[tuple[str, str], Observation] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # append-only tables -------------------------------------------------
    def loads(self, layer: str, table: str) -> list[str]:
        """Names of the loads that were written completely."""
        return self._committed(layer, table, "load=")

    def read(self, layer: str, table: str, schema: StructType, loads: list[str] | None = None) -> DataFrame:
        """The table, or the rows of some of its loads; an empty frame of
        ``schema`` when there are none."""
        loads = self.loads(layer, table) if loads is None else loads
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path(layer, table)}/load={x}" for x in loads))

    def append(self, df: DataFrame, layer: str, table: str, label: str = "") -> DataFrame:
        """Add the rows of ``df`` as one load and return them as stored. Each load
        has its own folder and counts once it is complete."""
        name, written = f"{label}{uuid.uuid4().hex}", Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path(layer, table)}/load={name}")
        self._appended[layer, table] = written
        return self.read(layer, table, df.schema, [name])

    def append_once(self, df: DataFrame, layer: str, table: str, label: str) -> DataFrame:
        """``append``, unless a load of this label is complete: then its rows,
        and ``df`` is never computed."""
        done = [x for x in self.loads(layer, table) if x.startswith(f"{label}.")]
        return self.read(layer, table, df.schema, done) if done else self.append(df, layer, table, f"{label}.")

    def rows_appended(self, layer: str, table: str) -> int:
        """Rows of the latest load that this warehouse object appended, as counted while
        they were written."""
        return self._appended[layer, table].get["rows"]

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once under the warehouse's work folder and read it
        back: later steps reuse the stored rows instead of recomputing them,
        and the plan's lineage ends here. (``checkpoint()`` would compute the
        plan twice, once to count and once to write.)"""
        path = f"{self.root}/_work/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # versioned tables ---------------------------------------------------
    def _committed(self, layer: str, table: str, prefix: str, whole: bool = True) -> list[str]:
        fs, p = _fs(self.spark, self.path(layer, table))
        if not fs.exists(p):
            return []
        found = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix)]
        return [f.getName()[len(prefix):] for f in found if not whole or fs.exists(f.suffix("/_SUCCESS"))]

    def _versions(self, layer: str, table: str) -> list[int]:
        return sorted(map(int, self._committed(layer, table, "v=")))

    def current_version(self, layer: str, table: str) -> int | None:
        v = self._versions(layer, table)
        return v[-1] if v else None

    def read_current(self, layer: str, table: str, schema: StructType, seed: DataFrame | None = None) -> DataFrame:
        """The newest version; before the first, ``seed`` or an empty frame."""
        v = self.current_version(layer, table)
        if v is None:
            return self.spark.createDataFrame([], schema) if seed is None else seed.select(*schema.names)
        return self.spark.read.schema(schema).parquet(f"{self.path(layer, table)}/v={v}")

    def write_next(self, df: DataFrame, layer: str, table: str) -> int:
        """Write ``df`` as the next version; returns its number. A number that a
        failed write has left behind is not used again."""
        v = max(map(int, self._committed(layer, table, "v=", whole=False)), default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.path(layer, table)}/v={v}")
        return v
