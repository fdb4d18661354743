"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Queries replayed over stored tables use one pinned load stamp, so that two
# runs over the same inputs give identical rows.
REPLAY_RUN_TS = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def build_session(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way every job here expects it.

    Timestamps are stored as UTC instants, so the session zone is pinned to UTC.
    Adaptive execution re-plans joins (broadcast when a side is small at run
    time), coalesces small shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName("ledgerlark")
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes and for stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only when that setting is
    absent and the session runs in local mode is a private folder created and
    registered, so that single-machine runs and tests work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    # spark.checkpoint.dir is a core setting that a running session cannot
    # change; registering the folder with the context is what later calls read.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    # created through the Hadoop file system, so any scheme the cluster uses
    # (file:, hdfs:, s3a:, ...) works the same way
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Steps that run Python on executors (page walkers, workbook decoding)
    reference functions of this package. The package is zipped once per
    SparkContext into the work root and added with ``addPyFile``, which
    distributes it to every executor; where the package is already installed
    on the cluster this is harmless."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if ":" in root.split("/", 1)[0]:
        # a remote work root: the zip is built on the driver, and addPyFile
        # serves it from there to every executor
        root = tempfile.mkdtemp(prefix="ledgerlark-pkg-")
    local = f"{root}/ledgerlark-{uuid.uuid4().hex[:8]}.zip"
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for fn in filenames:
                if fn.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, fn)
                    zf.write(full, os.path.join("ledgerlark", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(id(sc))
