"""Session helpers: time zone, working folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "strata") -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """All jobs read and write timestamps as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must point at storage every executor can reach. Only when the
    session has none and runs locally does this create a fresh local folder and register it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="strata-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in executor Python workers (once per session).

    Jobs that run Python on executors (hashing, moves, grouped pandas steps) call this; the
    package is zipped and handed to ``SparkContext.addPyFile``, which distributes it.
    """
    import zipfile

    import strata

    sc = spark.sparkContext
    if getattr(sc, "_strata_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(strata.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), "strata.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._strata_shipped = True


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions a batch input that has fewer partitions than the cluster has
    cores, before CPU-heavy per-row work such as JSON parsing. Inputs that already arrive
    in many splits (the normal case on large data) pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
