"""Session helpers: one place for the settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. AQE re-plans joins and partition counts from
# runtime sizes; UTC keeps TIMESTAMP_NTZ arithmetic free of zone shifts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "passlane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint directory, setting it if unset.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that
    setting wins. Without it the folder defaults to ``_checkpoints`` under the
    SQL warehouse, which is shared storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) only need the path.
        return target
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def warehouse_root(spark: SparkSession) -> str:
    """The session's SQL warehouse directory, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_warehouse(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs publish their tables when the caller names no location.

    Each landed-table folder gets its own warehouse under the session's SQL
    warehouse, so state built from one source never leaks into another.
    """
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/passlane_{digest}"


_folder = ContextVar("folder", default="tables")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` writes within this block at its end."""
    folder = f"tables/{uuid.uuid4().hex}"
    token = _folder.set(folder)
    try:
        yield
    finally:
        _folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/{folder}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a DataFrame reading it.

    This cuts lineage like a reliable checkpoint, but computes ``df`` a single
    time (``Dataset.checkpoint`` runs its input twice unless it is cached) and
    stores it as columnar Parquet. The folder is the shared one named by
    ``spark.checkpoint.dir``, so the copy survives the loss of any executor.
    Once it is written, nothing reads the shuffle files behind it, so the
    session is set to drop those at the end of every query.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{_folder.get()}/{name}-{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    df.write.parquet(path)
    return spark.read.parquet(path)


def partitions_for(df: DataFrame, rows_per_partition: int = 2_000_000) -> int:
    """Partition count for a loop's working set: one per ``rows_per_partition``
    rows, at most ``spark.sql.shuffle.partitions``.

    Iterative jobs keep their state partitioned by key across rounds; sizing
    it from the data keeps a small graph in a few tasks and spreads a large
    one over the whole cluster.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count()
    return max(1, min(limit, -(-rows // rows_per_partition)))
