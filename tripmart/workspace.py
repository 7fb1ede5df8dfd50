"""Where a run keeps its tables, landing copies and checkpoints.

Everything lives under the session's checkpoint folder (spark.checkpoint.dir),
which a cluster points at shared storage. Only when the session has none, as in
a local test session, a new folder under the warehouse folder is set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new one in the warehouse folder only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints-{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path no earlier run used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, at a path from new_run_folder()."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_database_name(label: str) -> str:
    """A database name no earlier run used, so concurrent runs never collide."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for the block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df):
    """Write df to the checkpoint folder and return a frame reading it back.

    Cuts the lineage, so a lost executor never recomputes the input again, and
    lets one result feed several later steps without a second computation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """df dealt evenly over tasks of limited size, whatever the size of its files.

    For use before rows are grouped by keys that hardly repeat: each task of the
    first grouping step holds all its keys in memory.
    """
    return df.hint("rebalance")


def by_day(df, column: str = "pickup_date"):
    """df gathered by day before a partitioned write.

    Small days end up in one file each, whatever the number of tasks; a large
    day is split over several tasks.
    """
    return df.hint("rebalance", column)
