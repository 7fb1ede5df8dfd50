"""Merging the small files that repeated writes leave in a table's days.

The merged files of all crowded days are written beside the table first. Then each
day is swapped by renames: its old files go to the journal folder, the merged ones
take their place. A stop in between leaves a journal entry, and the next run ends
that swap before it does anything else.

The old files stay in the journal's `replaced` folders; delete those folders when
no reader needs them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.files import data_files, exists, mark, matching, move, table_location
from tripmart.workspace import materialize, setting

#: A day smaller than this ends with one file, in bytes.
WHOLE = 128 << 20
#: A larger day ends with at most one file for each of these.
PER_FILE = 64 << 20
#: Days that a task writes side by side. Only with more does it sort its rows by day, which takes memory for all of them.
OPEN_FILES = 8


def compact_days(spark: SparkSession, table: str, journal: str, whole: int = WHOLE, per_file: int = PER_FILE,
                 partition: str = "pickup_date") -> DataFrame:
    """Merge the files of every day that has more than its size needs.

    Returns one row per day: trips, files_before and files_after. No row changes
    its day or is lost or repeated; days within the limit are not rewritten. Other
    jobs must not write the table meanwhile.
    """
    _end_stopped_swaps(spark, table, journal)
    before = materialize(data_files(spark, table, partition).groupBy(partition).agg(
        F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("bytes")))
    limit = F.when(F.col("bytes") < whole, 1).otherwise(F.greatest(F.lit(1), F.floor(F.col("bytes") / per_file))).cast("int")
    crowded = before.select(partition, "files_before", limit.alias("files")).where("files_before > files").drop("files_before")
    if not crowded.isEmpty():
        run = f"{journal.rstrip('/')}/{uuid.uuid4().hex}"
        _write_merged(spark, table, crowded, run, partition)
        _swap(spark, table, run)
    rows = spark.table(table).groupBy(partition).agg(F.count(F.lit(1)).alias("trips"))
    after = data_files(spark, table, partition).groupBy(partition).agg(F.count(F.lit(1)).alias("files_after"))
    return rows.join(before, partition).join(after, partition).select(partition, "trips", "files_before", "files_after")


def _write_merged(spark: SparkSession, table: str, crowded: DataFrame, run: str, partition: str) -> None:
    old = data_files(spark, table, partition).join(crowded, partition, "left_semi")
    old.select("path").write.parquet(f"{run}/old")
    rows = spark.table(table)
    # All rows of a day's part meet in one task, which writes one file for the day.
    part = F.pmod(F.xxhash64(*(F.col(c) for c in rows.columns)), F.col("files"))
    dealt = rows.join(F.broadcast(crowded), partition).withColumn("part", part).repartition(partition, "part")
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        dealt.select(*rows.columns).write.partitionBy(partition).orc(f"{run}/new")
    mark(spark, f"{run}/_READY")


def _swap(spark: SparkSession, table: str, run: str) -> None:
    """Replace the old files of a run by its merged ones; may be repeated after a stop."""
    location = table_location(spark, table)
    old: dict[str, set[str]] = {}
    for row in spark.read.parquet(f"{run}/old").toLocalIterator():
        day, _, name = row.path.rpartition("/")
        old.setdefault(day.rpartition("/")[2], set()).add(name)
    for day, names in old.items():
        merged = matching(spark, f"{run}/new/{day}/part-*")
        present = matching(spark, f"{location}/{day}/part-*")
        if not merged or not _unchanged(present, names, matching(spark, f"{run}/placed/{day}/*")):
            continue
        for path in present:
            if path.rpartition("/")[2] in names:
                move(spark, path, f"{run}/replaced/{day}")
        for path in merged:
            mark(spark, f"{run}/placed/{day}/{path.rpartition('/')[2]}")
            move(spark, path, f"{location}/{day}")
    mark(spark, f"{run}/_DONE")
    spark.catalog.refreshTable(table)


def _unchanged(present: list[str], old: set[str], placed: list[str]) -> bool:
    """True unless another job has rewritten the day since its files were merged."""
    known = old | {path.rpartition("/")[2] for path in placed}
    return all(path.rpartition("/")[2] in known for path in present)


def _end_stopped_swaps(spark: SparkSession, table: str, journal: str) -> None:
    for ready in matching(spark, f"{journal.rstrip('/')}/*/_READY"):
        run = ready.rpartition("/")[0]
        if not exists(spark, f"{run}/_DONE"):
            _swap(spark, table, run)
