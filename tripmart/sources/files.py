"""Placing finished data files in a table's folders, through the file system their paths name.

Files are only ever renamed, never copied or deleted: a rename happens wholly or
not at all, so a stopped job can tell what it has already placed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.tables import conform, quoted
from tripmart.workspace import by_day


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop = _file_system(spark, path)
    return fs.exists(hadoop)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that a glob pattern finds, in order."""
    fs, hadoop = _file_system(spark, pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(hadoop) or [])


def move(spark: SparkSession, source: str, folder: str) -> None:
    """Rename a file into a folder, which is created if missing."""
    fs, hadoop = _file_system(spark, source)
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs.mkdirs(target)
    if not fs.rename(hadoop, target.suffix(f"/{hadoop.getName()}")):
        raise OSError(f"could not move {source} to {folder}")


def mark(spark: SparkSession, path: str, note: str = "") -> None:
    """Create a file that tells a later run how far this one came."""
    fs, hadoop = _file_system(spark, path)
    out = fs.create(hadoop, True)
    out.write(bytearray(note.encode()))
    out.close()


def read_mark(spark: SparkSession, path: str) -> str:
    return "".join(row.value for row in spark.read.text(path, wholetext=True).collect())


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def data_files(spark: SparkSession, name: str, partition: str = "pickup_date") -> DataFrame:
    """The data files of a partitioned table: partition value, path and bytes. Contents are not read."""
    schema = spark.table(name).select(partition).schema
    folder = table_location(spark, name)
    if not matching(spark, f"{folder}/{partition}=*/part-*"):
        return spark.createDataFrame([], f"{partition} {schema[0].dataType.simpleString()}, path string, bytes long")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.col(partition).cast(schema[0].dataType), "path", F.col("length").alias("bytes"))


def add_partitions(spark: SparkSession, name: str, partition: str, values) -> None:
    """Make the catalog know partition folders that were filled by renames."""
    if values:
        parts = " ".join(f"PARTITION (`{partition}` = '{value}')" for value in values)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(name)


def append_once(rows: DataFrame, table: str, batch: str, partition: str = "pickup_date") -> dict[str, int]:
    """Append rows to a partitioned ORC table exactly once, however often this is repeated.

    The rows are written in full to the folder batch first, which must be this
    batch's own; then their files are renamed into the table's folders. A stop before
    the batch is complete leaves the table as it was, a stop between renames leaves
    the rest in batch, and repeating a finished batch changes nothing. Returns the
    rows of each partition value, as text.
    """
    spark = rows.sparkSession
    complete = f"{batch}/COMPLETE"
    if not exists(spark, complete):
        by_day(conform(rows, spark.table(table).schema), partition).write.mode("overwrite").partitionBy(partition).orc(f"{batch}/rows")
        counts = {}
        if matching(spark, f"{batch}/rows/{partition}=*"):
            written = spark.read.schema(spark.table(table).schema).orc(f"{batch}/rows")
            counts = {str(r[0]): r["count"] for r in written.groupBy(partition).count().collect()}
        mark(spark, complete, json.dumps(counts))
    counts = json.loads(read_mark(spark, complete))
    location = table_location(spark, table)
    for path in matching(spark, f"{batch}/rows/{partition}=*/part-*"):
        move(spark, path, f"{location}/{path.split('/')[-2]}")
    add_partitions(spark, table, partition, counts)
    return counts
