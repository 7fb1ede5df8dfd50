"""Continuous ingestion of landing CSV files.

Files are picked up oldest first by modification time (their landing time).
Progress lives in a checkpoint folder, so a stopped job resumes where it left
off: every file is applied exactly once. A file must appear in the folder
whole (written elsewhere, then moved in), as for any Spark file stream.

ingest_detail   appends strict detail rows to the warehouse's detail table,
                every micro-batch exactly once (files.append_once).
zone_day_stream keeps the zone-day aggregate current. The per-key counts and
                exact sums live in the streaming state (no watermark, so a late
                file still updates its own day); each micro-batch rewrites
                only the pickup days whose keys changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.aggregation import zone_day_stats
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.schemas import RAW_TEXT_SCHEMA, TRIP_COLUMNS, ZONE_DAY_KEYS, ZONE_DAY_SCHEMA
from tripmart.sources.files import append_once
from tripmart.sources.landing import csv_options
from tripmart.workspace import materialize


def landing_stream(spark: SparkSession, landing_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of the 20 raw text columns of files arriving in the folder."""
    reader = (spark.readStream.schema(RAW_TEXT_SCHEMA).options(**csv_options())
              .option("latestFirst", "false")
              # A delivery may land long after the newest file already seen.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_path).select(*TRIP_COLUMNS)


def strict_detail_stream(spark: SparkSession, landing_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    raw = landing_stream(spark, landing_path, max_files_per_trigger)
    return build_detail(cast_trips(raw), "strict")


def ingest_detail(spark: SparkSession, landing_path: str, detail_table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start appending strict detail rows of newly landed files to the detail table.

    The stream writes no raw_days copy. Refresh its days from the landing folder,
    and don't load the same files through the copy as well.
    """
    detail = strict_detail_stream(spark, landing_path, max_files_per_trigger)
    batches = f"{checkpoint.rstrip('/')}/batches"

    def append(rows: DataFrame, batch_id: int) -> None:
        append_once(rows, detail_table, f"{batches}/{batch_id}")

    writer = (detail.writeStream.outputMode("append").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read_zone_day(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(ZONE_DAY_SCHEMA).orc(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_zone_days(path: str):
    """A foreachBatch function writing changed zone-day rows into their day partitions.

    Rows of changed days that did not change are kept; the batch's rows replace
    their keys. Re-running a batch after a failure writes the same result.
    """
    keys = list(ZONE_DAY_KEYS)

    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = materialize(updates)
        days = [r[0] for r in updates.select("pickup_date").distinct().collect()]
        if not days:
            return
        merged = updates
        existing = _read_zone_day(spark, path)
        if existing is not None:
            old = existing.where(F.col("pickup_date").isin(days))
            cond = [old[k].eqNullSafe(updates[k]) for k in keys]
            kept = old.join(updates, cond, "left_anti")
            merged = materialize(kept.unionByName(updates))
        (merged.select(*ZONE_DAY_SCHEMA.fieldNames()).repartition("pickup_date")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("pickup_date").orc(path))

    return write


def zone_day_stream(spark: SparkSession, landing_path: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Start keeping the zone-day aggregate of arriving files current at table_path.

    state_partitions sets how many partitions hold the aggregation state on the
    first start (later restarts keep what the checkpoint recorded). The state
    has one row per zone-day, so it needs far fewer partitions than a shuffle
    of trips; the query then runs in a child session so the caller's settings
    stay untouched.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    detail = strict_detail_stream(spark, landing_path, max_files_per_trigger)
    writer = (zone_day_stats(detail).writeStream.outputMode("update")
              .foreachBatch(upsert_zone_days(table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_zone_day(spark: SparkSession, path: str) -> DataFrame:
    existing = _read_zone_day(spark, path)
    return existing if existing is not None else spark.createDataFrame([], ZONE_DAY_SCHEMA)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
