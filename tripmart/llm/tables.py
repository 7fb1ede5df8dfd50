"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import new_run_folder, remove_run_folder, setting

#: Makes Spark remove the shuffle files of a write when it ends, and not at some later garbage collection.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bits in one block of a filter; bitmap_construct_agg fills bitmaps of this size.
BLOCK_BITS = 32768
#: Filter bits for each value: about one other value in 60 passes by chance.
BITS_PER_VALUE = 16
#: Largest filter sent to executors, in bytes. With more values, more rows pass.
MAX_FILTER_BYTES = 64 << 20

#: Folders that saved() made for the saved_alone() at work.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, label: str) -> DataFrame:
    """df written as Parquet under the session's checkpoint folder and read back.

    Cuts the lineage: a lost executor re-reads the table instead of repeating the
    work, and several later steps share one computation. Its shuffle files go at
    once, so a job of many steps holds those of one step on disk.
    """
    path = new_run_folder(df.sparkSession, label)
    if (made := _made.get()) is not None:
        made.append(path)
    with setting(df.sparkSession, REMOVE_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_alone(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """The table that make() returns, saved; those that make() saved on the way are removed.

    For a step that needs many tables but passes on a small one. No other frame may
    still read the tables of make().
    """
    outer = _made.set(made := [])
    try:
        df = make()
    finally:
        _made.reset(outer)
    out = saved(df, label)
    for path in made:
        remove_run_folder(df.sparkSession, path)
    return out


def spread_for_join(df: DataFrame) -> DataFrame:
    """df with its grouping undone, for use as the small side of a skewed join.

    An aggregate that is already partitioned by the join key gives the join no
    shuffle on that side, and adaptive execution then can't split a hot key of
    the other side. The rebalance costs one shuffle of the small side.
    """
    return df.hint("rebalance")


def marked_likely(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """df with a column _likely: true where column is among the distinct values, and for a few other rows.

    For use before a join that needs few rows of df, so that only those are shuffled.
    Each task gets just a Bloom filter of the values.
    """
    blocks = max(1, min(MAX_FILTER_BYTES * 8, values.count() * BITS_PER_VALUE) // BLOCK_BITS)
    block = F.pmod(F.xxhash64(column), F.lit(blocks)).alias("_block")
    slots = [F.pmod(F.xxhash64(column, F.lit(n)), F.lit(BLOCK_BITS)).cast("int") for n in (1, 2)]
    bits = (values.select(block, F.explode(F.array(*slots)).alias("slot"))
            .groupBy("_block").agg(F.bitmap_construct_agg(F.col("slot").cast("long")).alias("_bits")))

    def is_set(slot: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bits", F.shiftright(slot, 3) + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("long"), slot % 8) == 1

    tested = df.select("*", block).join(F.broadcast(bits), "_block", "left")
    return tested.withColumn("_likely", F.coalesce(is_set(slots[0]) & is_set(slots[1]), F.lit(False))).drop("_block", "_bits")
