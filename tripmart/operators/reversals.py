"""Cancelling charges that a later record reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import marked_likely
from tripmart.schemas import TRIP_COLUMNS
from tripmart.workspace import materialize

#: The columns that a reversal repeats with the opposite sign.
MONEY_COLUMNS = TRIP_COLUMNS[TRIP_COLUMNS.index("fare_amount"):]
#: Copies of one record that are written out at a time.
_COPIES = 4096


def _negated(trips: DataFrame) -> DataFrame:
    # 0 - x rather than -x, which would turn 0 into -0.
    return trips.withColumns({c: F.lit(0.0) - F.col(c) for c in MONEY_COLUMNS})


def _counted(trips: DataFrame, name: str) -> DataFrame:
    """Each different record as one column, with how often it occurs; NULL, NaN and -0 match their like."""
    return trips.groupBy(F.struct(*TRIP_COLUMNS).alias("trip")).agg(F.count(F.lit(1)).alias(name))


def _repeated(records: DataFrame, times) -> DataFrame:
    """Each record as often as times says."""
    parts = records.select("trip", times.alias("n")).where("n > 0").select(
        "trip", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_COPIES).cast("long"))).alias("done"))
    size = F.least(F.lit(_COPIES).cast("long"), F.col("n") - F.col("done")).cast("int")
    return parts.select("trip", F.explode(F.array_repeat(F.lit(0), size))).select("trip.*")


def net_reversals(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw trips that stood, and the reversals without a charge.

    A reversal is a record with a negative total. It cancels one record that
    equals it but for the opposite sign of every money column, and both leave. A
    charge that occurs twice and is reversed once stays once.

    Charges that nothing reverses pass straight through: a filter over the different
    reversals, which are few beside the trips, tells the charges that may equal one,
    and only those are shuffled and compared.
    """
    trips = trips.select(*TRIP_COLUMNS)
    is_reversal = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    reversals = materialize(_counted(_negated(trips.where(is_reversal)), "reversed"))
    charges = marked_likely(trips.where(~is_reversal).select(F.struct(*TRIP_COLUMNS).alias("trip")), reversals, "trip")
    likely = materialize(charges.where("_likely").select("trip"))
    both = materialize(reversals.join(_counted(likely.select("trip.*"), "charged"), "trip", "left")
                       .withColumn("charged", F.coalesce("charged", F.lit(0).cast("long"))))
    untouched = charges.where(~F.col("_likely")).select("trip").unionByName(likely.join(reversals, "trip", "left_anti"))
    stood = untouched.select("trip.*").unionByName(_repeated(both, F.col("charged") - F.col("reversed")))
    return stood, _negated(_repeated(both, F.col("reversed") - F.col("charged")))
