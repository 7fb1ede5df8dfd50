import math

from tripmart.operators.reversals import MONEY_COLUMNS, net_reversals
from tripmart.schemas import RAW_SCHEMA, TRIP_COLUMNS


def _trip(zone, total, tip=0.0, distance=1.0):
    """A made-up trip; its other money is 0 or, for the last column, missing."""
    values = dict.fromkeys(TRIP_COLUMNS) | dict.fromkeys(MONEY_COLUMNS[:-1], 0.0)
    return tuple((values | {"pulocationid": zone, "total_amount": total, "tip_amount": tip, "trip_distance": distance}).values())


def _totals(df):
    return sorted((r.pulocationid, r.total_amount) for r in df.collect())


def test_each_reversal_cancels_one_charge(spark):
    nan = math.nan
    rows = ([_trip(1, 5.0)] * 3 + [_trip(1, -5.0)]                      # two stay
            + [_trip(2, 5.0)] + [_trip(2, -5.0)] * 3                    # two reversals without a charge
            + [_trip(3, 5.0, nan, nan), _trip(3, -5.0, nan, nan)]       # NaN matches NaN
            + [_trip(4, 5.0, 1.0), _trip(4, -5.0, 1.0)]                 # the tip has the same sign: no match
            + [_trip(5, 0.0)] * 2 + [_trip(5, None), _trip(6, 7.0)])
    stood, alone = net_reversals(spark.createDataFrame(rows, RAW_SCHEMA))
    assert stood.schema.names == alone.schema.names == TRIP_COLUMNS
    totals = [(r.pulocationid, r.total_amount) for r in stood.collect()]
    assert sorted(totals, key=str) == sorted([(1, 5.0)] * 2 + [(4, 5.0), (5, 0.0), (5, 0.0), (5, None), (6, 7.0)], key=str)
    assert _totals(alone) == [(2, -5.0), (2, -5.0), (4, -5.0)]
    again, none = net_reversals(stood)
    assert again.count() == stood.count() and none.count() == 0


def test_many_copies_of_one_charge_stay_whole(spark):
    charge = spark.createDataFrame([_trip(1, 5.0)], RAW_SCHEMA)
    copies = charge.selectExpr("*", "explode(sequence(1, 10000)) as n").drop("n")
    stood, _ = net_reversals(copies.unionByName(spark.createDataFrame([_trip(1, -5.0)], RAW_SCHEMA)))
    assert stood.count() == 9999


def test_charges_match_whatever_is_missing_or_zero(spark):
    blank = _trip(None, 5.0, None, None)
    rows = ([blank] * 2 + [_trip(None, -5.0, None, None)]               # NULL matches NULL; one of two stays
            + [_trip(1, 5.0, -0.0), _trip(1, -5.0, 0.0)]                # -0 matches 0
            + [_trip(2, 5.0, 0.0), _trip(2, -5.0, -0.0)]
            + [_trip(3, 5.0, None), _trip(3, -5.0, 0.0)]                # a missing tip is not 0
            + [tuple([None] * len(TRIP_COLUMNS))] * 2)
    stood, alone = net_reversals(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted(((r.pulocationid, r.total_amount) for r in stood.collect()), key=str) == sorted(
        [(None, 5.0), (3, 5.0), (None, None), (None, None)], key=str)
    assert _totals(alone) == [(3, -5.0)]


def test_without_trips_or_reversals_nothing_is_cancelled(spark):
    none = spark.createDataFrame([], RAW_SCHEMA)
    assert [df.count() for df in net_reversals(none)] == [0, 0]
    stood, alone = net_reversals(spark.createDataFrame([_trip(1, 5.0)] * 3, RAW_SCHEMA))
    assert _totals(stood) == [(1, 5.0)] * 3 and alone.count() == 0
