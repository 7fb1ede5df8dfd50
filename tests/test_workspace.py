from pyspark.sql import functions as F

from tripmart.workspace import by_day, checkpoint_root, materialize


def test_a_write_by_day_leaves_one_file_for_a_small_day(spark, tmp_path):
    rows = spark.range(0, 6000, numPartitions=24).select((F.col("id") % 30).alias("pickup_date"), "id")
    by_day(rows).write.partitionBy("pickup_date").parquet(f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/*/part-*"))) == 30


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    assert checkpoint_root(spark)
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    saved = materialize(df)
    assert sorted(r.x for r in saved.collect()) == [2 * i for i in range(100)]
