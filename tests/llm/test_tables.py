import glob
import time

from pyspark.sql import functions as F

from tripmart.llm.tables import REMOVE_SHUFFLES, marked_likely, saved, saved_alone


def test_saved_tables_leave_no_shuffle_files_and_settings_as_they_were(spark):
    folders = [f.getPath() for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffles():
        return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*")}

    before, setting = shuffles(), spark.conf.get(REMOVE_SHUFFLES, None)
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get(REMOVE_SHUFFLES, None) == setting
    assert table.count() == 7


def test_marked_rows_hold_all_matches_and_few_others(spark):
    values = spark.range(0, 200_000, 10).select(F.xxhash64("id").alias("v"))
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("v"))
    marked = marked_likely(rows, values, "v")
    assert marked.count() == 200_000
    assert marked.where("id % 10 = 0 and _likely").count() == 20_000
    assert marked.where("id % 10 != 0 and _likely").count() < 9_000
    assert marked_likely(rows, values.where("false"), "v").where("_likely").count() == 0


def test_only_the_last_table_of_a_step_stays(spark, new_tables):
    first = saved(spark.range(10), "first")

    def doubled():
        inner = saved_alone(lambda: saved(first.selectExpr("id * 2 as id"), "innermost").where("id > 4"), "inner")
        return inner.unionByName(saved(first, "other"))

    assert saved_alone(doubled, "last").count() == 17
    assert first.count() == 10
    assert new_tables() == ["first", "last"]
