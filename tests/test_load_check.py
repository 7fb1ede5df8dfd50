from tripmart.jobs import layers
from tripmart.sources.files import data_files


def test_a_load_from_several_files_leaves_one_file_a_day(spark, small_dir, tmp_path, monkeypatch):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    trips.repartition(4).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    wh = layers.fresh_warehouse(spark)
    monkeypatch.setattr(layers, "fresh_warehouse", lambda spark: wh)
    assert layers.detail_row_count(spark, str(tmp_path)).first()["row_count"] == spark.table(wh.detail).count() > 0
    files = data_files(spark, wh.detail).groupBy("pickup_date").count()
    assert files.where("count > 1").isEmpty()
