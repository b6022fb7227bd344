"""Records that come into the bronze price table."""

from pyspark.sql import functions as F

from pricelake.functions import row_hashes
from pricelake.plans import bronze
from pricelake.sources.feed import BRONZE_PRICE_COLUMNS, RECORD_COLUMNS

# Stations and times are made up for the test.
ROWS = [(f"Tue Jan 06 2026 {h:02}:00:00 GMT+0000 (Greenwich Mean Time)", f"node{k}", flag) for k in range(4) for h in range(12) for flag in ("TRUE", "true")]


def _feed(spark, rows):
    given = spark.createDataFrame(rows, "forecourt_update_timestamp string, node_id string, temporary_closure string")
    return given.select("*", *[F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS if c not in given.columns])


def test_new_records_come_once_and_by_station(spark):
    first = bronze.prices_raw(_feed(spark, ROWS[:10]))
    known = first.select(bronze.origin().alias(bronze.ORIGIN), row_hashes(BRONZE_PRICE_COLUMNS).alias("record"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        new = bronze.new_records(_feed(spark, ROWS), known).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((r.forecourt_id, r.entry_timestamp.hour) for r in new) == [(f"node{k}", h) for k in range(4) for h in range(12) if k or h > 4]
    assert len({(r.forecourt_id, r.task) for r in new}) == 4  # each station's records lie in one task


def test_unreadable_times_and_missing_values_are_told_apart(spark):
    rows = [("never", "a", None), ("never", "a", None), ("never", None, "true"), (None, "a", "true")]
    none = spark.createDataFrame([], f"{bronze.ORIGIN} long, record struct<first: long, second: long>")
    new = bronze.new_records(_feed(spark, rows), none)
    assert sorted(map(repr, new.collect())) == sorted(map(repr, bronze.prices_raw(_feed(spark, rows)).collect()))
