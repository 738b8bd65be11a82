"""Streaming jobs: final results equal the batch counts, and a stop and
restart neither loses nor double-counts rows."""

import os
import tempfile

from pyspark.sql import functions as F

from demandspark.sources.tables import read_table
from demandspark.streaming import jobs, orders

from conftest import assert_same_rows


def test_streams_match_batch_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(jobs.streaming_hourly_orders(spark, folder), jobs.STREAMING_HOURLY_ORDERS_SQL, folder)
        assert_same_rows(jobs.streaming_daily_units(spark, folder), jobs.STREAMING_DAILY_UNITS_SQL, folder)


def test_restart_neither_loses_nor_double_counts(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "src")
    zs = read_table(spark, sf001, "zone_sales").withColumn("_part", F.abs(F.xxhash64("order_created_ts")) % 4)
    for part in range(2):
        zs.where(F.col("_part") == part).drop("_part").write.mode("overwrite").parquet(os.path.join(src, f"p{part}"))
    pattern = os.path.join(src, "p*")
    sink, cp = os.path.join(work, "sink"), os.path.join(work, "cp")
    q = orders.start_hourly_orders(spark, pattern, sink, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    for part in range(2, 4):
        zs.where(F.col("_part") == part).drop("_part").write.mode("overwrite").parquet(os.path.join(src, f"p{part}"))
    q = orders.start_hourly_orders(spark, pattern, sink, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    got = orders.hourly_orders_result(spark, sink)
    total = got.agg(F.sum("order_count")).first()[0]
    expected = zs.where(F.col("wh_id").isNotNull() & F.col("geo_id").isNotNull()).count()
    assert total == expected
    assert got.groupBy("wh_id", "geo_id", "window_start").count().where("count > 1").count() == 0


def test_daily_units_restart_counts_each_unit_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "items")
    items = read_table(spark, sf001, "order_items")
    headers = read_table(spark, sf001, "order_headers")
    # every part repeats a slice of the items, so copies arrive in different batches
    for part in range(3):
        items.where(F.abs(F.xxhash64("item_nr")) % 3 != part).write.mode("overwrite") \
            .parquet(os.path.join(src, f"p{part}"))
    sink, cp = os.path.join(work, "sink"), os.path.join(work, "cp")
    pattern = os.path.join(src, "p*")
    q = orders.start_daily_units(spark, pattern, headers, sink, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    q = orders.start_daily_units(spark, pattern, headers, sink, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in orders.daily_units_result(spark, sink).collect())
    want = sorted(tuple(r) for r in orders.daily_unit_counts(items, headers).collect())
    assert got == want and len(got) > 0


def test_jobs_go_on_when_files_arrive_and_follow_changed_headers(spark, sf001, tmp_path):
    folder = str(tmp_path)
    sales, items, headers = (read_table(spark, sf001, n) for n in ("zone_sales", "order_items", "order_headers"))
    half = lambda df, key, part: df.where(F.abs(F.xxhash64(key)) % 2 == part).coalesce(1)
    half(sales, "order_created_ts", 0).write.parquet(f"{folder}/zone_sales.parquet")
    items.coalesce(1).write.parquet(f"{folder}/order_items.parquet")
    half(headers, "order_id", 0).write.parquet(f"{folder}/order_headers.parquet")
    count = lambda: jobs.streaming_hourly_orders(spark, folder).agg(F.sum("order_count")).first()[0]
    units = lambda: sorted(map(tuple, jobs.streaming_daily_units(spark, folder).collect()))
    whole = sales.where("wh_id is not null and geo_id is not null")
    assert count() == half(whole, "order_created_ts", 0).count()
    assert units() == sorted(map(tuple, orders.daily_unit_counts(items, half(headers, "order_id", 0)).collect()))

    source = f"{folder}/zone_sales.parquet"
    before = jobs.stream_dir(spark, "hourly_orders", source)
    half(sales, "order_created_ts", 1).write.mode("append").parquet(source)
    half(headers, "order_id", 1).write.mode("append").parquet(f"{folder}/order_headers.parquet")
    assert count() == whole.count() and jobs.stream_dir(spark, "hourly_orders", source) == before
    batches = spark.read.parquet(f"{before}/sink/batch=*").groupBy("_batch").count().collect()
    assert len(batches) == 2
    assert units() == sorted(map(tuple, orders.daily_unit_counts(items, headers).collect()))

    half(sales, "order_created_ts", 0).write.mode("overwrite").parquet(source)
    assert count() == half(whole, "order_created_ts", 0).count() and jobs.stream_dir(spark, "hourly_orders", source) != before
