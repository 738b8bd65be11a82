"""Hourly zone features against reference SQL and hand-built cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandspark.operators import hourly as ops
from demandspark.operators import hourly_model
from demandspark.plans import hourly

from conftest import assert_same_rows

CASES = [
    (hourly.orders_in_range, hourly.ORDERS_IN_RANGE_SQL),
    (hourly.hourly_orders, hourly.HOURLY_ORDERS_SQL),
    (hourly.hourly_features, hourly.HOURLY_FEATURES_SQL),
    (hourly.zone_hour_weights, hourly.ZONE_HOUR_WEIGHTS_SQL),
    (hourly.avg_availability, hourly.AVG_AVAILABILITY_SQL),
    (hourly.availability_matrix, hourly.AVAILABILITY_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_dense_grid_keeps_totals_and_ends_with_zero(spark):
    rows = [("W1", "Z1", dt.datetime(2024, 12, 1, 0, 10)), ("W1", "Z1", dt.datetime(2024, 12, 1, 2, 0)),
            ("W1", "Z1", dt.datetime(2024, 12, 1, 2, 59)), ("W2", None, dt.datetime(2024, 12, 1, 1, 0)),
            ("W1", "Z1", dt.datetime(2024, 12, 2, 0, 0))]
    zs = spark.createDataFrame(rows, "wh_id string, geo_id string, order_created_ts timestamp_ntz")
    out = ops.hourly_features(zs, dt.date(2024, 12, 1), dt.date(2024, 12, 2)).orderBy("local_date", "local_hour")
    got = out.collect()
    assert len(got) == 25
    assert [r.order_count for r in got[:4]] == [1, 0, 2, 0]
    assert got[-1].order_count == 0
    assert [r.order_count_lag_1 for r in got[:4]] == [0, 1, 0, 2]
    assert got[3].order_count_lag_3 == 1 and got[0].order_count_lag_3 == 0
    assert sum(r.order_count for r in got) == 3


def test_hour_weights_sum_to_one(spark, sf001):
    w = hourly.zone_hour_weights(spark, sf001)
    bad = (w.groupBy("platform", "wh_id", "geo_id").agg(F.sum("hour_weight").alias("s"))
           .where(F.col("s").isNotNull() & (F.abs(F.col("s") - 1) > 1e-9)).count())
    assert bad == 0


def test_plan_has_no_python_udf_or_cartesian(spark, sf001):
    plan = hourly.hourly_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = hourly.hourly_orders(spark, sf001).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        inside = hourly.orders_in_range(spark, sf001).count()
        after = hourly.hourly_orders(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(before) == sorted(after)
    assert inside == hourly.orders_in_range(spark, sf001).count()


def test_next_hour_forecast_beats_the_mean_and_never_looks_ahead(spark):
    # Made up for the test: zone A's orders follow the hour of day, zone B only begins in the last week.
    first, day = dt.date(2024, 12, 10), dt.date(2024, 12, 1)
    def rows(extra):
        a = [("W", "A", dt.datetime.combine(day + dt.timedelta(d), dt.time(h)), None) for d in range(12) for h in range(24)
             for _ in range(h)]
        b = [("W", "B", dt.datetime(2024, 12, 12, 20), None)] * extra
        df = spark.createDataFrame(a + b, "wh_id string, geo_id string, order_created_ts timestamp_ntz, order_id string")
        feats = ops.hourly_features(df, day, dt.date(2024, 12, 13), inclusive_end=False)
        return {tuple(r)[:4]: (r.order_count, r.predicted) for r in hourly_model.forecast_next_hour(feats, first).collect()}
    few, many = rows(1), rows(40)
    assert len(few) == 2 * 3 * 24 and all(p >= 0 for _, p in few.values())
    mean = sum(range(24)) / 24 / 2
    assert sum((n - p) ** 2 for n, p in few.values()) < 0.5 * sum((n - mean) ** 2 for n, _ in few.values())
    until = lambda r: {k: p for k, (_, p) in r.items() if (k[2], k[3]) <= (dt.date(2024, 12, 12), 20)}
    assert until(few) == until(many)
