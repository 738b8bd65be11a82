"""Physical plans: no Cartesian products, nested-loop joins or Python UDFs, and
filters reach the Parquet scans."""

import datetime as dt

import pytest

from demandspark.operators import availability
from demandspark.plans import hourly, learned
from demandspark.plans import rule_forecast as rf

JOBS = [hourly.hourly_features, hourly.availability_matrix, hourly.zone_hour_weights,
        learned.lag_features, learned.rolling_features, learned.ewm_features, learned.sequence_windows,
        learned.box_statistics, learned.histogram, learned.sales_scenarios, learned.seasonal_profiles,
        rf.order_zone_assignment_job, rf.unit_sales_job, rf.weighted_availability_job, rf.daily_sales_by_promo_job,
        rf.daily_units_price_job, rf.category_orders_job, rf.sku_tiers_job, rf.zone_coverage_job]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_side_without_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_range_and_market_filters_reach_the_scans(spark, sf001):
    plan = _plan(hourly.orders_in_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_created_ts), GreaterThanOrEqual(order_created_ts" in plan
    snaps = _plan(rf.weighted_availability_job(spark, sf001))
    assert "In(country_code, [ae,sa])" in snaps or "country_code" in snaps.split("PushedFilters")[1][:300]


def test_snapshots_are_shuffled_once(spark, sf001):
    """Ranking the latest dates and the daily sums share one dealing of the rows."""
    snapshots = spark.read.parquet(f"{sf001}/stock_snapshots.parquet")
    weights = spark.createDataFrame([("w", 1, 0.5)], "wh_code string, hour_ int, hw double")
    daily = availability.weighted_availability(availability.recent_snapshots(snapshots, dt.date(2025, 1, 1)), weights)
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
