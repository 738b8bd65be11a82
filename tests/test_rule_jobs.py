"""Jobs of the rule-based forecast: reference SQL, run logs, restarts, and what planners do with the forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandspark.plans import rule_jobs as jobs
from demandspark.plans import rule_sql

from conftest import assert_same_rows

NAMES = ["category_base", "category_availability", "weekday_profile", "weekday_normalization",
         "availability_uplift", "baseline_demand", "price_elasticity", "quantile_capping", "forecast_steps",
         "latest_run", "weighted_forecast", "growth_overrides", "demand_transfer", "final_forecast",
         "rule_forecast_accuracy", "replenishment_need", "unit_reconciliation"]
LOGGED = {"forecast_steps", "latest_run", "final_forecast"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        rows = getattr(jobs, name)(spark, folder)
        if name in LOGGED:
            rows = rows.drop("updated_at")
        assert_same_rows(rows, getattr(rule_sql, name.upper() + "_SQL"), folder)


def test_weekday_factors_are_one_on_the_same_weekday(spark, sf001):
    same = jobs.weekday_normalization(spark, sf001).where((F.col("fdow") == F.col("dow")) & F.col("tf_ds").isNotNull())
    assert same.count() > 0
    assert same.where(F.col("tf_ds") != 1.0).count() == 0


def test_demand_transfer_conserves_total(spark, sf001):
    run = jobs.RuleForecast(spark, sf001)
    before, after = (rows.agg(F.sum("fps")).first()[0] for rows in (run.grown(), run.transferred()))
    assert abs(before - after) < 1e-6


def test_units_of_the_last_days_are_those_of_the_whole_span(spark, sf001):
    orders, first = jobs.rf.OrderInputs.read(spark, sf001), jobs.AS_OF - dt.timedelta(days=2)
    last = jobs.rf.unit_sales(orders, first_day=first).collect()
    whole = jobs.rf.unit_sales(orders).where(F.col("date_") >= F.lit(first)).collect()
    assert last and sorted(map(str, last)) == sorted(map(str, whole))


def test_runs_stay_in_the_log_and_the_newest_counts(spark, sf001):
    first, second = (jobs.forecast_steps(spark, sf001).select("updated_at").distinct().first()[0] for _ in range(2))
    log = jobs.sinks.read_log(spark, jobs.log_path(spark, sf001, "forecast_steps"))
    assert {first, second} <= {r[0] for r in log.select("updated_at").distinct().collect()}
    newest = [r[0] for r in jobs.latest_run(spark, sf001).select("updated_at").distinct().collect()]
    assert len(newest) == 1 and newest[0] > second > first


def test_nightly_rerun_matches_apart_from_stamp(spark, sf001):
    a, b = (jobs.nightly_rule_forecast(spark, sf001).drop("updated_at") for _ in range(2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stopped_nightly_run_is_taken_up(spark, sf001, monkeypatch):
    folder = os.path.join(os.path.dirname(sf001), "sf0.001")
    spark.conf.set("spark.demandspark.run", "stopped-run")  # stage tables of its own
    try:
        with monkeypatch.context() as m:
            def stop(*args, **kwargs):
                raise RuntimeError("stopped")
            m.setattr(jobs.rf, "weekday_factors", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                jobs.nightly_rule_forecast(spark, folder)

        def rebuilt(*args, **kwargs):
            raise AssertionError("a finished stage was built again")
        monkeypatch.setattr(jobs.rf, "unit_sales", rebuilt)
        monkeypatch.setattr(jobs.rf, "category_base", rebuilt)
        assert jobs.nightly_rule_forecast(spark, folder).count() > 0
    finally:
        spark.conf.unset("spark.demandspark.run")
