"""Formulas of the rule-based forecast steps on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandspark.operators import overrides, rule_forecast, weekday
from demandspark.sources.parameters import cast_sheet
from demandspark import schemas

D = dt.date(2024, 12, 20)


def test_availability_uplift_steps(spark):
    rows = spark.createDataFrame([("ae", "top", v) for v in (0.98, 0.97, 0.95, 0.5, None)],
                                 "country_code string, sku_tier string, wt_avail double")
    eq = spark.createDataFrame([("ae", "top", 0.0, 0.0, 0.0, 0.0, 0.0, -1.0, 0.9)],
                               "country_code string, sku_tier string, x6 double, x5 double, x4 double, x3 double, "
                               "x2 double, x double, a double")
    got = [r.fc for r in rule_forecast.availability_uplift(rows, eq).collect()]
    assert got[:4] == [0.0, 0.02, 0.01, pytest.approx(0.4)]
    assert got[4] is None


def test_baseline_example(spark):
    rows = spark.createDataFrame([(10, 2, 5.0, 1.0, 0.25, 1.2)],
                                 "units_sold int, units_liq int, asp double, liq_asp double, fc double, tf double")
    r = rule_forecast.baseline_demand(rows).first()
    assert (r.init_fps, r.nor_fps, r.init_asp) == (10.0, 12.0, 6.0)


def test_elasticity_examples(spark):
    rows = spark.createDataFrame([(10.0, f, 0.2, -0.1, 0.9, 1, 10.0) for f in (9.0, 11.0, 5.0)],
                                 "init_asp double, future_asp double, dc double, pc double, conv double, "
                                 "is_elastic int, nor_fps double")
    got = [r.elastic_factor for r in rule_forecast.price_elasticity(rows).collect()]
    assert got == [pytest.approx(1.18), pytest.approx(0.78), pytest.approx(1.4)]


def test_capping_example(spark):
    rows = spark.createDataFrame([("ae", "top", "W", "S", dt.date(2025, 1, 2), D - dt.timedelta(days=i), float(v),
                                   float(v)) for i, v in enumerate(range(10, 80, 10))],
                                 "country_code string, sku_tier string, wh_code string, sku string, fdate_ date, "
                                 "date_ date, nor_fps double, els_fps double")
    caps = spark.createDataFrame([], "country_code string, sku_tier string, lb double, ub double")
    out = rule_forecast.quantile_capping(rows, caps).orderBy("nor_fps").collect()
    assert (out[0].lb_nor, out[0].ub_nor) == (20.0, 60.0)
    assert [r.corr_nor_fps for r in out] == [20.0, 20.0, 30.0, 40.0, 50.0, 60.0, 60.0]


def test_recency_weight_example(spark):
    fdate = dt.date(2025, 1, 2)
    rows = spark.createDataFrame([("W", "S", fdate, 5, fdate - dt.timedelta(days=7 * i), i) for i in range(1, 8)],
                                 "wh_code string, sku string, fdate_ date, fdow int, date_ date, rnk int")
    got = [r.wt for r in rule_forecast.recency_weights(rows).orderBy("corr_rnk").collect()]
    assert got == [0.25, 0.2143, 0.1786, 0.1429, 0.1071, 0.0714, 0.0357]


def test_weighted_forecast_example(spark):
    wts = [0.25, 0.2143, 0.1786, 0.1429, 0.1071, 0.0714, 0.0357]
    capped = [20, 20, 30, 40, 50, 60, 60]
    rows = spark.createDataFrame(
        [("ae", "C", None, "W", "S", "top", dt.date(2025, 1, 2), w, float(c), 1, 0, 1.0, 1.0, 0.9, float(c), float(c),
          1.0, 1.0, 1.0, 1) for w, c in zip(wts, capped)],
        "country_code string, category string, sub_category string, wh_code string, sku string, sku_tier string, "
        "fdate_ date, wt double, corr_els_fps double, units_sold int, units_liq int, init_asp double, "
        "elastic_factor double, wt_avail double, nor_fps double, corr_nor_fps double, promo_asp double, "
        "bau_asp double, future_asp double, is_elastic int")
    r = overrides.weighted_forecast(rows).first()
    assert r.fps == 32.14


def test_demand_transfer_conserves(spark):
    cols = overrides.FORECAST_COLUMNS
    row = {c: None for c in cols}
    row.update(country_code="ae", category="C", wh_code="W", sku="P", sku_tier="top", fdate_=dt.date(2025, 1, 2),
               fps=100.0)
    schema = ("country_code string, category string, sub_category string, wh_code string, sku string, "
              "sku_tier string, fdate_ date, wt_avail double, is_elastic int, asp double, promo_asp double, "
              "bau_asp double, future_asp double, init_nor_fps double, elastic_factor double, "
              "init_corr_fps double, fps double")
    fc = spark.createDataFrame([tuple(row[c] for c in cols)], schema)
    mapping = spark.createDataFrame(
        [("W", "P", "C1", 0.2, dt.date(2025, 1, 1), dt.date(2025, 1, 5), 1),
         ("W", "P", "C2", 0.3, dt.date(2025, 1, 1), dt.date(2025, 1, 5), 1)],
        "wh_code string, parent_sku string, child_sku string, demand_shift_perc double, start_date date, "
        "end_date date, rule_seq int")
    out = {(r.sku, r.source_sku): r.fps for r in overrides.demand_transfer(fc, mapping).collect()}
    assert out == {("P", "P"): 50.0, ("C1", "P"): 20.0, ("C2", "P"): 30.0}


def test_growth_overrides_trim_and_default(spark):
    cols = overrides.FORECAST_COLUMNS
    schema = ("country_code string, category string, sub_category string, wh_code string, sku string, "
              "sku_tier string, fdate_ date, wt_avail double, is_elastic int, asp double, promo_asp double, "
              "bau_asp double, future_asp double, init_nor_fps double, elastic_factor double, "
              "init_corr_fps double, fps double")
    vals = dict.fromkeys(cols)
    vals.update(category="Fruit & Vegetables", wh_code="W", sku="S", fdate_=dt.date(2025, 1, 2), fps=10.0)
    fc = spark.createDataFrame([tuple(vals[c] for c in cols)], schema)
    sku_rules = spark.createDataFrame([("W", "S", dt.date(2025, 1, 1), dt.date(2025, 1, 3), 1.5, 1)],
                                      "wh_code string, sku string, start_date date, end_date date, "
                                      "growth_factor double, rule_seq int")
    cat_text = spark.createDataFrame([(" W ", " Fruit & Vegetables", "2025-01-02", "2025-01-02", "1.1", "1")],
                                     schemas.CATEGORY_GROWTH)
    r = overrides.growth_overrides(fc, sku_rules, cast_sheet(cat_text, "category_growth")).first()
    assert (r.gf1, r.gf2, r.fps) == (1.5, 1.1, 16.5)


def test_stockout_correction_example(spark):
    r = spark.range(1).select(weekday.stockout_correction(F.lit(100), F.lit(0.8)).alias("x")).first()
    assert r.x == 117.0


def test_parameter_casts(spark):
    rows = [("W", "S", "2025-13-01", "2025/01/04", "1,25", " 7 "), ("W", "S", "2025-01-02", "2025-01-03", " 1.30 ", "x"),
            ("W", "S", None, "2024-02-29", "", None)]
    got = [tuple(r) for r in cast_sheet(spark.createDataFrame(rows, schemas.SKU_GROWTH), "sku_growth").collect()]
    assert got[0][2:] == (None, None, None, 7)
    assert got[1][2:] == (dt.date(2025, 1, 2), dt.date(2025, 1, 3), 1.3, None)
    assert got[2][2:] == (None, dt.date(2024, 2, 29), None, None)


def test_sku_tier_examples(spark):
    from demandspark.operators import catalog
    rows = [("ae", f"S{i}", v) for i, v in enumerate([50, 30, 10, 6, 4])] + \
           [("sa", f"T{i}", v) for i, v in enumerate([70, 10, 10, 10])] + [("qa", "Z", 0)]
    base = spark.createDataFrame(rows, "country_code string, sku string, units_sold int")
    got = {(r.country_code, r.sku): r.sku_tier for r in catalog.sku_tiers(base).collect()}
    assert [got[("ae", f"S{i}")] for i in range(5)] == ["top", "top", "mid", "bottom", "bottom"]
    assert [got[("sa", f"T{i}")] for i in range(4)] == ["top", "bottom", "bottom", "bottom"]
    assert got[("qa", "Z")] == "bottom"
