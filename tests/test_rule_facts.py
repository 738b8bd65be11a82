"""Order, stock and category facts of the rule-based forecast against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandspark.operators import geo, overrides, sales
from demandspark.plans import rule_forecast as rf

from conftest import assert_same_rows

NAMES = ["order_zone_assignment", "unit_sales", "warehouse_hour_weights", "weighted_availability",
         "daily_sales_by_promo", "daily_orders", "forecast_base", "daily_stock", "daily_units_price",
         "daily_model_base", "sku_tiers", "category_orders", "recency_weights", "parameter_load",
         "expand_dated_rules", "zone_coverage", "promo_lift"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    job = getattr(rf, name + "_job")
    sql = getattr(rf, name.upper() + "_SQL")
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_address_key_split(spark):
    df = spark.createDataFrame([("A7-2",), ("A7",), ("A7-2-3",), ("-x",), ("",), (None,), ("B1-",)], "address_key string")
    got = [tuple(r) for r in df.select(*sales.split_address_key()).collect()]
    assert got == [("A7", 2), ("A7", None), ("A7", None), ("", None), ("", None), (None, None), ("B1", None)]


def test_point_in_polygon_holes_edges_and_pieces(spark):
    polys = spark.createDataFrame([
        ("W1", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"),
        ("W2", "MULTIPOLYGON(((10 0, 11 0, 11 1, 10 1, 10 0)), ((12 0, 13 0, 13 1, 12 1, 12 0)))"),
        ("W3", "POLYGON((3 3, 6 3, 6 6, 3 6, 3 3))"),
        ("W4", "POLYGON((20 0, 22 2, 24 0, 24 4, 20 4, 20 0))")], "wh_code string, polygon string")
    pts = spark.createDataFrame([
        (1, 0.5, 0.5), (2, 1.5, 1.5), (3, 4.0, 2.0), (4, 10.5, 0.5), (5, 11.5, 0.5), (6, 12.5, 0.5),
        (7, 3.5, 3.5), (8, 22.0, 1.0), (9, 22.0, 3.0), (10, 1.0, 1.5)], "id int, lng double, lat double")
    got = sorted((r.id, r.wh_code) for r in geo.assign_points(pts, polys, cell_size=0.5).collect())
    assert got == [(1, "W1"), (4, "W2"), (6, "W2"), (7, "W1"), (7, "W3"), (9, "W4")]


def test_misc_parsing(spark):
    # made-up item payloads for the test
    rows = [('{"promo_code":"LIQ_A","promo_support":"2.5"}',), ('{"promo_code":"X","promo_support":1}',),
            ('{"promo_code":"Y","promo_sup',), ("{}",), (None,), ('{"promo_code":null,"promo_support":"abc"}',)]
    df = spark.createDataFrame(rows, "misc string")
    got = [tuple(r) for r in df.select(*sales.parse_misc()).collect()]
    assert got == [("liq_a", 2.5), ("x", 1.0), (None, None), (None, None), (None, None), (None, None)]


def test_expand_rules_example(spark):
    rules = spark.createDataFrame([
        ("W", "S", dt.date(2025, 1, 1), dt.date(2025, 1, 3), 1.1, 1),
        ("W", "S", dt.date(2025, 1, 3), dt.date(2025, 1, 4), 1.5, 2),
        ("W", "S", dt.date(2025, 1, 9), dt.date(2025, 1, 8), 9.9, 3)],
        "wh_code string, sku string, start_date date, end_date date, growth_factor double, rule_seq int")
    got = [(r.fdate_.day, r.growth_factor) for r in
           overrides.expand_dated_rules(rules, ["wh_code", "sku"]).orderBy("fdate_").collect()]
    assert got == [(1, 1.1), (2, 1.1), (3, 1.5), (4, 1.5)]


def test_forecast_base_refresh_replaces(spark, sf001):
    a = rf.forecast_base_job(spark, sf001).count()
    b = rf.forecast_base_job(spark, sf001).count()
    assert a == b and a > 0


def test_unit_sales_keys_unique(spark, sf001):
    u = rf.unit_sales_job(spark, sf001)
    assert u.groupBy("wh_code", "item_nr").count().where(F.col("count") > 1).count() == 0
