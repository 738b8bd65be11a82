"""Weekday normalisation: stock-out-corrected category orders per weekday and
the weekday-to-weekday demand ratios built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import ntz, round_half_away, safe_div

LOST_DEMAND = 0.85


def category_orders(units: DataFrame, category_skus: DataFrame, category: str) -> DataFrame:
    """Distinct orders with the category per (country, wh, date) beside the
    country-wide distinct count for that category and date (an order in two
    warehouses counts once).  dow has Sunday 1 … Saturday 7."""
    u = units.join(category_skus, ["country_code", "sku"], "left_semi") \
        .select("country_code", "wh_code", "date_", "order_nr")
    ds = (u.distinct().groupBy("country_code", "wh_code", "date_").agg(F.count(F.lit(1)).alias("cat_ds_orders")))
    cc = (u.select("country_code", "date_", "order_nr").distinct()
          .groupBy("country_code", "date_").agg(F.count(F.lit(1)).alias("cc_orders")))
    return (ds.join(cc, ["country_code", "date_"], "inner")
            .select("country_code", F.lit(category).alias("category"), "wh_code", "date_",
                    F.dayofweek("date_").alias("dow"), "cc_orders", "cat_ds_orders"))


def category_availability(base: DataFrame, sku_weights: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """SKU-weighted availability of the category per warehouse and across the country, 4 dp.

    A NULL availability with a known weight still adds the weight to the
    divisor.  Warehouse sums come from one aggregate; country sums from a
    window over those (few) warehouse rows.
    """
    rows = base.where(F.col("date_").between(F.lit(as_of - dt.timedelta(days=days)),
                                             F.lit(as_of - dt.timedelta(days=1))))
    weights = sku_weights.select("country_code", "wh_code", "sku", F.col("weights").alias("sw"))
    j = rows.join(weights, ["country_code", "wh_code", "sku"], "left")
    ds = j.groupBy("country_code", "wh_code", "category", "date_").agg(
        F.sum(F.col("wt_avail") * F.col("sw")).alias("num"), F.sum("sw").alias("den"))
    w = Window.partitionBy("country_code", "category", "date_")
    return ds.select("country_code", "wh_code", "category", "date_",
                     round_half_away(safe_div(F.col("num"), F.col("den")), 4).alias("ds_wt_avail"),
                     round_half_away(safe_div(F.sum("num").over(w), F.sum("den").over(w)), 4).alias("cc_wt_avail"))


def stockout_correction(orders, avail):
    """Orders scaled up for lost demand at partial availability, whole numbers."""
    return round_half_away(orders * (F.lit(1.0) + F.lit(LOST_DEMAND) * (F.lit(1.0) - avail)), 0)


def weekday_profile(cat_orders: DataFrame, cat_avail: DataFrame, blackout_ranges, latest: int = 4) -> DataFrame:
    """Corrected orders summed and averaged over the ``latest`` dates of each weekday."""
    j = cat_orders.join(cat_avail.select("country_code", "category", "wh_code", "date_", "ds_wt_avail",
                                         "cc_wt_avail"), ["country_code", "category", "wh_code", "date_"], "left")
    for lo, hi in blackout_ranges:
        j = j.where(~F.col("date_").between(F.lit(lo), F.lit(hi)))
    j = j.select("*", stockout_correction(F.col("cat_ds_orders"), F.col("ds_wt_avail")).alias("corr_ds"),
                 stockout_correction(F.col("cc_orders"), F.col("cc_wt_avail")).alias("corr_cc"))
    w = Window.partitionBy("country_code", "category", "dow", "wh_code").orderBy(F.col("date_").desc())
    kept = j.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= latest)
    return kept.groupBy("country_code", "wh_code", "category", "dow").agg(
        F.sum("corr_cc").alias("t_cc_carts"), round_half_away(F.avg("corr_cc"), 0).alias("a_cc_carts"),
        F.sum("corr_ds").alias("t_ds_carts"), round_half_away(F.avg("corr_ds"), 0).alias("a_ds_carts"))


def weekday_normalization(profile: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ratios of each forecast weekday's orders to each history weekday's,
    at warehouse (``_ds``) and country (``_cc``) level, 2 dp."""
    keys = ["country_code", "category", "wh_code"]
    f = profile.select(*keys, F.col("dow").alias("fdow"), F.col("t_ds_carts").alias("ft_ds"),
                       F.col("t_cc_carts").alias("ft_cc"), F.col("a_ds_carts").alias("fa_ds"),
                       F.col("a_cc_carts").alias("fa_cc"))
    d = profile.select(*keys, "dow", F.col("t_ds_carts").alias("dt_ds"), F.col("t_cc_carts").alias("dt_cc"),
                       F.col("a_ds_carts").alias("da_ds"), F.col("a_cc_carts").alias("da_cc"))
    grid = f.withColumn("dow", F.explode(F.sequence(F.lit(1), F.lit(7))))
    j = grid.join(d, [*keys, "dow"], "left")

    def r(a, b):
        return round_half_away(safe_div(F.col(a), F.col(b)), 2)

    return j.select("country_code", "category", "fdow", "dow", "wh_code", "ft_ds", "dt_ds", "ft_cc", "dt_cc",
                    "fa_ds", "da_ds", "fa_cc", "da_cc", r("ft_ds", "dt_ds").alias("tf_ds"),
                    r("fa_ds", "da_ds").alias("af_ds"), r("ft_cc", "dt_cc").alias("tf_cc"),
                    r("fa_cc", "da_cc").alias("af_cc"), ntz(run_ts).alias("updated_at"))
