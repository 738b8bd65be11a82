"""Rule-based daily forecast steps: one audit row per warehouse, SKU, forecast
day and history day.

History days are the latest available days of each SKU; every history day is
repeated for each forecast day, corrected for stock-outs (availability
uplift), normalised to the forecast weekday, adjusted for the expected price
(elasticity), capped into tier percentiles and weighted by recency.  All
per-SKU partitions hold a handful of rows (seven history days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import round_half_away

HISTORY_BLACKOUT_RANGES = ((dt.date(2024, 11, 1), dt.date(2024, 11, 30)),)
HISTORY_BLACKOUT_DATES = (dt.date(2025, 5, 10), dt.date(2025, 5, 11), dt.date(2025, 6, 5), dt.date(2025, 6, 6),
                          dt.date(2025, 6, 7))
# Uplift steps at high availability: above 0.97 no uplift, above 0.95 two
# percent; a negative polynomial value is replaced by one percent.
UPLIFT_FULL_AVAIL, UPLIFT_HIGH_AVAIL = 0.97, 0.95
UPLIFT_HIGH, UPLIFT_FLOOR = 0.02, 0.01
TF_CAP = 2.5
MIN_CONVERSION = 0.8
ELASTIC_BOUND = 0.4
DEFAULT_CAPS = (0.25, 0.75)
OFF_WEEKDAY_PENALTY = 30


def history_days(base: DataFrame, depth: int = 7, markets=("ae", "sa"),
                 blackout_ranges=HISTORY_BLACKOUT_RANGES, blackout_dates=HISTORY_BLACKOUT_DATES) -> DataFrame:
    """The ``depth`` latest available, non-blackout days per (wh_code, sku), with rank ``rnk``."""
    rows = base.where(F.col("country_code").isin(*markets) & (F.col("wt_avail") > 0))
    for lo, hi in blackout_ranges:
        rows = rows.where(~F.col("date_").between(F.lit(lo), F.lit(hi)))
    if blackout_dates:
        rows = rows.where(~F.col("date_").isin(*[F.lit(d) for d in blackout_dates]))
    w = Window.partitionBy("wh_code", "sku").orderBy(F.col("date_").desc())
    return rows.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= depth)


def forecast_horizon(history: DataFrame, as_of: dt.date, days: int = 2) -> DataFrame:
    """Each history row repeated for forecast days as_of + 1 … as_of + days (fdow Sunday 1)."""
    fdates = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=days)))
    return history.withColumn("fdate_", F.explode(fdates)).withColumn("fdow", F.dayofweek("fdate_"))


def availability_uplift(history: DataFrame, equations: DataFrame) -> DataFrame:
    """Adds ``init_fc`` (degree-6 polynomial of wt_avail for the market and tier)
    and the stepped uplift ``fc``."""
    eq = equations.select("country_code", "sku_tier", "x6", "x5", "x4", "x3", "x2", "x", "a")
    # one row per market and tier
    j = history.join(F.broadcast(eq), ["country_code", "sku_tier"], "left")
    v = F.col("wt_avail")
    poly = (F.col("x6") * F.pow(v, 6) + F.col("x5") * F.pow(v, 5) + F.col("x4") * F.pow(v, 4)
            + F.col("x3") * F.pow(v, 3) + F.col("x2") * F.pow(v, 2) + F.col("x") * v + F.col("a"))
    fc = (F.when(v > UPLIFT_FULL_AVAIL, F.lit(0.0)).when(v > UPLIFT_HIGH_AVAIL, F.lit(UPLIFT_HIGH))
          .when(F.col("init_fc") < 0, F.lit(UPLIFT_FLOOR)).otherwise(F.col("init_fc")))
    return j.withColumn("init_fc", poly).withColumn("fc", fc).drop("x6", "x5", "x4", "x3", "x2", "x", "a")


def weekday_factor(rows: DataFrame, factors: DataFrame, default: float | None = None) -> DataFrame:
    """Adds ``tf``: warehouse factor, else country factor, capped at 2.5 (no floor).

    Without a factor the day's forecast is NULL and its weight is not
    redistributed; ``default`` fills such gaps instead when given.
    """
    f = factors.select("country_code", "category", "wh_code", "fdow", "dow",
                       F.coalesce(F.col("tf_ds"), F.col("tf_cc")).alias("_tf"))
    j = rows.withColumn("dow", F.dayofweek("date_")).join(
        f, ["country_code", "category", "wh_code", "fdow", "dow"], "left")
    tf = F.col("_tf") if default is None else F.coalesce(F.col("_tf"), F.lit(float(default)))
    return j.withColumn("_tf", tf) \
        .withColumn("tf", F.when(F.col("_tf") >= TF_CAP, F.lit(TF_CAP)).otherwise(F.col("_tf"))).drop("_tf")


def baseline_demand(rows: DataFrame) -> DataFrame:
    """init_fps, nor_fps (from unrounded inputs) and net selling price init_asp, 2 dp."""
    u = F.col("units_sold") - F.col("units_liq")
    grow = u * (F.lit(1.0) + F.col("fc"))
    net = (F.col("units_sold") * F.col("asp") - F.col("units_liq") * F.col("liq_asp")) / u
    return rows.select("*", round_half_away(grow, 2).alias("init_fps"),
                       round_half_away(grow * F.col("tf"), 2).alias("nor_fps"),
                       F.when(u == 0, F.lit(0.0)).otherwise(round_half_away(net, 2)).alias("init_asp"))


def price_signals(rows: DataFrame, promo_prices: DataFrame, regular_prices: DataFrame, elasticity: DataFrame,
                  conversion: DataFrame) -> DataFrame:
    """Adds bau_asp, promo_asp, future_asp, dc, pc, conv and is_elastic."""
    promo = promo_prices.select("country_code", "wh_code", "sku", F.col("dt").alias("fdate_"),
                                F.coalesce("sale_promo_price", "promo_price").alias("promo_asp"))
    bau = regular_prices.select("country_code", "wh_code", "sku", F.col("final_price").alias("bau_asp"))
    els = elasticity.select("country_code", "wh_code", "sku", F.col("weekday").alias("_dayclass"),
                            F.col("demand_change").alias("_dc"), F.col("price_change").alias("_pc")).distinct()
    conv = conversion.select("country_code", "wh_code", "sku", F.col("conv").alias("_conv"))
    dayclass = F.when(F.dayofweek("date_").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    j = (rows.join(promo, ["country_code", "wh_code", "sku", "fdate_"], "left")
         .join(bau, ["country_code", "wh_code", "sku"], "left")
         .withColumn("_dayclass", dayclass)
         .join(els, ["country_code", "wh_code", "sku", "_dayclass"], "left")
         .join(conv, ["country_code", "wh_code", "sku"], "left"))
    dc = F.coalesce(F.col("_dc"), F.lit(0.0))
    pc = F.coalesce(F.col("_pc"), F.lit(0.0))
    return j.select(*[c for c in j.columns if not c.startswith("_")],
                    F.coalesce("promo_asp", "bau_asp", "asp").alias("future_asp"), dc.alias("dc"), pc.alias("pc"),
                    F.coalesce(F.col("_conv"), F.lit(MIN_CONVERSION)).alias("conv"),
                    F.when(dc * pc < 0, F.lit(1)).otherwise(F.lit(0)).alias("is_elastic"))


def price_elasticity(rows: DataFrame) -> DataFrame:
    """elastic_factor = 1 + bounded price effect; els_fps applies it to elastic SKUs."""
    r1 = F.when(F.col("init_asp") == 0, F.lit(0.0)).otherwise(F.col("future_asp") / F.col("init_asp") - 1)
    r2 = F.when(F.col("pc") == 0, F.lit(0.0)).otherwise(F.col("dc") / F.col("pc"))
    c = F.greatest(F.col("conv"), F.lit(MIN_CONVERSION))
    rr = r1 * r2
    effect = F.when(rr < 0, rr * (F.lit(2.0) - c)).otherwise(rr * c)
    bounded = F.when(effect > ELASTIC_BOUND, F.lit(ELASTIC_BOUND)) \
        .when(effect < -ELASTIC_BOUND, F.lit(-ELASTIC_BOUND)).otherwise(effect)
    factor = F.lit(1.0) + bounded
    els = F.when(F.col("is_elastic") == 1, round_half_away(factor * F.col("nor_fps"), 2)).otherwise(F.col("nor_fps"))
    return rows.withColumn("elastic_factor", factor).withColumn("els_fps", els)


def _percentile(sorted_vals: Column, p: Column) -> Column:
    """Sorted element at 1-based max(1, ceil(p·n/100)) for an integer percent p."""
    n = F.size(sorted_vals)
    pos = F.greatest(F.lit(1), F.floor((p * n + 99) / 100).cast("int"))
    return F.when(n > 0, F.element_at(sorted_vals, pos))


def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(x.isNull(), F.lit(None)).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def quantile_capping(rows: DataFrame, cappings: DataFrame) -> DataFrame:
    """Per (wh_code, sku, fdate_): tier percentile bounds of nor_fps and els_fps,
    and each value clamped into them."""
    caps = cappings.select("country_code", "sku_tier", F.col("lb").alias("_lb"), F.col("ub").alias("_ub"))
    # one row per market and tier
    j = rows.join(F.broadcast(caps), ["country_code", "sku_tier"], "left")
    lbp = round_half_away(F.coalesce(F.col("_lb"), F.lit(DEFAULT_CAPS[0])) * 100, 0).cast("int")
    ubp = round_half_away(F.coalesce(F.col("_ub"), F.lit(DEFAULT_CAPS[1])) * 100, 0).cast("int")
    w = Window.partitionBy("wh_code", "sku", "fdate_")
    nor = F.array_sort(F.collect_list("nor_fps").over(w))
    els = F.array_sort(F.collect_list("els_fps").over(w))
    j = j.select("*", _percentile(nor, lbp).alias("lb_nor"), _percentile(nor, ubp).alias("ub_nor"),
                 _percentile(els, lbp).alias("lb_els"), _percentile(els, ubp).alias("ub_els"))
    return (j.withColumn("corr_nor_fps", _clamp(F.col("nor_fps"), F.col("lb_nor"), F.col("ub_nor")))
            .withColumn("corr_els_fps", _clamp(F.col("els_fps"), F.col("lb_els"), F.col("ub_els")))
            .drop("_lb", "_ub"))


def recency_weights(rows: DataFrame) -> DataFrame:
    """corr_rnk favours recent days on the forecast weekday; wt = (max − rank + 1)/Σrank, 4 dp."""
    same_day = F.dayofweek("date_") == F.dayofweek("fdate_")
    rnk2 = F.when(same_day, F.col("rnk")).otherwise(F.col("rnk") + OFF_WEEKDAY_PENALTY)
    w = Window.partitionBy("wh_code", "sku", "fdow").orderBy("_rnk2")
    whole = Window.partitionBy("wh_code", "sku", "fdow")
    ranked = rows.withColumn("_rnk2", rnk2).withColumn("corr_rnk", F.rank().over(w))
    wt = (F.max("corr_rnk").over(whole) - F.col("corr_rnk") + 1) / F.sum("corr_rnk").over(whole)
    return ranked.withColumn("wt", round_half_away(wt, 4)).drop("_rnk2")


STEP_COLUMNS = ["country_code", "category", "sub_category", "wh_code", "sku", "sku_tier", "fdate_", "date_", "tf",
                "corr_rnk", "wt", "units_sold", "units_liq", "wt_avail", "init_fps", "init_asp", "nor_fps",
                "lb_nor", "ub_nor", "corr_nor_fps", "bau_asp", "promo_asp", "future_asp", "is_elastic", "dc", "pc",
                "elastic_factor", "els_fps", "lb_els", "ub_els", "corr_els_fps"]


def step_rows(base: DataFrame, factors: DataFrame, params: dict[str, DataFrame], as_of: dt.date,
              horizon_days: int = 2) -> DataFrame:
    """Every intermediate column of the forecast steps for one run.

    ``params`` holds the typed tables equations, cappings, promo_prices,
    regular_prices, elasticity and conversion.
    """
    hist = history_days(base)
    rows = forecast_horizon(availability_uplift(hist, params["equations"]), as_of, horizon_days)
    rows = baseline_demand(weekday_factor(rows, factors))
    rows = price_signals(rows, params["promo_prices"], params["regular_prices"], params["elasticity"],
                         params["conversion"])
    rows = quantile_capping(price_elasticity(rows), params["cappings"])
    return recency_weights(rows)


def forecast_steps(base: DataFrame, factors: DataFrame, params: dict[str, DataFrame], as_of: dt.date,
                   horizon_days: int = 2) -> DataFrame:
    """The audit rows of one run (without ``updated_at``)."""
    return step_rows(base, factors, params, as_of, horizon_days).select(*STEP_COLUMNS)
