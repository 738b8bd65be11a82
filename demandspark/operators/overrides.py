"""Final forecast: newest step-log run, recency-weighted combination,
planners' dated growth rules and parent-to-child demand transfers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import round_half_away, safe_div

FORECAST_KEYS = ["country_code", "category", "sub_category", "wh_code", "sku", "sku_tier", "fdate_"]
FORECAST_COLUMNS = [*FORECAST_KEYS, "wt_avail", "is_elastic", "asp", "promo_asp", "bau_asp", "future_asp",
                    "init_nor_fps", "elastic_factor", "init_corr_fps", "fps"]


def latest_run(log: DataFrame, as_of: dt.date, horizon_days: int = 2) -> DataFrame:
    """Every row of the newest run per (wh_code, sku, fdate_) within the horizon."""
    rows = log.where(F.col("fdate_").between(F.lit(as_of + dt.timedelta(days=1)),
                                             F.lit(as_of + dt.timedelta(days=horizon_days))))
    newest = F.max("updated_at").over(Window.partitionBy("wh_code", "sku", "fdate_"))
    return rows.withColumn("_newest", newest).where(F.col("updated_at") == F.col("_newest")).drop("_newest")


def weighted_forecast(rows: DataFrame) -> DataFrame:
    """One forecast per key: recency-weighted sums of the history days."""
    wt = F.col("wt")
    u = F.col("units_sold") - F.col("units_liq")
    return rows.groupBy(*FORECAST_KEYS).agg(
        round_half_away(F.sum(F.col("wt_avail") * wt), 4).alias("wt_avail"),
        round_half_away(F.avg("is_elastic"), 0).cast("int").alias("is_elastic"),
        round_half_away(safe_div(F.sum(u * F.col("init_asp") * wt), F.sum(u * wt)), 2).alias("asp"),
        round_half_away(F.avg("promo_asp"), 2).alias("promo_asp"),
        round_half_away(F.avg("bau_asp"), 2).alias("bau_asp"),
        round_half_away(F.avg("future_asp"), 2).alias("future_asp"),
        round_half_away(F.sum(F.col("nor_fps") * wt), 2).alias("init_nor_fps"),
        round_half_away(F.sum(F.col("elastic_factor") * wt), 4).alias("elastic_factor"),
        round_half_away(F.sum(F.col("corr_nor_fps") * wt), 2).alias("init_corr_fps"),
        round_half_away(F.sum(F.col("corr_els_fps") * wt), 2).alias("fps"))


def expand_dated_rules(rules: DataFrame, keys: list[str], value: str = "growth_factor",
                       horizon: tuple | None = None) -> DataFrame:
    """One row per key and day covered by a valid rule; highest rule_seq wins,
    ties to the larger value with NULL last.  Reversed or incomplete rules
    give no rows.  ``horizon`` (first and last day) leaves out all other days
    before they are expanded."""
    if horizon:
        first, last = (F.lit(day).cast("date") for day in horizon)
        rules = (rules.withColumn("start_date", F.when(F.col("start_date").isNotNull(), F.greatest("start_date", first)))
                 .withColumn("end_date", F.when(F.col("end_date").isNotNull(), F.least("end_date", last))))
    valid = rules.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                        & F.col("rule_seq").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    days = valid.withColumn("fdate_", F.explode(F.sequence("start_date", "end_date")))
    rank = F.struct(F.col("rule_seq"), F.col(value).isNotNull(), F.col(value))
    best = days.groupBy(*keys, "fdate_").agg(F.max_by(F.struct(F.col(value).alias("v"), F.col("rule_seq").alias("s")),
                                                      rank).alias("_w"))
    return best.select(*keys, "fdate_", F.col("_w")["v"].alias(value), F.col("_w")["s"].alias("rule_seq"))


def growth_overrides(forecast: DataFrame, sku_rules: DataFrame, category_rules: DataFrame,
                     horizon: tuple | None = None) -> DataFrame:
    """fps × warehouse-SKU factor × warehouse-category factor, 2 dp; absent factors are 1.

    ``horizon``: first and last day of the forecast, so that long rules are
    expanded for these days only.
    """
    g1 = expand_dated_rules(sku_rules, ["wh_code", "sku"], horizon=horizon).select("wh_code", "sku", "fdate_",
                                                                  F.col("growth_factor").alias("_g1"))
    trimmed = category_rules.withColumn("wh_code", F.trim("wh_code")).withColumn("category", F.trim("category"))
    g2 = expand_dated_rules(trimmed, ["wh_code", "category"], horizon=horizon).select("wh_code", "category", "fdate_",
                                                                     F.col("growth_factor").alias("_g2"))
    j = forecast.join(g1, ["wh_code", "sku", "fdate_"], "left").join(g2, ["wh_code", "category", "fdate_"], "left")
    gf1 = F.coalesce(F.col("_g1"), F.lit(1.0))
    gf2 = F.coalesce(F.col("_g2"), F.lit(1.0))
    return j.select(*[c for c in FORECAST_COLUMNS if c != "fps"],
                    round_half_away(F.col("fps") * gf1 * gf2, 2).alias("fps"), gf1.alias("gf1"), gf2.alias("gf2"))


def demand_transfer(forecast: DataFrame, mapping: DataFrame, horizon: tuple | None = None) -> DataFrame:
    """Move shares of a parent SKU's forecast to its children, one hop.

    Children receive round(fps·share, 2) as new rows copying the parent's
    columns with ``source_sku`` = parent; the parent keeps fps − Σ moved.
    Moved demand is not moved again, so the total is conserved.  A winning
    rule without a share moves nothing and adds no row.  ``horizon`` is as in
    ``growth_overrides``.
    """
    rules = expand_dated_rules(mapping, ["wh_code", "parent_sku", "child_sku"], "demand_shift_perc", horizon) \
        .where(F.col("demand_shift_perc").isNotNull()) \
        .select("wh_code", F.col("parent_sku").alias("sku"), "child_sku", "fdate_",
                F.col("demand_shift_perc").alias("share"))
    base = forecast.select(*FORECAST_COLUMNS)
    moves = base.join(rules, ["wh_code", "sku", "fdate_"], "inner") \
        .withColumn("moved", round_half_away(F.col("fps") * F.col("share"), 2))
    moved_total = moves.groupBy("wh_code", "sku", "fdate_").agg(F.sum("moved").alias("_moved"))
    parents = base.join(moved_total, ["wh_code", "sku", "fdate_"], "left") \
        .withColumn("fps", round_half_away(F.col("fps") - F.coalesce(F.col("_moved"), F.lit(0.0)), 2)) \
        .withColumn("source_sku", F.col("sku")).select(*FORECAST_COLUMNS, "source_sku")
    children = moves.select(*[c for c in FORECAST_COLUMNS if c not in ("sku", "fps")],
                            F.col("child_sku").alias("sku"), F.col("moved").alias("fps"),
                            F.col("sku").alias("source_sku")).select(*FORECAST_COLUMNS, "source_sku")
    return parents.unionByName(children)


def final_forecast(log: DataFrame, sku_rules: DataFrame, category_rules: DataFrame, mapping: DataFrame,
                   as_of: dt.date, horizon_days: int = 2) -> DataFrame:
    """Newest run → weighted forecast → growth rules → demand transfers."""
    combined = weighted_forecast(latest_run(log, as_of, horizon_days))
    days = as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=horizon_days)
    grown = growth_overrides(combined, sku_rules, category_rules, days)
    return demand_transfer(grown, mapping, days)
