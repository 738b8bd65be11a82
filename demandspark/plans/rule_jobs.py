"""Jobs of the rule-based forecast that need the planners' parameter tables.

Each function takes (spark, tables_dir).  Runs of the step log and of the
forecast log stay in the shared work folder, one folder for each set of
tables, whatever files these hold at the time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.functions import SNAPSHOT_OFFSETS, local_time
from demandspark.operators import availability, catalog, overrides, rule_forecast, sales, weekday
from demandspark.plans import rule_forecast as rf
from demandspark.session import RUN_NAMESPACE_CONF, stage_path
from demandspark.sources import sinks
from demandspark.sources.tables import read_table

AS_OF = rf.AS_OF
#: The newest day whose two forecast days have both passed by AS_OF.
SCORED_AS_OF = AS_OF - dt.timedelta(days=3)
PAIR = ["country_code", "wh_code", "sku"]


def log_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder of the run logs for the tables at ``tables_dir``."""
    source = hashlib.sha1(f"{tables_dir.rstrip('/')}|{spark.conf.get(RUN_NAMESPACE_CONF, '')}".encode("utf-8"))
    return stage_path(spark, "logs", source.hexdigest()[:20], *parts)


class RuleForecast:
    """The forecast made on the morning of ``as_of``, step by step.  Every step is
    computed when it is first asked for; those used more than once are written."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF):
        self.spark, self.tables_dir, self.as_of = spark, tables_dir, as_of
        self.mapping = read_table(spark, tables_dir, "category_mapping")
        self.params = rf.RuleParameters.read(spark, tables_dir)

    def _written(self, rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        return sinks.replace_table(rows, rf.table_stage(self.spark, self.tables_dir, self.as_of.isoformat(), name),
                                   partition_by)

    @cached_property
    def units(self) -> DataFrame:
        return self._written(rf.unit_sales(rf.OrderInputs.read(self.spark, self.tables_dir), self.as_of), "unit_sales")

    @cached_property
    def category_base(self) -> DataFrame:
        snapshots = read_table(self.spark, self.tables_dir, "stock_snapshots")
        facts = self._written(rf.forecast_base(snapshots, self.units, self.as_of), "forecast_base", "date_")
        rows = rf.category_base_rows(facts, self.mapping, as_of=self.as_of)
        subcategories = catalog.primary_subcategory(self.params.product_categories)
        return self._written(rf.category_base(rows, subcategories, self.as_of), "category_base", "date_")

    @cached_property
    def availability(self) -> DataFrame:
        return weekday.category_availability(self.category_base, self.params.sku_weights, self.as_of)

    @cached_property
    def category_orders(self) -> DataFrame:
        return rf.category_orders_from_units(self.units, self.mapping, as_of=self.as_of)

    @cached_property
    def weekday_factors(self) -> DataFrame:
        factors = rf.weekday_factors(self.category_orders, self.category_base, self.params.sku_weights, self.as_of)
        return self._written(factors, "weekday_normalization")

    @cached_property
    def steps(self) -> DataFrame:
        return rule_forecast.step_rows(self.category_base, self.weekday_factors, self.params.step_tables(), self.as_of)

    def log_steps(self) -> DataFrame:
        """Append the steps to the step log as a run of this moment; returns the run."""
        return sinks.append_run(self.steps.select(*rule_forecast.STEP_COLUMNS),
                                log_path(self.spark, self.tables_dir, "forecast_steps"), dt.datetime.now(), "fdate_")

    def step_log(self) -> DataFrame:
        """Every run of the step log, the newest of which is this forecast's."""
        self.log_steps()
        return sinks.read_log(self.spark, log_path(self.spark, self.tables_dir, "forecast_steps"))

    @property
    def days(self) -> tuple[dt.date, dt.date]:
        return self.as_of + dt.timedelta(days=1), self.as_of + dt.timedelta(days=2)

    def combined(self) -> DataFrame:
        return overrides.weighted_forecast(self.steps)

    def grown(self) -> DataFrame:
        return overrides.growth_overrides(self.combined(), self.params.sku_growth, self.params.category_growth,
                                          self.days)

    def transferred(self) -> DataFrame:
        return overrides.demand_transfer(self.grown(), self.params.demand_mapping, self.days)


def category_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ninety days of daily facts of the category, with tier and sub-category."""
    return RuleForecast(spark, tables_dir).category_base


def category_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted availability of the category per warehouse and market."""
    return RuleForecast(spark, tables_dir).availability


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-out-corrected orders on the latest dates of each weekday."""
    run = RuleForecast(spark, tables_dir)
    return rf.weekday_profile(run.category_orders, run.availability)


def weekday_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratios between the weekdays' demand."""
    return RuleForecast(spark, tables_dir).weekday_factors


def availability_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each history day would have sold more at full availability."""
    run = RuleForecast(spark, tables_dir)
    history = rule_forecast.availability_uplift(rule_forecast.history_days(run.category_base), run.params.equations)
    return history.select("country_code", "wh_code", "sku", "date_", "sku_tier", "wt_avail", "init_fc", "fc")


def baseline_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net price that each history day suggests for each forecast day."""
    return RuleForecast(spark, tables_dir).steps.select("wh_code", "sku", "fdate_", "date_", "fc", "tf", "init_fps",
                                                        "nor_fps", "init_asp")


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline units adjusted for the price expected on the forecast day."""
    return RuleForecast(spark, tables_dir).steps.select("wh_code", "sku", "fdate_", "date_", "bau_asp", "promo_asp",
                                                        "future_asp", "is_elastic", "dc", "pc", "elastic_factor",
                                                        "els_fps")


def quantile_capping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History days' forecasts held within the percentiles of their tier."""
    return RuleForecast(spark, tables_dir).steps.select("wh_code", "sku", "fdate_", "date_", "lb_nor", "ub_nor",
                                                        "corr_nor_fps", "lb_els", "ub_els", "corr_els_fps")


def forecast_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run appended to the step log; returns that run's rows."""
    return RuleForecast(spark, tables_dir).log_steps()


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run's rows in the step log for each warehouse, SKU and forecast day."""
    return overrides.latest_run(RuleForecast(spark, tables_dir).step_log(), AS_OF).select(
        "wh_code", "sku", "fdate_", "date_", "updated_at", "corr_els_fps", "wt")


def weighted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History days combined into one forecast per warehouse, SKU and day."""
    return RuleForecast(spark, tables_dir).combined()


def growth_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined forecast after the planners' growth rules."""
    return RuleForecast(spark, tables_dir).grown()


def demand_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grown forecast after demand has moved from parent to child SKUs."""
    return RuleForecast(spark, tables_dir).transferred()


def final_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final forecast from the step log, appended to the forecast log; returns that run's rows."""
    run = RuleForecast(spark, tables_dir)
    forecast = rf.final_forecast(run.step_log(), run.params, AS_OF)
    return sinks.append_run(forecast, log_path(spark, tables_dir, "final_forecast"), dt.datetime.now(), "fdate_")


def nightly_rule_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run, from orders and stock to both logs."""
    return rf.nightly_run(spark, read_table(spark, tables_dir, "stock_snapshots"),
                          rf.OrderInputs.read(spark, tables_dir), read_table(spark, tables_dir, "category_mapping"),
                          rf.RuleParameters.read(spark, tables_dir), rf.table_stage(spark, tables_dir, "nightly"),
                          AS_OF, logs_path=log_path(spark, tables_dir))


# ---------------------------------------------------------------- what planners do with the forecast

def rule_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast of SCORED_AS_OF beside the units really sold on its two days."""
    run = RuleForecast(spark, tables_dir, SCORED_AS_OF)
    forecast = run.transferred().groupBy(*PAIR, "fdate_").agg(F.sum("fps").alias("fps"))
    first, last = run.days
    units = rf.unit_sales(rf.OrderInputs.read(spark, tables_dir), last + dt.timedelta(days=1), first)
    sold = sales.daily_sales_by_promo(units)
    sold = sold.select("wh_code", "sku", F.col("date_").alias("fdate_"),
                       (F.col("units_sold") - F.col("units_liq")).alias("units"))
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    return (forecast.join(sold, ["wh_code", "sku", "fdate_"], "left")
            .join(catalog.primary_subcategory(run.params.product_categories), ["country_code", "sku"], "left")
            .select(*PAIR, "fdate_", "sub_category", "fps", units.alias("units"), (F.col("fps") - units).alias("error")))


def replenishment_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each warehouse must reorder to meet the forecast of the next two forecast days."""
    forecast = RuleForecast(spark, tables_dir).transferred().groupBy(*PAIR).agg(F.sum("fps").alias("fps"))
    local = local_time(F.col("recorded_at"), F.col("country_code"), SNAPSHOT_OFFSETS)
    # The newest count; of several at one moment the lowest.
    newest = F.max(F.struct("recorded_at", (-F.col("stock_net")).alias("owed")))
    stock = (read_table(spark, tables_dir, "stock_snapshots")
             .where(F.col("stock_net").isNotNull() & (F.to_date(local) < F.lit(AS_OF)))
             .groupBy(*PAIR).agg(F.greatest(-newest["owed"], F.lit(0)).alias("stock")))
    on_hand = F.coalesce("stock", F.lit(0)).cast("bigint")
    need = F.when(F.col("fps").isNotNull(), F.greatest(F.col("fps") - on_hand, F.lit(0.0)))
    return forecast.join(stock, PAIR, "left").select(*PAIR, "fps", on_hand.alias("stock"), need.alias("need"))


def unit_reconciliation(spark: SparkSession, tables_dir: str, days: int = 120) -> DataFrame:
    """Ordered units per market and day by what became of them on the way to the daily facts."""
    first, last = AS_OF - dt.timedelta(days=days), AS_OF - dt.timedelta(days=1)
    o = rf.OrderInputs.read(spark, tables_dir)
    orders = sales.local_orders(o.headers, first, last)
    delivered = orders.where(F.col("status") == sales.DELIVERED)
    located = sales.geocode_orders(delivered, o.addresses).select("order_id", F.lit(True).alias("located"))
    zones = rf.zoned_orders(o, AS_OF, first).groupBy("order_id").agg(F.collect_set("wh_code").alias("warehouses"))
    units = (o.items.select("order_id", "item_nr", "sku", "cancel_reason_code").dropDuplicates(["item_nr"])
             .join(orders.select("order_id", "country_code", "status", F.to_date("local_ts").alias("date_")), "order_id")
             .join(located, "order_id", "left").join(zones, "order_id", "left"))
    # The daily facts have a row for every day with a stock count among the recent ones.
    recent = availability.recent_snapshots(read_table(spark, tables_dir, "stock_snapshots"), AS_OF,
                                           blackout=rf.SNAPSHOT_BLACKOUT)
    stocked = (recent.groupBy("country_code", "date_", "sku").agg(F.collect_set("wh_code").alias("stocked")))
    early = (F.when(F.col("status").isNull() | (F.col("status") != sales.DELIVERED), "not_delivered")
             .when(F.col("cancel_reason_code").isNotNull(), "cancelled")
             .when(F.col("located").isNull(), "no_location")
             .when(F.col("warehouses").isNull(), "outside_zones")
             .when(F.col("date_").between(*rf.SNAPSHOT_BLACKOUT), "blackout"))
    # Equal units are counted before they meet the stock facts, so a product that everyone buys stays small.
    counted = (units.withColumn("early", early)
               .withColumn("sku", F.when(F.col("early").isNull(), F.col("sku")))
               .withColumn("warehouses", F.when(F.col("early").isNull(), F.array_sort("warehouses")))
               .groupBy("country_code", "date_", "sku", "warehouses", "early").agg(F.count(F.lit(1)).alias("n")))
    in_stock = F.coalesce(F.arrays_overlap("warehouses", "stocked"), F.lit(False))
    outcome = F.coalesce("early", F.when(in_stock, "counted").otherwise("no_stock"))
    return (counted.join(stocked, ["country_code", "date_", "sku"], "left")
            .groupBy("country_code", "date_", outcome.alias("outcome")).agg(F.sum("n").alias("units")))
