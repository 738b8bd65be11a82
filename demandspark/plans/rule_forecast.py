"""Rule-based daily forecast jobs: daily facts from orders and stock, the
category base, weekday factors, the step log and the final forecast.

The DataFrame-level builders take every input as a DataFrame; the jobs at the
bottom read the order and stock tables of a folder.  Stages of the nightly
run are written as tables under the shared work folder, which both cuts the
lineage between stages and lets a restarted run skip finished stages.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.functions import ntz

from demandspark.operators import availability, catalog, overrides, rule_forecast, sales, weekday
from demandspark.session import input_key, stage_path
from demandspark.sources import sinks
from demandspark.sources.parameters import cast_sheet, planner_sheet
from demandspark.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
#: How a run's time is written in the names of its folders.
RUN_STAMP = "%Y%m%dT%H%M%S"
CATEGORY = "Fruit & Vegetables"
HISTORY_START = dt.date(2024, 1, 1)
ZONE_DAYS = 125
SNAPSHOT_BLACKOUT = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))
BASE_BLACKOUT_DATES = (dt.date(2025, 3, 29), dt.date(2025, 3, 30), dt.date(2025, 3, 31))
TIER_BLACKOUT = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))
PROFILE_BLACKOUT = ((dt.date(2025, 2, 28), dt.date(2025, 3, 9)), (dt.date(2025, 3, 29), dt.date(2025, 3, 31)))


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """Run timestamp used when a caller gives none: the start of ``as_of``,
    so rebuilding a day's tables reproduces them exactly."""
    return dt.datetime.combine(as_of, dt.time())


@dataclass
class OrderInputs:
    """The order-side input tables."""
    headers: DataFrame
    items: DataFrame
    addresses: DataFrame
    polygons: DataFrame
    promotions: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "OrderInputs":
        return cls(read_table(spark, tables_dir, "order_headers"), read_table(spark, tables_dir, "order_items"),
                   read_table(spark, tables_dir, "addresses"), read_table(spark, tables_dir, "delivery_polygons"),
                   read_table(spark, tables_dir, "promotions"))


@dataclass
class RuleParameters:
    """Typed parameter and lookup tables of the rule-based forecast."""
    equations: DataFrame
    cappings: DataFrame
    sku_growth: DataFrame
    category_growth: DataFrame
    demand_mapping: DataFrame
    sku_weights: DataFrame
    elasticity: DataFrame
    regular_prices: DataFrame
    promo_prices: DataFrame
    conversion: DataFrame
    product_categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "RuleParameters":
        """The parameter tables of a folder; copies of a row count once."""
        lines = read_table(spark, tables_dir, "planner_sheets")
        key = ["country_code", "wh_code", "sku"]
        pairs = read_table(spark, tables_dir, "pair_parameters").dropDuplicates(key)
        changes = [F.struct(F.lit(day).alias("weekday"), F.col(f"{day}_demand_change").alias("demand_change"),
                            F.col(f"{day}_price_change").alias("price_change")) for day in ("weekday", "weekend")]
        return cls(
            equations=planner_sheet(lines, "equations", ("country_code", "sku_tier")),
            cappings=planner_sheet(lines, "cappings", ("country_code", "sku_tier")),
            sku_growth=cast_sheet(read_table(spark, tables_dir, "sku_growth"), "sku_growth"),
            category_growth=planner_sheet(lines, "category_growth"),
            demand_mapping=planner_sheet(lines, "demand_mapping"),
            sku_weights=pairs.select(*key, "weights"),
            elasticity=pairs.select(*key, F.inline(F.array(*changes))),
            regular_prices=pairs.select(*key, "final_price"),
            promo_prices=read_table(spark, tables_dir, "promo_prices").dropDuplicates([*key, "dt"]),
            conversion=pairs.select(*key, "conv"),
            product_categories=read_table(spark, tables_dir, "product_categories"))

    def step_tables(self) -> dict[str, DataFrame]:
        return {"equations": self.equations, "cappings": self.cappings, "promo_prices": self.promo_prices,
                "regular_prices": self.regular_prices, "elasticity": self.elasticity,
                "conversion": self.conversion}


# ---------------------------------------------------------------- facts

def zoned_orders(o: OrderInputs, as_of: dt.date, first_day: dt.date, markets=sales.MARKETS) -> DataFrame:
    orders = sales.valid_orders(o.headers, as_of, first_day, markets)
    return sales.zone_orders(orders, o.addresses, o.polygons)


def unit_sales(o: OrderInputs, as_of: dt.date = AS_OF, first_day: dt.date | None = None) -> DataFrame:
    """Units sold from ``first_day`` (ZONE_DAYS before ``as_of`` if not given) up to the day before ``as_of``."""
    zoned = zoned_orders(o, as_of, first_day or as_of - dt.timedelta(days=ZONE_DAYS))
    return sales.unit_sales(zoned, o.items, o.promotions)


def weighted_availability(snapshots: DataFrame, units: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    hw = sales.warehouse_hour_weights(units, as_of)
    recent = availability.recent_snapshots(snapshots, as_of, blackout=SNAPSHOT_BLACKOUT)
    return availability.weighted_availability(recent, hw)


def forecast_base(snapshots: DataFrame, units: DataFrame, as_of: dt.date = AS_OF,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily facts per (date_, country_code, wh_code, sku): availability keys drive,
    sales and orders default to 0, prices stay NULL without units."""
    run_ts = run_ts or default_run_ts(as_of)
    avail = weighted_availability(snapshots, units, as_of)
    by_promo = sales.daily_sales_by_promo(units)
    orders = sales.daily_orders(units)
    j = avail.join(by_promo, ["wh_code", "date_", "sku"], "left").join(orders, ["wh_code", "date_"], "left")
    z = F.lit(0).cast("bigint")
    return j.select("date_", "country_code", "wh_code", "sku", "wt_o_avail", "wt_b_avail", "wt_e_avail",
                    F.coalesce("units_sold", z).alias("units_sold"), "asp",
                    F.coalesce("units_liq", z).alias("units_liq"), "liq_asp",
                    F.coalesce("units_promo", z).alias("units_promo"), "promo_asp",
                    F.coalesce("units_event", z).alias("units_event"), "event_asp",
                    F.coalesce("tot_orders", z).alias("tot_orders"),
                    ntz(run_ts).alias("updated_at"))


def daily_model_base(snapshots: DataFrame, o: OrderInputs, mapping: DataFrame, market: str,
                     as_of: dt.date = AS_OF, history_start: dt.date = HISTORY_START,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Long-history stock, units, price and category for one market."""
    run_ts = run_ts or default_run_ts(as_of)
    stock = availability.daily_stock(snapshots, market, as_of, history_start)
    zoned = zoned_orders(o, as_of, history_start, (market,))
    units = sales.daily_units_price(zoned, o.items).select(
        "wh_code", "sku", "date_", F.col("units_sold").alias("_u"), F.col("asp").alias("_asp"))
    j = stock.join(units, ["wh_code", "sku", "date_"], "left")
    j = catalog.attach_category(j, mapping)
    return j.select("country_code", "wh_code", "sku", "category", "date_", "is_available", "tot_available",
                    F.coalesce(F.col("_u"), F.lit(0).cast("bigint")).alias("units_sold"),
                    F.coalesce("_asp", "asp").alias("avg_selling_price"),
                    ntz(run_ts).alias("last_updated_at"))


# ---------------------------------------------------------------- category base

def category_base_rows(fb: DataFrame, mapping: DataFrame, category: str = CATEGORY, as_of: dt.date = AS_OF,
                       days: int = 90, blackout_dates=BASE_BLACKOUT_DATES, markets=sales.MARKETS) -> DataFrame:
    """Forecast-base rows of the category's SKUs over the last ``days`` days."""
    skus = catalog.skus_in_category(mapping, category)
    rows = fb.where(F.col("country_code").isin(*markets)
                    & F.col("date_").between(F.lit(as_of - dt.timedelta(days=days)),
                                             F.lit(as_of - dt.timedelta(days=1)))
                    & ~F.col("date_").isin(*[F.lit(d) for d in blackout_dates]))
    rows = rows.join(skus, ["country_code", "sku"], "left_semi")
    zero = F.lit(0.0)
    return rows.select("country_code", "date_", "wh_code", "sku", F.lit(category).alias("category"),
                       "units_sold", "units_liq", "units_event", F.coalesce("asp", zero).alias("asp"),
                       F.coalesce("liq_asp", zero).alias("liq_asp"), F.coalesce("event_asp", zero).alias("event_asp"),
                       F.col("wt_b_avail").alias("wt_avail"), "tot_orders")


def sku_tiers(base_rows: DataFrame) -> DataFrame:
    rows = base_rows.where(~F.col("date_").between(F.lit(TIER_BLACKOUT[0]), F.lit(TIER_BLACKOUT[1])))
    return catalog.sku_tiers(rows)


CATEGORY_BASE_COLUMNS = ["country_code", "date_", "wh_code", "sku", "sku_tier", "category", "sub_category",
                         "units_sold", "units_liq", "units_event", "asp", "liq_asp", "event_asp", "wt_avail",
                         "tot_orders", "updated_at"]


def category_base(base_rows: DataFrame, subcategories: DataFrame, as_of: dt.date = AS_OF,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or default_run_ts(as_of)
    tiers = sku_tiers(base_rows).select("country_code", "sku", "sku_tier")
    j = base_rows.join(tiers, ["country_code", "sku"], "left").join(subcategories, ["country_code", "sku"], "left")
    return (j.withColumn("sku_tier", F.coalesce("sku_tier", F.lit("bottom")))
            .withColumn("updated_at", ntz(run_ts))
            .select(*CATEGORY_BASE_COLUMNS).distinct())


# ---------------------------------------------------------------- weekday factors

def category_orders(o: OrderInputs, mapping: DataFrame, category: str = CATEGORY, as_of: dt.date = AS_OF,
                    days: int = 80) -> DataFrame:
    zoned = zoned_orders(o, as_of, as_of - dt.timedelta(days=days))
    units = o.items.where(F.col("cancel_reason_code").isNull()).select("order_id", "sku")
    lines = zoned.join(units, "order_id", "inner").select(
        "country_code", "wh_code", F.to_date("local_ts").alias("date_"), "order_nr", "sku")
    return weekday.category_orders(lines, catalog.skus_in_category(mapping, category), category)


def category_orders_from_units(units: DataFrame, mapping: DataFrame, category: str = CATEGORY,
                               as_of: dt.date = AS_OF, days: int = 80) -> DataFrame:
    """Category orders from already computed unit sales (whose look-back covers ``days``)."""
    lines = units.where(F.col("date_") >= F.lit(as_of - dt.timedelta(days=days))) \
        .select("country_code", "wh_code", "date_", "order_nr", "sku")
    return weekday.category_orders(lines, catalog.skus_in_category(mapping, category), category)


def weekday_profile(cat_orders: DataFrame, cat_avail: DataFrame) -> DataFrame:
    return weekday.weekday_profile(cat_orders, cat_avail, PROFILE_BLACKOUT)


def weekday_factors(cat_orders: DataFrame, cat_base: DataFrame, sku_weights: DataFrame, as_of: dt.date = AS_OF,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or default_run_ts(as_of)
    avail = weekday.category_availability(cat_base, sku_weights, as_of)
    return weekday.weekday_normalization(weekday_profile(cat_orders, avail), run_ts)


# ---------------------------------------------------------------- steps and final forecast

def final_forecast(log: DataFrame, params: RuleParameters, as_of: dt.date = AS_OF,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    out = overrides.final_forecast(log, params.sku_growth, params.category_growth, params.demand_mapping, as_of)
    return out.withColumn("updated_at", ntz(run_ts or default_run_ts(as_of)))


def nightly_run(spark: SparkSession, snapshots: DataFrame, o: OrderInputs, mapping: DataFrame,
                params: RuleParameters, work_path: str, as_of: dt.date = AS_OF,
                run_ts: dt.datetime | None = None, logs_path: str | None = None) -> DataFrame:
    """The scheduled run in dependency order, every stage written as a table.

    Refreshed tables: daily facts (partitioned by date_), category base and
    weekday factors.  Logs: one step run and one forecast run per call, both
    stamped ``run_ts``, under ``logs_path`` if it is given.  A stage whose output for this run already exists is
    read instead of recomputed.  Without ``run_ts`` an unfinished run for the
    same day is taken up at its first unfinished stage; if there is none, a new
    run begins now.
    """
    runs, last_stage = os.path.join(work_path, "runs", as_of.isoformat()), "final_forecast"
    if run_ts is None:
        open_runs = [s for s in sinks.folder_names(spark, runs)
                     if not sinks.is_finished(spark, os.path.join(runs, s, last_stage))]
        run_ts = (dt.datetime.strptime(open_runs[-1], RUN_STAMP) if open_runs
                  else dt.datetime.now().replace(microsecond=0))
    done = os.path.join(runs, run_ts.strftime(RUN_STAMP))

    def stage(name: str, build, partition_by: str | None = None):
        marker = os.path.join(done, name)
        path = os.path.join(work_path, "tables", name)
        if sinks.is_finished(spark, marker):
            return sinks.read_table_at(spark, path)
        out = sinks.replace_table(build(), path, partition_by)
        sinks.mark_finished(spark, marker)
        return out

    units = stage("unit_sales", lambda: unit_sales(o, as_of))
    fb = stage("forecast_base", lambda: forecast_base(snapshots, units, as_of, run_ts), "date_")
    rows = category_base_rows(fb, mapping, CATEGORY, as_of)
    subcats = catalog.primary_subcategory(params.product_categories)
    cb = stage("category_base", lambda: category_base(rows, subcats, as_of, run_ts), "date_")
    cat_orders = category_orders_from_units(units, mapping, CATEGORY, as_of)
    factors = stage("weekday_normalization", lambda: weekday_factors(cat_orders, cb, params.sku_weights, as_of,
                                                                     run_ts))
    logs_path = logs_path or os.path.join(work_path, "logs")
    step_log, forecast_log = os.path.join(logs_path, "forecast_steps"), os.path.join(logs_path, "final_forecast")
    steps_marker = os.path.join(done, "forecast_steps")
    if not sinks.is_finished(spark, steps_marker):
        steps = rule_forecast.forecast_steps(cb, factors, params.step_tables(), as_of)
        sinks.append_run(steps, step_log, run_ts, "fdate_")
        sinks.mark_finished(spark, steps_marker)
    final_marker = os.path.join(done, last_stage)
    if not sinks.is_finished(spark, final_marker):
        log = sinks.read_log(spark, step_log)
        final = overrides.final_forecast(log, params.sku_growth, params.category_growth, params.demand_mapping,
                                         as_of)
        sinks.append_run(final, forecast_log, run_ts, "fdate_")
        sinks.mark_finished(spark, final_marker)
    forecasts = sinks.read_log(spark, forecast_log).where(F.col("updated_at") == ntz(run_ts))
    return forecasts.select(*overrides.FORECAST_COLUMNS, "source_sku", "updated_at")


# ---------------------------------------------------------------- jobs over a table folder

def table_stage(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Stage folder of a job over ``tables_dir``, keyed by its input files and the code."""
    return stage_path(spark, *parts, input_key(spark, tables_dir))


def _orders(spark, tables_dir) -> OrderInputs:
    return OrderInputs.read(spark, tables_dir)


def order_zone_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders of the last 125 days with every warehouse whose zone contains them."""
    o = _orders(spark, tables_dir)
    return sales.order_zone_assignment(zoned_orders(o, AS_OF, AS_OF - dt.timedelta(days=ZONE_DAYS)))


def unit_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold units with warehouse, local time, price and promotion flags."""
    return unit_sales(_orders(spark, tables_dir), AS_OF)


def warehouse_hour_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local-hour share of each warehouse's distinct orders over 30 days."""
    return sales.warehouse_hour_weights(unit_sales_job(spark, tables_dir), AS_OF).select("wh_code", "hour_",
                                                                                          "orders", "hw")


def weighted_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-weighted in-stock share per warehouse, SKU and local day."""
    snaps = read_table(spark, tables_dir, "stock_snapshots")
    return weighted_availability(snaps, unit_sales_job(spark, tables_dir), AS_OF)


def daily_sales_by_promo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and prices per warehouse, day and SKU by promotion type."""
    return sales.daily_sales_by_promo(unit_sales_job(spark, tables_dir))


def daily_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid orders per warehouse and local day."""
    return sales.daily_orders(unit_sales_job(spark, tables_dir))


def forecast_base_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly daily facts, written as a table partitioned by date_ and read back.

    The unit sales feed three rollups, so they are written once as a stage
    table instead of being recomputed for each.
    """
    snaps = read_table(spark, tables_dir, "stock_snapshots")
    units = sinks.replace_table(unit_sales_job(spark, tables_dir), table_stage(spark, tables_dir, "unit_sales"),
                                None)
    fb = forecast_base(snaps, units, AS_OF)
    return sinks.replace_table(fb, table_stage(spark, tables_dir, "forecast_base"),
                               "date_", ["wh_code", "sku"])


def daily_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stock rollup over the long history for both markets."""
    snaps = read_table(spark, tables_dir, "stock_snapshots")
    return availability.daily_stock(snaps, sales.MARKETS, AS_OF, HISTORY_START)


def daily_units_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units and average price over the long history for both markets."""
    o = _orders(spark, tables_dir)
    return sales.daily_units_price(zoned_orders(o, AS_OF, HISTORY_START), o.items)


def daily_model_base_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model base table, one full-refresh table per market; returns both markets."""
    snaps = read_table(spark, tables_dir, "stock_snapshots")
    o = _orders(spark, tables_dir)
    mapping = read_table(spark, tables_dir, "category_mapping")
    out = None
    for market in sales.MARKETS:
        table = sinks.replace_table(daily_model_base(snaps, o, mapping, market),
                                    table_stage(spark, tables_dir, f"daily_model_base_{market}"), "date_")
        out = table if out is None else out.unionByName(table)
    return out


def _base_rows(spark, tables_dir) -> DataFrame:
    snaps = read_table(spark, tables_dir, "stock_snapshots")
    fb = forecast_base(snaps, unit_sales_job(spark, tables_dir), AS_OF)
    return category_base_rows(fb, read_table(spark, tables_dir, "category_mapping"))


def sku_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top, mid and bottom SKUs of the category by cumulative share of units."""
    return sku_tiers(_base_rows(spark, tables_dir))


def category_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category orders per warehouse and day beside the country count."""
    return category_orders(_orders(spark, tables_dir), read_table(spark, tables_dir, "category_mapping"))


def recency_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency weights of each history day for each forecast day."""
    rows = rule_forecast.forecast_horizon(rule_forecast.history_days(_base_rows(spark, tables_dir)), AS_OF)
    return rule_forecast.recency_weights(rows).select("wh_code", "sku", "fdate_", "date_", "corr_rnk", "wt")


def parameter_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planners' SKU growth sheet read as text, cast to typed columns and written
    as the typed table (replaced on each load)."""
    typed = cast_sheet(read_table(spark, tables_dir, "sku_growth"), "sku_growth")
    return sinks.replace_table(typed, table_stage(spark, tables_dir, "parameters", "sku_growth"), None)


def expand_dated_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth rules expanded to one value per warehouse, SKU and day."""
    typed = cast_sheet(read_table(spark, tables_dir, "sku_growth"), "sku_growth")
    return overrides.expand_dated_rules(typed, ["wh_code", "sku"])


def zone_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of geocoded delivered orders that fall outside every delivery zone, and overlaps."""
    o = _orders(spark, tables_dir)
    orders = sales.valid_orders(o.headers, AS_OF, AS_OF - dt.timedelta(days=ZONE_DAYS))
    points = sales.geocode_orders(orders, o.addresses)
    return sales.zone_coverage(points, sales.zone_orders(orders, o.addresses, o.polygons))


def promo_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-promotion versus regular-day units per warehouse and SKU."""
    return sales.promo_lift(sales.daily_sales_by_promo(unit_sales_job(spark, tables_dir)))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return, for the comparison tests.  ``_r`` is the same
# half-away-from-zero rounding the jobs use.

def _r(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5 + 1e-9) / {scale})"


_ASOF = "DATE '2025-01-01'"
_RUN_TS = "TIMESTAMP '2025-01-01 00:00:00'"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(replace({col}, '_', ' ')), ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')")


def _zoned_sql(first_day: str, markets: str = "'ae', 'sa'") -> str:
    """CTEs ending in ``zoned(order_id, order_nr, country_code, local_ts, wh_code)``."""
    return f"""o AS (
  SELECT DISTINCT order_id, order_nr, country_code,
         created_at + CASE country_code WHEN 'ae' THEN INTERVAL 4 HOUR WHEN 'sa' THEN INTERVAL 3 HOUR END AS local_ts,
         CASE WHEN strpos(address_key, '-') > 0 THEN split_part(address_key, '-', 1) ELSE address_key END AS address_code,
         CASE WHEN strpos(address_key, '-') > 0
                   AND regexp_full_match(substr(address_key, strpos(address_key, '-') + 1), '[0-9]+')
              THEN TRY_CAST(substr(address_key, strpos(address_key, '-') + 1) AS BIGINT) END AS address_version
  FROM order_headers WHERE status = 'delivered' AND country_code IN ({markets})),
o2 AS (SELECT * FROM o WHERE CAST(local_ts AS DATE) BETWEEN {first_day} AND {_ASOF} - 1),
pts AS (SELECT DISTINCT o2.order_id, o2.order_nr, o2.country_code, o2.local_ts, a.lat, a.lng
        FROM o2 JOIN addresses a ON a.address_code = o2.address_code AND a.address_version = o2.address_version
        WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL),
zp AS (SELECT DISTINCT wh_code, polygon FROM delivery_polygons WHERE is_beta = 0),
zj AS (SELECT wh_code, upper(trim(polygon)) LIKE 'MULTIPOLYGON%' AS multi,
              regexp_replace(regexp_replace(regexp_replace(
                regexp_replace(trim(polygon), '^[A-Za-z]+\\s*', ''),
                '(-?[0-9.]+)\\s+(-?[0-9.]+)', '[\\1,\\2]', 'g'), '\\(', '[', 'g'), '\\)', ']', 'g') AS j
       FROM zp),
zpc AS (SELECT wh_code, CASE WHEN multi THEN CAST(j AS DOUBLE[][][][]) ELSE [CAST(j AS DOUBLE[][][])] END AS pcs FROM zj),
zpi AS (SELECT wh_code, generate_subscripts(pcs, 1) AS piece_id, unnest(pcs) AS piece FROM zpc),
zri AS (SELECT wh_code, piece_id, generate_subscripts(piece, 1) AS ring_id, unnest(piece) AS ring FROM zpi),
zei AS (SELECT wh_code, piece_id, ring_id, ring, unnest(range(1, len(ring))) AS i FROM zri),
ze AS (SELECT wh_code, piece_id, ring_id, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
       FROM zei),
pe AS (SELECT p.order_id, p.order_nr, p.country_code, p.local_ts, e.wh_code, e.piece_id, e.ring_id,
              bool_or(abs((x2 - x1) * (lat - y1) - (y2 - y1) * (lng - x1)) <= 1e-12
                      AND lng BETWEEN least(x1, x2) AND greatest(x1, x2)
                      AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
              sum(CASE WHEN (y1 > lat) <> (y2 > lat)
                       THEN CASE WHEN lng < (x2 - x1) * (lat - y1) / (y2 - y1) + x1 THEN 1 ELSE 0 END
                       ELSE 0 END) % 2 = 1 AS odd
       FROM pts p CROSS JOIN ze e
       GROUP BY p.order_id, p.order_nr, p.country_code, p.local_ts, e.wh_code, e.piece_id, e.ring_id),
zoned AS (SELECT DISTINCT order_id, order_nr, country_code, local_ts, wh_code FROM pe
          GROUP BY order_id, order_nr, country_code, local_ts, wh_code, piece_id
          HAVING bool_and(CASE WHEN ring_id = 1 THEN odd AND NOT on_edge ELSE NOT odd AND NOT on_edge END))"""


_UNITS = f"""{_zoned_sql(f"{_ASOF} - 125")},
u AS (SELECT order_id, sku, item_nr, price,
             CASE WHEN json_valid(misc) THEN lower(json_extract_string(misc, '$.promo_code')) END AS promo_code,
             CASE WHEN json_valid(misc) THEN TRY_CAST(trim(json_extract_string(misc, '$.promo_support')) AS DOUBLE) END
               AS promo_support
      FROM order_items WHERE cancel_reason_code IS NULL),
lines AS (SELECT DISTINCT z.country_code, z.wh_code, CAST(z.local_ts AS DATE) AS date_,
                 CAST(hour(z.local_ts) AS INTEGER) AS hour_, z.order_nr, u.sku, u.item_nr, u.price, u.promo_code,
                 u.promo_support
          FROM zoned z JOIN u ON u.order_id = z.order_id),
vf AS (SELECT country_code, lower(promo_code) AS promo_code, max(is_vendor_funded) AS f FROM promotions GROUP BY ALL),
us0 AS (SELECT l.*, CAST(coalesce(vf.f, 0) AS INTEGER) AS is_vendor_funded,
               CASE WHEN coalesce(contains(l.promo_code, 'liq'), false) THEN 1 ELSE 0 END AS is_liq,
               CASE WHEN coalesce(vf.f, 0) = 1 AND coalesce(l.promo_support > 0, false) THEN 1 ELSE 0 END AS is_promo
        FROM lines l LEFT JOIN vf ON vf.country_code = l.country_code AND vf.promo_code = l.promo_code),
us AS (SELECT *, greatest(is_liq, is_promo) AS is_event FROM us0)"""

_HOUR_WEIGHTS = f"""hwc AS (SELECT wh_code, hour_, count(DISTINCT order_nr) AS orders FROM us
        WHERE date_ BETWEEN {_ASOF} - 30 AND {_ASOF} - 1 GROUP BY wh_code, hour_),
hw AS (SELECT wh_code, hour_, orders, {_r("orders / sum(orders) OVER (PARTITION BY wh_code)", 5)} AS hw FROM hwc)"""


def _avail_ratio(cond: str) -> str:
    return _r(f"sum(CASE WHEN {cond} THEN a * hw END) / nullif(sum(CASE WHEN {cond} THEN hw END), 0)", 4)


_WEIGHTED = f"""{_HOUR_WEIGHTS},
sn AS (SELECT country_code, wh_code, sku, stock_net,
              recorded_at + CASE country_code WHEN 'ae' THEN INTERVAL 0 HOUR WHEN 'sa' THEN INTERVAL (-1) HOUR END AS lt
       FROM stock_snapshots WHERE country_code IN ('ae', 'sa')),
sn2 AS (SELECT country_code, wh_code, sku, CAST(lt AS DATE) AS date_, CAST(hour(lt) AS INTEGER) AS hour_,
               CASE WHEN stock_net > 0 THEN 1 ELSE 0 END AS a
        FROM sn WHERE CAST(lt AS DATE) BETWEEN {_ASOF} - 120 AND {_ASOF} - 1
          AND NOT CAST(lt AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'),
sn3 AS (SELECT * FROM sn2 QUALIFY dense_rank() OVER (PARTITION BY sku, wh_code, hour_ ORDER BY date_ DESC) <= 90),
wa AS (SELECT sn3.country_code, sn3.wh_code, sn3.date_, sn3.sku, {_avail_ratio("true")} AS wt_o_avail,
              {_avail_ratio("sn3.hour_ BETWEEN 6 AND 23")} AS wt_b_avail,
              {_avail_ratio("sn3.hour_ BETWEEN 6 AND 20")} AS wt_e_avail
       FROM sn3 LEFT JOIN hw ON hw.wh_code = sn3.wh_code AND hw.hour_ = sn3.hour_
       GROUP BY sn3.country_code, sn3.wh_code, sn3.date_, sn3.sku)"""


def _price(rev: str, n: str) -> str:
    return _r(f"{rev} / nullif({n}, 0)", 2)


_BY_PROMO = f"""po AS (SELECT wh_code, date_, sku, order_nr, count(DISTINCT item_nr) AS u, sum(is_liq) AS ul,
              sum(is_promo) AS up, sum(is_event) AS ue, sum(price) AS r,
              sum(CASE WHEN is_liq = 1 THEN price END) AS rl, sum(CASE WHEN is_promo = 1 THEN price END) AS rp,
              sum(CASE WHEN is_event = 1 THEN price END) AS re
       FROM us GROUP BY wh_code, date_, sku, order_nr),
pd AS (SELECT wh_code, date_, sku, sum(u) AS units_sold, sum(ul) AS units_liq, sum(up) AS units_promo,
              sum(ue) AS units_event, sum(r) AS r, sum(rl) AS rl, sum(rp) AS rp, sum(re) AS re
       FROM po GROUP BY wh_code, date_, sku),
dsp AS (SELECT wh_code, date_, sku, units_sold, {_price("r", "units_sold")} AS asp, units_liq,
               {_price("rl", "units_liq")} AS liq_asp, units_promo, {_price("rp", "units_promo")} AS promo_asp,
               units_event, {_price("re", "units_event")} AS event_asp FROM pd),
dor AS (SELECT wh_code, date_, count(DISTINCT order_nr) AS tot_orders FROM us GROUP BY wh_code, date_)"""

_FORECAST_BASE = f"""{_WEIGHTED}, {_BY_PROMO},
fb AS (SELECT wa.date_, wa.country_code, wa.wh_code, wa.sku, wt_o_avail, wt_b_avail, wt_e_avail,
              coalesce(units_sold, 0) AS units_sold, asp, coalesce(units_liq, 0) AS units_liq, liq_asp,
              coalesce(units_promo, 0) AS units_promo, promo_asp, coalesce(units_event, 0) AS units_event, event_asp,
              coalesce(tot_orders, 0) AS tot_orders, {_RUN_TS} AS updated_at
       FROM wa LEFT JOIN dsp ON dsp.wh_code = wa.wh_code AND dsp.date_ = wa.date_ AND dsp.sku = wa.sku
       LEFT JOIN dor ON dor.wh_code = wa.wh_code AND dor.date_ = wa.date_)"""

_LABELS = f"""lab AS (SELECT DISTINCT lower(country_code) AS country_code, sku, {_title("category")} AS category
        FROM category_mapping)"""

_BASE_ROWS = f"""{_LABELS},
cs AS (SELECT DISTINCT country_code, sku FROM lab WHERE category = 'Fruit & Vegetables'),
br AS (SELECT fb.country_code, fb.date_, fb.wh_code, fb.sku, 'Fruit & Vegetables' AS category, units_sold, units_liq,
              units_event, coalesce(asp, 0) AS asp, coalesce(liq_asp, 0) AS liq_asp,
              coalesce(event_asp, 0) AS event_asp, wt_b_avail AS wt_avail, tot_orders
       FROM fb WHERE fb.country_code IN ('ae', 'sa') AND fb.date_ BETWEEN {_ASOF} - 90 AND {_ASOF} - 1
         AND fb.date_ NOT IN (DATE '2025-03-29', DATE '2025-03-30', DATE '2025-03-31')
         AND (fb.country_code, fb.sku) IN (SELECT (country_code, sku) FROM cs))"""

ORDER_ZONE_ASSIGNMENT_SQL = f"WITH {_zoned_sql(f'{_ASOF} - 125')} SELECT DISTINCT order_nr, wh_code FROM zoned"

UNIT_SALES_SQL = f"WITH {_UNITS} SELECT * FROM us"

WAREHOUSE_HOUR_WEIGHTS_SQL = f"WITH {_UNITS}, {_HOUR_WEIGHTS} SELECT * FROM hw"

WEIGHTED_AVAILABILITY_SQL = f"WITH {_UNITS}, {_WEIGHTED} SELECT * FROM wa"

DAILY_SALES_BY_PROMO_SQL = f"WITH {_UNITS}, {_BY_PROMO} SELECT * FROM dsp"

DAILY_ORDERS_SQL = f"WITH {_UNITS}, {_BY_PROMO} SELECT * FROM dor"

FORECAST_BASE_SQL = f"WITH {_UNITS}, {_FORECAST_BASE} SELECT * FROM fb"

_DAILY_STOCK = f"""st AS (
  SELECT country_code, wh_code, sku, offer_price, stock_net,
         CAST(recorded_at + CASE country_code WHEN 'ae' THEN INTERVAL 0 HOUR WHEN 'sa' THEN INTERVAL (-1) HOUR END
              AS DATE) AS date_
  FROM stock_snapshots WHERE country_code IN ('ae', 'sa') AND partner_id = 1),
ds AS (SELECT country_code, wh_code, date_, sku, {_r("avg(offer_price)", 2)} AS asp,
              count(*) FILTER (WHERE stock_net > 0) AS is_available, count(*) AS tot_available
       FROM st WHERE date_ BETWEEN DATE '2024-01-01' AND {_ASOF} - 1 GROUP BY country_code, wh_code, date_, sku)"""

DAILY_STOCK_SQL = f"WITH {_DAILY_STOCK} SELECT * FROM ds"

_DAILY_UNITS = f"""{_zoned_sql("DATE '2024-01-01'")},
dl AS (SELECT DISTINCT z.country_code, z.wh_code, CAST(z.local_ts AS DATE) AS date_, z.order_nr, i.sku, i.item_nr, i.price
       FROM zoned z JOIN order_items i ON i.order_id = z.order_id WHERE i.cancel_reason_code IS NULL),
dup AS (SELECT country_code, wh_code, date_, sku, count(DISTINCT item_nr) AS units_sold,
               {_r("sum(price) / count(DISTINCT item_nr)", 2)} AS asp
        FROM dl GROUP BY country_code, wh_code, date_, sku)"""

DAILY_UNITS_PRICE_SQL = f"WITH {_DAILY_UNITS} SELECT * FROM dup"

DAILY_MODEL_BASE_SQL = f"""WITH {_DAILY_STOCK}, {_DAILY_UNITS}, {_LABELS}
SELECT ds.country_code, ds.wh_code, ds.sku, coalesce(lab.category, 'Not Defined') AS category, ds.date_,
       ds.is_available, ds.tot_available, coalesce(dup.units_sold, 0) AS units_sold,
       coalesce(dup.asp, ds.asp) AS avg_selling_price, {_RUN_TS} AS last_updated_at
FROM ds LEFT JOIN dup ON dup.country_code = ds.country_code AND dup.wh_code = ds.wh_code AND dup.sku = ds.sku
  AND dup.date_ = ds.date_
LEFT JOIN lab ON lab.country_code = ds.country_code AND lab.sku = ds.sku"""

SKU_TIERS_SQL = f"""WITH {_UNITS}, {_FORECAST_BASE}, {_BASE_ROWS},
sl AS (SELECT country_code, sku, sum(units_sold) AS sales FROM br
       WHERE date_ NOT BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY country_code, sku),
sh AS (SELECT *, sum(sales) OVER (PARTITION BY country_code ORDER BY sales DESC)
                 / nullif(sum(sales) OVER (PARTITION BY country_code), 0) AS share FROM sl)
SELECT country_code, sku, sales, CASE WHEN share <= 0.8 THEN 'top' WHEN share <= 0.9 THEN 'mid' ELSE 'bottom' END
  AS sku_tier FROM sh"""

CATEGORY_ORDERS_SQL = f"""WITH {_zoned_sql(f"{_ASOF} - 80")}, {_LABELS},
cs AS (SELECT DISTINCT country_code, sku FROM lab WHERE category = 'Fruit & Vegetables'),
cl AS (SELECT DISTINCT z.country_code, z.wh_code, CAST(z.local_ts AS DATE) AS date_, z.order_nr
       FROM zoned z JOIN order_items i ON i.order_id = z.order_id
       WHERE i.cancel_reason_code IS NULL AND (z.country_code, i.sku) IN (SELECT (country_code, sku) FROM cs)),
dsc AS (SELECT country_code, wh_code, date_, count(DISTINCT order_nr) AS cat_ds_orders FROM cl GROUP BY ALL),
ccc AS (SELECT country_code, date_, count(DISTINCT order_nr) AS cc_orders FROM cl GROUP BY ALL)
SELECT dsc.country_code, 'Fruit & Vegetables' AS category, dsc.wh_code, dsc.date_, dayofweek(dsc.date_) + 1 AS dow,
       ccc.cc_orders, dsc.cat_ds_orders
FROM dsc JOIN ccc ON ccc.country_code = dsc.country_code AND ccc.date_ = dsc.date_"""

RECENCY_WEIGHTS_SQL = f"""WITH {_UNITS}, {_FORECAST_BASE}, {_BASE_ROWS},
hi AS (SELECT *, rank() OVER (PARTITION BY wh_code, sku ORDER BY date_ DESC) AS rnk FROM br
       WHERE wt_avail > 0 AND date_ NOT BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
         AND date_ NOT IN (DATE '2025-05-10', DATE '2025-05-11', DATE '2025-06-05', DATE '2025-06-06', DATE '2025-06-07')),
hz AS (SELECT hi.*, f.fdate_ FROM hi, (VALUES (DATE '2025-01-02'), (DATE '2025-01-03')) f(fdate_) WHERE rnk <= 7),
r2 AS (SELECT *, CASE WHEN dayofweek(date_) = dayofweek(fdate_) THEN rnk ELSE rnk + 30 END AS rnk2 FROM hz),
cr AS (SELECT *, rank() OVER (PARTITION BY wh_code, sku, fdate_ ORDER BY rnk2) AS corr_rnk FROM r2)
SELECT wh_code, sku, fdate_, date_, CAST(corr_rnk AS INTEGER) AS corr_rnk,
       {_r("(max(corr_rnk) OVER (PARTITION BY wh_code, sku, fdate_) - corr_rnk + 1) / sum(corr_rnk) OVER (PARTITION BY wh_code, sku, fdate_)", 4)} AS wt
FROM cr"""


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


def _day(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END"


PARAMETER_LOAD_SQL = f"""SELECT wh_code, sku, {_day("start_date")} AS start_date, {_day("end_date")} AS end_date,
       {_num("growth_factor")} AS growth_factor, {_int("rule_seq")} AS rule_seq FROM sku_growth"""

EXPAND_DATED_RULES_SQL = f"""WITH r AS ({PARAMETER_LOAD_SQL}),
v AS (SELECT * FROM r WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND rule_seq IS NOT NULL
        AND end_date >= start_date),
d AS (SELECT wh_code, sku, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS fdate_,
             growth_factor, rule_seq FROM v)
SELECT wh_code, sku, fdate_, growth_factor, rule_seq FROM d
QUALIFY row_number() OVER (PARTITION BY wh_code, sku, fdate_ ORDER BY rule_seq DESC, growth_factor DESC NULLS LAST) = 1"""

ZONE_COVERAGE_SQL = f"""WITH {_zoned_sql(f"{_ASOF} - 125")},
pw AS (SELECT order_id, count(*) AS whs FROM zoned GROUP BY order_id),
po AS (SELECT DISTINCT order_id, country_code, CAST(local_ts AS DATE) AS date_ FROM pts)
SELECT po.country_code, po.date_, count(*) AS geocoded, count(pw.whs) AS assigned,
       count(*) FILTER (WHERE pw.whs IS NULL) AS outside, count(*) FILTER (WHERE pw.whs >= 2) AS overlapping,
       count(*) FILTER (WHERE pw.whs IS NULL) / count(*) AS outside_share
FROM po LEFT JOIN pw ON pw.order_id = po.order_id
GROUP BY po.country_code, po.date_"""

PROMO_LIFT_SQL = f"""WITH {_UNITS}, {_BY_PROMO}
SELECT wh_code, sku, count(*) FILTER (WHERE units_promo > 0) AS promo_days,
       count(*) FILTER (WHERE NOT units_promo > 0) AS regular_days,
       avg(CASE WHEN units_promo > 0 THEN units_sold END) AS promo_units,
       avg(CASE WHEN NOT units_promo > 0 THEN units_sold END) AS regular_units,
       avg(CASE WHEN units_promo > 0 THEN units_sold END)
         / nullif(avg(CASE WHEN NOT units_promo > 0 THEN units_sold END), 0) - 1 AS lift
FROM dsp GROUP BY wh_code, sku"""
