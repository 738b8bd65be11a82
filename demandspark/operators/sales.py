"""Order facts of the rule-based forecast: valid orders in local time, their
warehouses, sold units with promotion flags, and daily rollups.

Distinct counts are always taken in two steps (de-duplicate on the counted
key, then count), which Spark runs as partial aggregates, so a hot SKU or
warehouse only ships pre-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import ntz, ORDER_OFFSETS, local_time, round_half_away, safe_div
from demandspark.operators.geo import assign_points

MARKETS = ("ae", "sa")
DELIVERED = "delivered"
MISC_SCHEMA = "struct<promo_code: string, promo_support: string>"


def split_address_key(col: str = "address_key"):
    """(address_code, address_version) of '<code>-<version>'.

    The code is the text before the first '-' (all of it without one); the
    version is the rest when it is a whole number, else NULL.
    """
    key = F.col(col)
    code = F.when(key.contains("-"), F.substring_index(key, "-", 1)).otherwise(key)
    rest = F.when(key.contains("-"), F.expr(f"substr({col}, instr({col}, '-') + 1)"))
    version = F.when(rest.rlike("^[0-9]+$"), rest.try_cast("bigint"))
    return code.alias("address_code"), version.alias("address_version")


def local_orders(headers: DataFrame, first_day: dt.date, last_day: dt.date, markets=MARKETS,
                 offsets=ORDER_OFFSETS) -> DataFrame:
    """Orders of ``markets`` in any state whose local date lies in [first_day, last_day].

    A loose filter on the stored UTC time (one day of slack each side) lets
    Parquet skip row groups; the exact filter is on the local date.  Header
    rows with one order id are copies, so one row per order id is kept.
    """
    created = F.col("created_at")
    start = dt.datetime.combine(first_day - dt.timedelta(days=1), dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=2), dt.time())
    local = local_time(created, F.col("country_code"), offsets)
    code, version = split_address_key()
    return (headers
            .where(F.col("country_code").isin(*markets) & (created >= ntz(start)) & (created < ntz(end)))
            .select("order_id", "order_nr", "country_code", "status", local.alias("local_ts"), code, version)
            .where(F.to_date("local_ts").between(F.lit(first_day), F.lit(last_day)))
            .dropDuplicates(["order_id"]))


def valid_orders(headers: DataFrame, as_of: dt.date, first_day: dt.date, markets=MARKETS,
                 offsets=ORDER_OFFSETS, status: str = DELIVERED) -> DataFrame:
    """Delivered orders of ``markets`` whose local date lies in [first_day, as_of − 1]."""
    return local_orders(headers.where(F.col("status") == status), first_day, as_of - dt.timedelta(days=1), markets,
                        offsets).drop("status")


def geocode_orders(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """(order, lat, lng) by address code and version.

    Address rows with one (code, version) are copies, so de-duplicating on
    the key leaves one point per order without a distinct after the join.
    """
    pts = addresses.dropDuplicates(["address_code", "address_version"]) \
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull()) \
        .select("address_code", "address_version", "lat", "lng")
    return orders.join(pts, ["address_code", "address_version"], "inner") \
        .select("order_id", "order_nr", "country_code", "local_ts", "lat", "lng")


def active_zones(polygons: DataFrame) -> DataFrame:
    """Non-beta delivery zones (``is_beta = 0``; NULL is not non-beta)."""
    return polygons.where(F.col("is_beta") == 0).select("wh_code", "polygon").distinct()


def zone_orders(orders: DataFrame, addresses: DataFrame, polygons: DataFrame) -> DataFrame:
    """Orders with every warehouse whose zone contains their address:
    (order_id, order_nr, country_code, local_ts, wh_code), one row per order and warehouse.

    The result is hash-partitioned by order_id, which the join to the order
    items and the unit de-duplication after it reuse.
    """
    pts = geocode_orders(orders, addresses)
    return (assign_points(pts, active_zones(polygons))
            .select("order_id", "order_nr", "country_code", "local_ts", "wh_code")
            .repartition("order_id").dropDuplicates(["order_id", "wh_code"]))


def order_zone_assignment(zoned: DataFrame) -> DataFrame:
    return zoned.select("order_nr", "wh_code").distinct()


def parse_misc(misc: str = "misc"):
    """Promotion code (lower case) and support from the item's JSON text.

    The whole text must parse: truncated or invalid JSON gives NULL for both.
    Support may be a number or numeric text.
    """
    parsed = F.from_json(F.col(misc), MISC_SCHEMA, {"mode": "PERMISSIVE"})
    valid = F.col(misc).isNotNull() & F.try_parse_json(F.col(misc)).isNotNull()
    code = F.when(valid, F.lower(parsed["promo_code"]))
    support = F.when(valid, F.trim(parsed["promo_support"]).try_cast("double"))
    return code.alias("promo_code"), support.alias("promo_support")


def vendor_funding(promotions: DataFrame) -> DataFrame:
    """Highest non-NULL vendor-funded flag per (country, lower-cased code)."""
    return (promotions.groupBy("country_code", F.lower("promo_code").alias("promo_code"))
            .agg(F.max("is_vendor_funded").alias("is_vendor_funded")))


def unit_sales(zoned: DataFrame, items: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row per sold unit with warehouse, local date and hour, price and promo flags."""
    code, support = parse_misc()
    units = items.where(F.col("cancel_reason_code").isNull()) \
        .select("order_id", "sku", "item_nr", "price", code, support)
    # Item rows with one item_nr are copies (and so share the order id):
    # one row per (order, warehouse, item) is one row per unit and warehouse,
    # and de-duplicating within the order-id partitioning needs no shuffle.
    lines = (zoned.join(units, "order_id", "inner")
             .dropDuplicates(["order_id", "wh_code", "item_nr"])
             .select("country_code", "wh_code", F.to_date("local_ts").alias("date_"),
                     F.hour("local_ts").cast("int").alias("hour_"), "order_nr", "sku", "item_nr", "price",
                     "promo_code", "promo_support"))
    flagged = lines.join(vendor_funding(promotions), ["country_code", "promo_code"], "left")
    vf = F.coalesce(F.col("is_vendor_funded"), F.lit(0)).cast("int")
    is_liq = F.coalesce(F.col("promo_code").contains("liq"), F.lit(False)).cast("int")
    is_promo = ((vf == 1) & F.coalesce(F.col("promo_support") > 0, F.lit(False))).cast("int")
    return flagged.select("country_code", "wh_code", "date_", "hour_", "order_nr", "sku", "item_nr", "price",
                          "promo_code", "promo_support", vf.alias("is_vendor_funded"), is_liq.alias("is_liq"),
                          is_promo.alias("is_promo"), F.greatest(is_liq, is_promo).alias("is_event"))


def warehouse_hour_weights(units: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Each local hour's share of a warehouse's distinct orders over ``days`` days, 5 dp."""
    recent = units.where(F.col("date_").between(F.lit(as_of - dt.timedelta(days=days)),
                                                F.lit(as_of - dt.timedelta(days=1))))
    orders = (recent.select("wh_code", "hour_", "order_nr").distinct()
              .groupBy("wh_code", "hour_").agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy("wh_code"))
    return orders.withColumn("hw", round_half_away(F.col("orders") / total, 5))


def daily_sales_by_promo(units: DataFrame) -> DataFrame:
    """Units and average prices per (wh_code, date_, sku), split by liquidation,
    vendor promotion and event.  Prices are 2 dp and NULL at zero units.

    Unit rows are one per (warehouse, item), so summing distinct items per
    order is a plain count: one partially aggregated pass.
    """
    price = F.col("price")
    day = units.groupBy("wh_code", "date_", "sku").agg(
        F.count(F.lit(1)).alias("units_sold"), F.sum("is_liq").alias("units_liq"),
        F.sum("is_promo").alias("units_promo"), F.sum("is_event").alias("units_event"), F.sum(price).alias("r"),
        F.sum(F.when(F.col("is_liq") == 1, price)).alias("rl"),
        F.sum(F.when(F.col("is_promo") == 1, price)).alias("rp"),
        F.sum(F.when(F.col("is_event") == 1, price)).alias("re"))

    def asp(rev: str, n: str):
        return round_half_away(safe_div(F.col(rev), F.col(n)), 2)

    return day.select("wh_code", "date_", "sku", F.col("units_sold").cast("bigint").alias("units_sold"),
                      asp("r", "units_sold").alias("asp"), F.col("units_liq").cast("bigint").alias("units_liq"),
                      asp("rl", "units_liq").alias("liq_asp"), F.col("units_promo").cast("bigint").alias("units_promo"),
                      asp("rp", "units_promo").alias("promo_asp"),
                      F.col("units_event").cast("bigint").alias("units_event"),
                      asp("re", "units_event").alias("event_asp"))


def daily_orders(units: DataFrame) -> DataFrame:
    """Distinct orders per (wh_code, date_)."""
    return (units.select("wh_code", "date_", "order_nr").distinct()
            .groupBy("wh_code", "date_").agg(F.count(F.lit(1)).alias("tot_orders")))


def daily_units_price(zoned: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct units and average price per (country_code, wh_code, date_, sku), 2 dp."""
    units = items.where(F.col("cancel_reason_code").isNull()).select("order_id", "sku", "item_nr", "price")
    lines = (zoned.join(units, "order_id", "inner")
             .dropDuplicates(["order_id", "wh_code", "item_nr"])
             .select("country_code", "wh_code", F.to_date("local_ts").alias("date_"), "sku", "price"))
    agg = lines.groupBy("country_code", "wh_code", "date_", "sku").agg(
        F.count(F.lit(1)).alias("units_sold"), F.sum("price").alias("r"))
    return agg.select("country_code", "wh_code", "date_", "sku", F.col("units_sold").cast("bigint").alias("units_sold"),
                      round_half_away(safe_div(F.col("r"), F.col("units_sold")), 2).alias("asp"))


def zone_coverage(points: DataFrame, zoned: DataFrame) -> DataFrame:
    """Per market and local day: geocoded orders, orders inside some zone, orders
    outside every zone, orders inside two or more warehouses' zones, and the
    outside share."""
    per_order = zoned.groupBy("order_id").agg(F.count(F.lit(1)).alias("_whs"))
    j = points.select("order_id", "country_code", F.to_date("local_ts").alias("date_")).dropDuplicates(["order_id"]) \
        .join(per_order, "order_id", "left")
    agg = j.groupBy("country_code", "date_").agg(
        F.count(F.lit(1)).alias("geocoded"), F.count("_whs").alias("assigned"),
        F.count_if(F.col("_whs").isNull()).alias("outside"), F.count_if(F.col("_whs") >= 2).alias("overlapping"))
    return agg.withColumn("outside_share", F.col("outside") / F.col("geocoded"))


def promo_lift(by_promo: DataFrame) -> DataFrame:
    """Per (wh_code, sku): mean daily units on days with vendor-promoted units
    and on other sale days, and the relative lift (NULL without both kinds)."""
    promo = F.col("units_promo") > 0
    agg = by_promo.groupBy("wh_code", "sku").agg(
        F.count_if(promo).alias("promo_days"), F.count_if(~promo).alias("regular_days"),
        F.avg(F.when(promo, F.col("units_sold"))).alias("promo_units"),
        F.avg(F.when(~promo, F.col("units_sold"))).alias("regular_units"))
    return agg.withColumn("lift", safe_div(F.col("promo_units"), F.col("regular_units")) - 1)
