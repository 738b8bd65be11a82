"""Stock snapshot facts: hourly in-stock flags in local time, demand-weighted
daily availability, and daily stock rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandspark.functions import SNAPSHOT_OFFSETS, local_time, round_half_away, safe_div

MARKETS = ("ae", "sa")


def local_snapshots(snapshots: DataFrame, first_day: dt.date, last_day: dt.date, markets=MARKETS,
                    offsets=SNAPSHOT_OFFSETS, partner_id: int | None = None) -> DataFrame:
    """Snapshots of ``markets`` with local date in [first_day, last_day].

    The stored ``date_`` is the UTC date: a loose filter on it (one day of
    slack) prunes files and row groups, then the exact filter is applied to
    the local date.
    """
    cond = (F.col("country_code").isin(*markets)
            & F.col("date_").between(F.lit(first_day - dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=1))))
    if partner_id is not None:
        cond = cond & (F.col("partner_id") == partner_id)
    local = local_time(F.col("recorded_at"), F.col("country_code"), offsets)
    return (snapshots.where(cond)
            .withColumn("local_ts", local)
            .withColumn("local_date", F.to_date("local_ts"))
            .where(F.col("local_date").between(F.lit(first_day), F.lit(last_day))))


def in_stock(col: str = "stock_net"):
    """1 when stock is positive, else 0 (NULL counts as out of stock)."""
    return F.when(F.col(col) > 0, F.lit(1)).otherwise(F.lit(0))


def recent_snapshots(snapshots: DataFrame, as_of: dt.date, history_days: int = 120, keep_dates: int = 90,
                     blackout: tuple[dt.date, dt.date] | None = (dt.date(2024, 11, 1), dt.date(2024, 11, 30))
                     ) -> DataFrame:
    """Hourly flags of the ``keep_dates`` latest local dates per (sku, wh_code, hour).

    Snapshots are dealt out by warehouse and SKU, which serves this ranking and
    the daily sums that follow it: raw snapshots are shuffled once.
    """
    snaps = local_snapshots(snapshots, as_of - dt.timedelta(days=history_days), as_of - dt.timedelta(days=1))
    if blackout is not None:
        snaps = snaps.where(~F.col("local_date").between(F.lit(blackout[0]), F.lit(blackout[1])))
    snaps = snaps.select("country_code", "wh_code", "sku", F.col("local_date").alias("date_"),
                         F.hour("local_ts").cast("int").alias("hour_"), in_stock().alias("is_available"))
    w = Window.partitionBy("sku", "wh_code", "hour_").orderBy(F.col("date_").desc())
    return snaps.repartition("wh_code", "sku").withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= keep_dates).drop("_r")


def weighted_availability(recent: DataFrame, hour_weights: DataFrame) -> DataFrame:
    """Demand-weighted in-stock share per (country_code, wh_code, date_, sku), 4 dp.

    Whole day, 6-23 and 6-20.  Snapshots whose hour has no weight still make
    the key appear but add nothing to the sums.
    """
    hw = hour_weights.select("wh_code", "hour_", "hw")
    j = recent.join(F.broadcast(hw), ["wh_code", "hour_"], "left")  # 24 rows for each warehouse
    h, a, w = F.col("hour_"), F.col("is_available"), F.col("hw")

    def ratio(cond):
        num = F.sum(F.when(cond, a * w))
        den = F.sum(F.when(cond, w))
        return round_half_away(safe_div(num, den), 4)

    return j.groupBy("country_code", "wh_code", "date_", "sku").agg(
        ratio(F.lit(True)).alias("wt_o_avail"), ratio(h.between(6, 23)).alias("wt_b_avail"),
        ratio(h.between(6, 20)).alias("wt_e_avail"))


def daily_stock(snapshots: DataFrame, market: str | tuple[str, ...], as_of: dt.date, history_start: dt.date,
                partner_id: int = 1) -> DataFrame:
    """Per (country_code, wh_code, date_, sku): mean offer price (2 dp), in-stock
    snapshot count and snapshot count; repeated snapshots count each time."""
    markets = (market,) if isinstance(market, str) else tuple(market)
    snaps = local_snapshots(snapshots, history_start, as_of - dt.timedelta(days=1), markets, partner_id=partner_id)
    return (snaps.groupBy("country_code", "wh_code", F.col("local_date").alias("date_"), "sku")
            .agg(round_half_away(F.avg("offer_price"), 2).alias("asp"),
                 F.count_if(F.col("stock_net") > 0).alias("is_available"),
                 F.count(F.lit(1)).alias("tot_available")))
