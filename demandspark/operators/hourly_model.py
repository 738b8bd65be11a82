"""One model of hourly orders for all warehouses and zones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandspark.functions import safe_div

#: Training hours that a zone's mean borrows from its warehouse's.
BORROWED_HOURS = 24


def forecast_next_hour(features: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected orders of every slot from ``first_day`` on, each one hour ahead.

    ``features`` has the columns of ``hourly_features``.  What is usual for a
    warehouse, a zone and an hour comes from the slots before ``first_day``;
    a linear model fitted on these joins it with the last three hours' counts.
    Predictions are never negative.
    """
    train = features.where(F.col("local_date") < F.lit(first_day))
    zones = train.groupBy("wh_id", "polygon_id").agg(F.sum("order_count").alias("orders"), F.count("*").alias("hours"))
    warehouses = zones.groupBy("wh_id").agg((F.sum("orders") / F.sum("hours")).alias("wh_mean"))
    zone_mean = (F.col("orders") + BORROWED_HOURS * F.col("wh_mean")) / (F.col("hours") + BORROWED_HOURS)
    usual = zones.join(warehouses, "wh_id").select("wh_id", "polygon_id", "wh_mean", zone_mean.alias("zone_mean"))
    # 48 rows at most.
    hours = train.groupBy("is_weekend", "local_hour").agg(F.avg("order_count").alias("hour_mean"))
    overall = train.agg(F.avg("order_count")).first()[0] or 0.0
    rows = (features.join(usual, ["wh_id", "polygon_id"], "left").join(F.broadcast(hours), ["is_weekend", "local_hour"], "left")
            .withColumn("hour_share", F.coalesce(safe_div(F.col("hour_mean"), F.lit(overall)), F.lit(1.0)))
            .withColumn("expected", F.col("zone_mean") * F.col("hour_share"))
            .fillna(0.0, ["wh_mean", "zone_mean", "expected"]))
    columns = ["wh_mean", "zone_mean", "hour_share", "expected", "order_count_lag_1", "order_count_lag_2",
               "order_count_lag_3"]
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(rows)
    later = vectors.where(F.col("local_date") >= F.lit(first_day))
    keys = ["wh_id", "polygon_id", "local_date", "local_hour", "order_count"]
    if overall == 0:
        return later.select(*keys, F.lit(0.0).alias("predicted"))
    model = LinearRegression(labelCol="order_count", regParam=1e-3, solver="normal").fit(
        vectors.where(F.col("local_date") < F.lit(first_day)))
    # Sums over partitions differ in their last digits from run to run.
    return model.transform(later).select(*keys, F.greatest(F.round("prediction", 6), F.lit(0.0)).alias("predicted"))
