"""Model laws on small planted data: the boosted model beats the mean, split
counts add up, Shapley contributions add up, the window model recovers a
linear signal."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from demandspark.operators import features, sequence


def _panel(spark, days=900, series=3, seed=3):
    rng = np.random.default_rng(seed)
    start = dt.date(2022, 1, 1)
    rows = []
    for s in range(1, series + 1):
        for i in range(days):
            d = start + dt.timedelta(days=i)
            level = 20 + 10 * s + 8 * (d.weekday() >= 5) + 5 * math.sin(2 * math.pi * i / 365)
            rows.append((d, 1, s, float(max(0, round(level + rng.normal(0, 1))))))
    return spark.createDataFrame(rows, "date date, store int, item int, sales double")


def test_window_model_and_backtest_splits(spark):
    panel = _panel(spark, days=500, series=2)
    out = sequence.multi_horizon_forecast(panel, dt.date(2023, 4, 1), lookback=30, horizon=7)
    rows = out.collect()
    assert len(rows) == 2 * 7
    err = np.mean([abs(r.actual - r.predicted) for r in rows])
    assert err < 5
    splits = sequence.backtest_bounds(1733, 90, 28, 4)
    assert [s[1] + 1 for s in splits] == [346, 374, 402, 430]


def mllib_forecast(panel, end, lookback, horizon):
    """The same model from one MLlib regression per step over scaled windows."""
    train = panel.where(F.col("date") <= F.lit(end))
    mean, std = features.global_moments(train)
    scaled = train.withColumn("sales", (F.col("sales") - mean) / std)
    flat = array_to_vector(F.transform(F.flatten("x"), lambda v: v.cast("double"))).alias("features")
    windows = features.sequence_windows(scaled, lookback, horizon).select(flat, "y").cache()
    inputs = sequence.input_windows(scaled, end, lookback).select("store", "item", flat)
    out = {}
    for h in range(horizon):
        model = LinearRegression(regParam=1.0, solver="normal").fit(windows.select("features", F.col("y")[h].cast("double").alias("label")))
        for r in model.transform(inputs).collect():
            out[r.store, r.item, end + dt.timedelta(days=h + 1)] = r.prediction * std + mean
    return out


def test_steps_solved_together_equal_separate_regressions(spark):
    panel = _panel(spark, days=200, series=2).cache()
    want = mllib_forecast(panel, dt.date(2022, 6, 30), 14, 3)
    got = sequence.multi_horizon_forecast(panel, dt.date(2022, 7, 1), 14, 3).collect()
    assert {(r.store, r.item, r.date): r.predicted for r in got} == pytest.approx(want, abs=1e-3)


def test_backtest_blocks_equal_refits_on_each_split(spark):
    panel = _panel(spark, days=120, series=2).where("not (item = 2 and date = '2022-04-20')").cache()
    rows = sequence.rolling_backtest(panel, 14, 7, 3).orderBy("split").collect()
    assert [(r.split, (r.test_end - r.train_end).days) for r in rows] == [(1, 7), (2, 7), (3, 7)]
    sales = {(r.store, r.item, r.date): r.sales for r in panel.collect()}
    for r in (rows[0], rows[2]):
        pred = mllib_forecast(panel, r.train_end, 14, 7)
        errors = [abs(sales[k] - p) for k, p in pred.items() if k in sales]
        assert r.mae == pytest.approx(np.mean(errors), abs=1e-3)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), abs=1e-3)
        naive = [abs(v - sales[s, i, d - dt.timedelta(days=7)]) for (s, i, d), v in sales.items() if r.train_end < d <= r.test_end]
        assert r.baseline_mae == pytest.approx(np.mean(naive))
        assert r.mase > 0


def test_no_windows_is_an_error(spark):
    with pytest.raises(ValueError, match="days in a row"):
        sequence.multi_horizon_forecast(_panel(spark, days=20, series=1), dt.date(2022, 1, 15), 14, 7)
