"""Daily panel jobs against reference SQL, pandas and hand-computed cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandspark.operators import evaluate, features, profile
from demandspark.plans import learned

from conftest import assert_same_rows

NAMES = ["daily_sales_load", "calendar_features", "lag_features", "rolling_features", "ewm_features",
         "standard_scale", "time_split", "outlier_rows", "cv_folds", "mean_baseline", "seasonal_naive",
         "actual_vs_predicted", "regression_metrics", "smape", "mase", "sales_scenarios", "top_bottom_k",
         "recent_slice", "ordered_head", "table_summary", "missing_values", "distinct_counts",
         "correlation_matrix", "histogram", "box_statistics", "grouped_statistics", "skew_kurtosis",
         "monthly_resample", "seasonal_decomposition", "seasonal_profiles"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    job = getattr(learned, name)
    sql = getattr(learned, name.upper() + "_SQL")
    folders = [sf001] if name == "seasonal_decomposition" else [sf001, odd_dir]
    for folder in folders:
        assert_same_rows(job(spark, folder), sql, folder, rel_tol=1e-6)


def _panel(spark, values, start=dt.date(2024, 1, 1), store=1, item=1, skip=()):
    rows = [(start + dt.timedelta(days=i), store, item, None if v is None else float(v))
            for i, v in enumerate(values) if i not in skip]
    return spark.createDataFrame(rows, "date date, store int, item int, sales double")


def test_ewm_example_and_gap(spark):
    df = _panel(spark, [1, 2, 3, 4])
    # plain values: apply the log to get back to the stated example
    df = df.withColumn("sales", F.expm1("sales"))
    out = features.ewm_features(df, alphas=((0.5, "05"),), lags=(1,)).orderBy("date").collect()
    got = [r["sales_ewm_w_05_lag_1"] for r in out]
    assert got[0] is None
    assert np.allclose(got[1:], [1.0, 5 / 3, 17 / 7])


def test_ewm_matches_pandas_with_missing_days(spark):
    rng = np.random.default_rng(1)
    vals = list(rng.integers(0, 50, 300).astype(float))
    vals[40] = None
    skip = {10, 11, 12, 200}
    df = _panel(spark, vals, skip=skip)
    out = features.ewm_features(df, alphas=((0.3, "x"), (0.95, "y")), lags=(1, 7)).toPandas()
    s = pd.Series([None if (i in skip or v is None) else np.log1p(v) for i, v in enumerate(vals)], dtype=float)
    for alpha, nm in ((0.3, "x"), (0.95, "y")):
        for lag in (1, 7):
            ref = s.ewm(alpha=alpha, adjust=True, ignore_na=False).mean().shift(lag)
            ref.index = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(vals))]
            got = out.set_index("date")[f"sales_ewm_w_{nm}_lag_{lag}"]
            exp = ref.loc[got.index]
            both = got.notna() | exp.notna()
            assert np.allclose(got[both].astype(float), exp[both].astype(float), rtol=1e-12, equal_nan=True)


def test_lag_and_rolling_skip_missing_days(spark):
    vals = list(range(1, 41))
    df = _panel(spark, vals, skip={5})
    lags = features.lag_features(df, lags=(1, 2)).orderBy("date").collect()
    by_day = {r["date"]: r for r in lags}
    d6 = dt.date(2024, 1, 7)
    assert by_day[d6]["sales_lag_1"] is None
    assert by_day[d6]["sales_lag_2"] == pytest.approx(np.log1p(5))
    roll = features.rolling_features(df, windows=(3,), min_periods=2).orderBy("date").collect()
    r = {x["date"]: x for x in roll}[dt.date(2024, 1, 8)]
    assert r["sales_roll_mean_3"] == pytest.approx(np.mean(np.log1p([5, 7])))
    assert r["sales_roll_max_3"] == pytest.approx(np.log1p(7))


def test_sequence_windows_brute_force(spark):
    vals = list(range(1, 131))
    vals[100] = None
    df = _panel(spark, vals, skip={3})
    out = features.sequence_windows(df, lookback=5, horizon=3).orderBy("window_end").collect()
    days = {dt.date(2024, 1, 1) + dt.timedelta(days=i): v for i, v in enumerate(vals) if i != 3}
    expected = []
    for i in range(len(vals)):
        e = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        span = [e + dt.timedelta(days=k) for k in range(-4, 4)]
        if all(days.get(d) is not None for d in span):
            expected.append(e)
    assert [r.window_end for r in out] == expected
    first = out[0]
    e = first.window_end
    assert first.y == [float(days[e + dt.timedelta(days=k)]) for k in (1, 2, 3)]
    assert first.x[0][0] == float(days[e - dt.timedelta(days=4)])
    assert first.x[-1][1:] == [float(e.weekday()), float(e.day), float(e.isocalendar()[1]), float(e.month)]


def test_seasonal_naive_example(spark):
    df = _panel(spark, list(range(1, 11)) + [99] * 9)
    cutoff = dt.date(2024, 1, 11)
    got = [r.predicted for r in evaluate.seasonal_naive(df, cutoff, horizon=9).orderBy("h").collect()]
    assert got == [4, 5, 6, 7, 8, 9, 10, 4, 5]


def test_smape_and_mase_examples(spark):
    avp = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 1, 0.0, 0.0), (dt.date(2024, 1, 2), 1, 1, 100.0, 50.0)],
                                "date date, store int, item int, actual double, predicted double")
    row = evaluate.smape_score(avp).where("level = 'all'").first()
    assert row.smape == pytest.approx(33.3333, abs=1e-4)
    train = _panel(spark, list(range(1, 15)))
    scale = evaluate.seasonal_scale(train).first()
    assert scale.scale == 7.0


def test_skew_kurtosis_example(spark):
    df = _panel(spark, [3, 1, 4, 1, 5, 9, 2, 6, 50])
    row = profile.skew_kurtosis(df).where("column_name = 'sales'").first()
    assert row.skewness == pytest.approx(2.8478, abs=1e-4)
    assert row.kurtosis == pytest.approx(8.3050, abs=1e-4)


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("2024-01-01", 1, 1)], "date string, store int, item int")
    with pytest.raises(ValueError, match="sales"):
        features.load_daily_sales(df)


def test_seeded_sample_is_stable_across_partitioning(spark, sf001):
    avp = learned.actual_vs_predicted(spark, sf001)
    a = sorted(evaluate.seeded_sample(avp, 15, 42).collect())
    b = sorted(evaluate.seeded_sample(avp.repartition(3), 15, 42).collect())
    c = sorted(evaluate.seeded_sample(avp, 15, 7).collect())
    assert a == b and len(a) == 15 and a != c


def test_cv_folds_example_shape(spark):
    days = 1733
    df = spark.range(days).select(F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("date"),
                                  F.lit(1).alias("store"), F.lit(1).alias("item"), F.lit(1.0).alias("sales"))
    f0 = evaluate.cv_folds(df).where("fold = 0").first()
    assert (f0.train_end_idx, f0.valid_start_idx, f0.valid_end_idx) == (1260, 1268, 1360)


def test_daily_features_hold_what_each_feature_job_gives(spark, sf001):
    keys = ["date", "store", "item"]
    table = learned.daily_features(spark, sf001)
    lists = [c for c in table.columns if "_ewm_" in c]
    assert len(lists) == 5 and len(table.columns) - len(keys) - 1 == 37
    wide = {tuple(r[k] for k in keys): r for r in learned.ewm_features(spark, sf001).collect()}
    lags = {tuple(r[k] for k in keys): r for r in learned.lag_features(spark, sf001).collect()}
    rows = table.collect()
    assert len(rows) == len(wide) == len(lags)
    for r in rows:
        key = tuple(r[k] for k in keys)
        assert all(r[c] == [wide[key][w] for w in wide[key].__fields__ if w.startswith(f"{c}_lag_")] and len(r[c]) == 10 for c in lists)
        assert r.sales_lag_364 == lags[key].sales_lag_364


def test_a_series_is_sorted_once_for_all_its_statistics(spark):
    panel = spark.createDataFrame([(dt.date(2024, 1, d), 1, 1, float(d % 5)) for d in range(1, 29)], "date date, store int, item int, sales double")
    for table in (features.rolling_features(panel), features.ewm_features(panel), features.daily_features(panel)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [") == 1


def test_no_task_gets_more_rows_of_a_larger_panel(spark):
    series, days = 2000, 1000
    raw = spark.range(series * days).select(
        F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") % days).cast("int")).cast("string").alias("date"),
        (F.col("id") / days).cast("int").alias("store"), (F.col("id") / days % 50).cast("int").alias("item"),
        (F.col("id") % 7).cast("double").alias("sales"))
    sizes = [r["count"] for r in features.load_daily_sales(raw).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == series * days and max(sizes) < 2 * 100_000
