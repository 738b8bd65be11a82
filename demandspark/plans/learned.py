"""Learned-forecast jobs over the daily store-item sales export: loading,
features, profiling, baselines and evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.operators import evaluate, features, profile
from demandspark.sources.files import read_daily_sales
from demandspark.sources.tables import table_path

CUTOFF = dt.date(2024, 9, 30)
HORIZON = 93


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as stored (text dates, repeats kept)."""
    return read_daily_sales(spark, table_path(tables_dir, "daily_sales"))


def daily_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed panel with one row per (date, store, item)."""
    return features.load_daily_sales(raw_sales(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(daily_sales_load(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.lag_features(daily_sales_load(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.rolling_features(daily_sales_load(spark, tables_dir))


def ewm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ewm_features(daily_sales_load(spark, tables_dir))


def daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All features of every sales row beside its log sales; the weighted means
    of one smoothing factor are a list, one value for each lag."""
    wide = features.daily_features(daily_sales_load(spark, tables_dir))
    lists: dict[str, list[str]] = {}
    for column in wide.columns:
        if "_ewm_" in column:
            lists.setdefault(column.rsplit("_lag_", 1)[0], []).append(column)
    single = [c for c in wide.columns if "_ewm_" not in c]
    return wide.select(*single, *(F.array(*columns).alias(name) for name, columns in lists.items()))


def sequence_windows(spark: SparkSession, tables_dir: str, lookback: int = 90, horizon: int = 28) -> DataFrame:
    """Supervised 90-day input / 28-day target windows; fails when no series has one."""
    out = features.sequence_windows(daily_sales_load(spark, tables_dir), lookback, horizon)
    if out.select("store").isEmpty():
        raise ValueError("no series is long enough for one window")
    return out


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = daily_sales_load(spark, tables_dir)
    mean, std = features.global_moments(panel)
    return features.standard_scale(panel, mean, std)


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.time_split(daily_sales_load(spark, tables_dir), CUTOFF)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.outlier_rows(daily_sales_load(spark, tables_dir), CUTOFF, threshold=200.0)


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.cv_folds(daily_sales_load(spark, tables_dir), n_splits=5, test_size=93, gap=7)


def mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.mean_baseline(daily_sales_load(spark, tables_dir), CUTOFF)


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.seasonal_naive(daily_sales_load(spark, tables_dir), CUTOFF, HORIZON, 7)


def _avp(panel: DataFrame) -> DataFrame:
    return evaluate.actual_vs_predicted(panel, evaluate.seasonal_naive(panel, CUTOFF, HORIZON, 7), CUTOFF)


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _avp(daily_sales_load(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.regression_metrics(actual_vs_predicted(spark, tables_dir), "seasonal_naive")


def smape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.smape_score(actual_vs_predicted(spark, tables_dir))


def mase(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = daily_sales_load(spark, tables_dir)
    return evaluate.mase(panel, _avp(panel), CUTOFF, 7)


def sales_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.sales_scenarios(actual_vs_predicted(spark, tables_dir))


def top_bottom_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.top_bottom_k(sales_scenarios(spark, tables_dir), 3)


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.seeded_sample(actual_vs_predicted(spark, tables_dir), 15, 42)


def recent_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.recent_slice(daily_sales_load(spark, tables_dir), CUTOFF, 200)


def ordered_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.ordered_head(daily_sales_load(spark, tables_dir), 10)


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_summary(raw_sales(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_values(raw_sales(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_counts(daily_sales_load(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(daily_sales_load(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(daily_sales_load(spark, tables_dir), 30)


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_statistics(daily_sales_load(spark, tables_dir))


def grouped_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.grouped_statistics(daily_sales_load(spark, tables_dir))


def skew_kurtosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.skew_kurtosis(daily_sales_load(spark, tables_dir))


def monthly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.monthly_resample(daily_sales_load(spark, tables_dir))


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.seasonal_decomposition(monthly_resample(spark, tables_dir))


def seasonal_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.seasonal_profiles(daily_sales_load(spark, tables_dir))




# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each job above returns, for the comparison tests.

_PANEL = """p AS (SELECT DISTINCT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, store, item, sales
       FROM daily_sales)"""
_LOG = "l AS (SELECT date, store, item, ln(1 + sales) AS sales FROM p)"
_CUT = "DATE '2024-09-30'"
_SEASONAL_NAIVE = f"""t AS (SELECT store, item, date, sales,
              row_number() OVER (PARTITION BY store, item ORDER BY date) AS pos,
              count(*) OVER (PARTITION BY store, item) AS n
       FROM p WHERE date < {_CUT} AND sales IS NOT NULL),
s AS (SELECT DISTINCT store, item, n FROM t),
hz AS (SELECT s.store, s.item, s.n, r.h FROM s, range(1, 94) r(h)),
sn AS (SELECT CAST({_CUT} + CAST(hz.h - 1 AS INTEGER) AS DATE) AS date, hz.store, hz.item,
              CAST(hz.h AS INTEGER) AS h, t.sales AS predicted
       FROM hz JOIN t ON t.store = hz.store AND t.item = hz.item
        AND t.pos = CASE WHEN hz.n >= 7 THEN hz.n - 7 + ((hz.h - 1) % 7) + 1 ELSE hz.n END)"""
_AVP = f"""avp AS (SELECT p.date, p.store, p.item, p.sales AS actual, sn.predicted, p.sales - sn.predicted AS residual
        FROM p JOIN sn ON sn.date = p.date AND sn.store = p.store AND sn.item = p.item
        WHERE p.date >= {_CUT} AND p.sales IS NOT NULL)"""

DAILY_SALES_LOAD_SQL = f"WITH {_PANEL} SELECT date, store, item, sales FROM p"

CALENDAR_FEATURES_SQL = f"""WITH {_PANEL}
SELECT date, store, item, sales, isodow(date) - 1 AS dayofweek, quarter(date) AS quarter, month(date) AS month,
       year(date) AS year, dayofyear(date) AS dayofyear, day(date) AS dayofmonth, week(date) AS weekofyear,
       CAST(isodow(date) IN (5, 6, 7) AS INTEGER) AS is_wknd, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
       CAST(date = last_day(date) AS INTEGER) AS is_month_end
FROM p"""

_LAGS = (91, 98, 105, 112, 119, 126, 182, 364, 546, 728)

LAG_FEATURES_SQL = (f"WITH {_PANEL}, {_LOG}\nSELECT l.date, l.store, l.item, l.sales, "
                    + ", ".join(f"l{n}.sales AS sales_lag_{n}" for n in _LAGS) + "\nFROM l\n"
                    + "\n".join(f"LEFT JOIN l AS l{n} ON l{n}.store = l.store AND l{n}.item = l.item "
                                f"AND l{n}.date = l.date - {n}" for n in _LAGS))

ROLLING_FEATURES_SQL = (f"WITH {_PANEL}, {_LOG}\nSELECT date, store, item, sales, "
                        + ", ".join(f"CASE WHEN count(sales) OVER w{w} >= 30 THEN {fn}(sales) OVER w{w} END "
                                    f"AS sales_roll_{name}_{w}"
                                    for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"),
                                                     ("max", "max"))
                                    for w in (365, 546, 730))
                        + "\nFROM l WINDOW "
                        + ", ".join(f"w{w} AS (PARTITION BY store, item ORDER BY date RANGE BETWEEN "
                                    f"INTERVAL {w} DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)"
                                    for w in (365, 546, 730)))

_ALPHAS = ((0.95, "095"), (0.9, "09"), (0.8, "08"), (0.7, "07"), (0.5, "05"))

EWM_FEATURES_SQL = (f"""WITH {_PANEL}, {_LOG},
pr AS (SELECT a.date, a.store, a.item, CAST(a.date - b.date AS INTEGER) AS k, b.sales AS x
       FROM l a JOIN l b ON a.store = b.store AND a.item = b.item AND b.date <= a.date - 91
       WHERE b.sales IS NOT NULL),
e AS (SELECT date, store, item, """
                    + ", ".join(f"sum(CASE WHEN k >= {n} THEN pow({1 - a:.2f}, k - {n}) * x END) / "
                                f"sum(CASE WHEN k >= {n} THEN pow({1 - a:.2f}, k - {n}) END) AS sales_ewm_w_{nm}_lag_{n}"
                                for a, nm in _ALPHAS for n in _LAGS)
                    + """ FROM pr GROUP BY date, store, item)
SELECT l.date, l.store, l.item, l.sales, """
                    + ", ".join(f"e.sales_ewm_w_{nm}_lag_{n}" for _, nm in _ALPHAS for n in _LAGS)
                    + "\nFROM l LEFT JOIN e ON e.date = l.date AND e.store = l.store AND e.item = l.item")

STANDARD_SCALE_SQL = f"""WITH {_PANEL},
s AS (SELECT avg(sales) AS m, CASE WHEN coalesce(stddev_pop(sales), 0) = 0 THEN 1.0 ELSE stddev_pop(sales) END AS sd
      FROM p)
SELECT date, store, item, sales, (sales - m) / sd AS scaled_sales, m AS mean, sd AS std FROM p, s"""

TIME_SPLIT_SQL = f"""WITH {_PANEL}
SELECT date, store, item, sales, CASE WHEN date < {_CUT} THEN 'train' ELSE 'test' END AS split FROM p"""

OUTLIER_ROWS_SQL = f"""WITH {_PANEL},
t AS (SELECT * FROM p WHERE date < {_CUT} AND sales IS NOT NULL), m AS (SELECT max(sales) AS mx FROM t)
SELECT date, store, item, sales, isodow(date) - 1 AS dayofweek, month(date) AS month,
       CASE WHEN sales = mx THEN 'max' ELSE 'above' END AS kind
FROM t, m WHERE sales > 200 OR sales = mx"""

CV_FOLDS_SQL = f"""WITH {_PANEL},
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS idx FROM (SELECT DISTINCT date FROM p)),
n AS (SELECT count(*) AS n FROM d),
f AS (SELECT CAST(k AS INTEGER) AS fold, 0 AS train_start_idx, n - (5 - k) * 93 - 8 AS train_end_idx,
             n - (5 - k) * 93 AS valid_start_idx, n - (5 - k) * 93 + 92 AS valid_end_idx
      FROM range(5) r(k), n)
SELECT f.*, d1.date AS train_start, d2.date AS train_end, d3.date AS valid_start, d4.date AS valid_end
FROM f LEFT JOIN d d1 ON d1.idx = f.train_start_idx LEFT JOIN d d2 ON d2.idx = f.train_end_idx
LEFT JOIN d d3 ON d3.idx = f.valid_start_idx LEFT JOIN d d4 ON d4.idx = f.valid_end_idx
WHERE f.train_end_idx >= 0"""

MEAN_BASELINE_SQL = f"""WITH {_PANEL}, m AS (SELECT avg(sales) AS c FROM p WHERE date < {_CUT})
SELECT date, store, item, sales AS actual, c AS predicted, sales - c AS residual FROM p, m WHERE date >= {_CUT}"""

SEASONAL_NAIVE_SQL = f"WITH {_PANEL}, {_SEASONAL_NAIVE} SELECT * FROM sn"

ACTUAL_VS_PREDICTED_SQL = f"WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP} SELECT * FROM avp"

REGRESSION_METRICS_SQL = f"""WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP}, m AS (SELECT avg(actual) AS ma FROM avp)
SELECT 'seasonal_naive' AS model, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape,
       1 - sum((actual - predicted) ^ 2) / nullif(sum((actual - ma) ^ 2), 0) AS r2
FROM avp, m"""

_SCORE = "CASE WHEN abs(actual) + abs(predicted) = 0 THEN 0 ELSE 200 * abs(predicted - actual) / (abs(actual) + abs(predicted)) END"

SMAPE_SQL = f"""WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP}
SELECT 'all' AS level, CAST(NULL AS INTEGER) AS store, CAST(NULL AS INTEGER) AS item, count(*) AS n, avg({_SCORE}) AS smape
FROM avp
UNION ALL
SELECT 'series', store, item, count(*), avg({_SCORE}) FROM avp GROUP BY store, item"""

MASE_SQL = f"""WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP},
tv AS (SELECT store, item, sales - lag(sales, 7) OVER (PARTITION BY store, item ORDER BY date) AS d
       FROM p WHERE date < {_CUT} AND sales IS NOT NULL),
sc AS (SELECT store, item, avg(abs(d)) AS scale, count(*) AS n FROM tv GROUP BY store, item),
m AS (SELECT store, item, avg(abs(actual - predicted)) AS mae FROM avp GROUP BY store, item)
SELECT sc.store, sc.item, m.mae, sc.scale,
       CASE WHEN sc.n > 7 AND m.mae IS NOT NULL AND sc.scale <> 0 THEN m.mae / sc.scale END AS mase
FROM sc LEFT JOIN m ON m.store = sc.store AND m.item = sc.item"""

_SCENARIOS = """dd AS (SELECT count(DISTINCT date) AS d FROM avp),
lv AS (
  SELECT 'all' AS level, CAST(NULL AS INTEGER) AS store, CAST(NULL AS INTEGER) AS item,
         sum(p) AS total, sum(p) / any_value(d) AS daily_mean, avg(abs(a - p)) AS mae
  FROM (SELECT date, sum(actual) AS a, sum(predicted) AS p FROM avp GROUP BY date), dd
  UNION ALL
  SELECT 'store', store, NULL, sum(p), sum(p) / any_value(d), avg(abs(a - p))
  FROM (SELECT store, date, sum(actual) AS a, sum(predicted) AS p FROM avp GROUP BY store, date), dd GROUP BY store
  UNION ALL
  SELECT 'store_item', store, item, sum(p), avg(p), avg(abs(a - p))
  FROM (SELECT store, item, date, sum(actual) AS a, sum(predicted) AS p FROM avp GROUP BY store, item, date)
  GROUP BY store, item),
sc AS (SELECT level, store, item, round_even(total, 0) AS total, round_even(daily_mean, 0) AS daily_mean,
              round_even(mae, 0) AS daily_mae, round_even(daily_mean - mae, 0) AS worst_daily,
              round_even(daily_mean + mae, 0) AS best_daily, round_even(total - mae * d, 0) AS worst_total,
              round_even(total + mae * d, 0) AS best_total
       FROM lv, dd)"""

SALES_SCENARIOS_SQL = f"WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP}, {_SCENARIOS} SELECT * FROM sc"

TOP_BOTTOM_K_SQL = f"""WITH {_PANEL}, {_SEASONAL_NAIVE}, {_AVP}, {_SCENARIOS},
r AS (SELECT level, 'top' AS side,
             row_number() OVER (PARTITION BY level ORDER BY total DESC, daily_mean DESC, store, item) AS rank,
             store, item, total, daily_mean FROM sc WHERE level IN ('store', 'store_item')
      UNION ALL
      SELECT level, 'bottom',
             row_number() OVER (PARTITION BY level ORDER BY total, daily_mean, store, item),
             store, item, total, daily_mean FROM sc WHERE level IN ('store', 'store_item'))
SELECT level, side, CAST(rank AS INTEGER) AS rank, store, item, total, daily_mean FROM r WHERE rank <= 3"""

RECENT_SLICE_SQL = f"""WITH {_PANEL},
d AS (SELECT DISTINCT date FROM p WHERE date < {_CUT} ORDER BY date DESC LIMIT 200)
SELECT date, store, item, sales FROM p WHERE date IN (SELECT date FROM d)"""

ORDERED_HEAD_SQL = f"WITH {_PANEL} SELECT date, store, item, sales FROM p ORDER BY store, item, date LIMIT 10"

_NULL_NUM = ", ".join(f"CAST(NULL AS DOUBLE) AS {k}" for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def _numeric_summary(col: str, tname: str) -> str:
    return (f"SELECT '{col}' AS column_name, '{tname}' AS data_type, count(*) AS n_rows, count({col}) AS n_non_null, "
            f"avg({col}) AS mean, stddev_samp({col}) AS std, min({col}) AS min, "
            f"quantile_cont({col}, 0.25) AS p25, quantile_cont({col}, 0.5) AS p50, quantile_cont({col}, 0.75) AS p75, "
            f"max({col}) AS max, CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, "
            f"CAST(NULL AS BIGINT) AS freq, CAST(NULL AS VARCHAR) AS first, CAST(NULL AS VARCHAR) AS last "
            f"FROM daily_sales")


TABLE_SUMMARY_SQL = f"""SELECT 'date' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(date) AS n_non_null,
       {_NULL_NUM}, count(DISTINCT date) AS n_unique,
       (SELECT date FROM daily_sales WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) AS top,
       (SELECT count(*) FROM daily_sales WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date LIMIT 1) AS freq,
       min(date) AS first, max(date) AS last
FROM daily_sales
UNION ALL {_numeric_summary('store', 'int')}
UNION ALL {_numeric_summary('item', 'int')}
UNION ALL {_numeric_summary('sales', 'double')}"""

MISSING_VALUES_SQL = """WITH m AS (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS missing_count, count(*) AS n FROM daily_sales
  UNION ALL SELECT 'store', count(*) FILTER (WHERE store IS NULL), count(*) FROM daily_sales
  UNION ALL SELECT 'item', count(*) FILTER (WHERE item IS NULL), count(*) FROM daily_sales
  UNION ALL SELECT 'sales', count(*) FILTER (WHERE sales IS NULL OR isnan(sales)), count(*) FROM daily_sales)
SELECT column_name, missing_count, 100.0 * missing_count / n AS missing_percent FROM m WHERE missing_count > 0"""

DISTINCT_COUNTS_SQL = f"""WITH {_PANEL}
SELECT 'column' AS scope, 'date' AS column_name, CAST(NULL AS INTEGER) AS store, count(DISTINCT date) AS n_distinct FROM p
UNION ALL SELECT 'column', 'store', NULL, count(DISTINCT store) FROM p
UNION ALL SELECT 'column', 'item', NULL, count(DISTINCT item) FROM p
UNION ALL SELECT 'column', 'sales', NULL, count(DISTINCT sales) FROM p
UNION ALL SELECT 'store', 'item', store, count(DISTINCT item) FROM p GROUP BY store"""


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 THEN "
            f"covar_pop(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END) / "
            f"nullif(stddev_pop(CASE WHEN {both} THEN {a} END) * stddev_pop(CASE WHEN {both} THEN {b} END), 0) "
            f"END AS corr FROM p")


CORRELATION_MATRIX_SQL = f"WITH {_PANEL} " + " UNION ALL ".join(
    _corr(a, b) for a in ("store", "item", "sales") for b in ("store", "item", "sales"))

HISTOGRAM_SQL = f"""WITH {_PANEL},
v AS (SELECT 'store' AS c, CAST(store AS DOUBLE) AS x FROM p UNION ALL SELECT 'item', CAST(item AS DOUBLE) FROM p
      UNION ALL SELECT 'sales', sales FROM p UNION ALL SELECT 'log_sales', ln(1 + sales) FROM p),
vv AS (SELECT * FROM v WHERE x IS NOT NULL),
r0 AS (SELECT c, min(x) AS a, max(x) AS b, count(*) AS total FROM vv GROUP BY c),
r AS (SELECT c, total, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 30 AS width FROM r),
b AS (SELECT vv.c, CAST(least(floor((x - lo) / width), 29) AS INTEGER) AS bin FROM vv JOIN rw ON rw.c = vv.c),
cnt AS (SELECT c, bin, count(*) AS n FROM b GROUP BY c, bin)
SELECT rw.c AS column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS lower, lo + (g.bin + 1) * width AS upper,
       coalesce(cnt.n, 0) AS count, coalesce(cnt.n, 0) / total AS proportion
FROM rw CROSS JOIN range(30) g(bin) LEFT JOIN cnt ON cnt.c = rw.c AND cnt.bin = g.bin"""

BOX_STATISTICS_SQL = f"""WITH {_PANEL},
v AS (SELECT 'all' AS level, CAST(NULL AS INTEGER) AS group_id, sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'store', store, sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'item', item, sales FROM p WHERE sales IS NOT NULL),
q AS (SELECT level, group_id, count(*) AS n, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
             quantile_cont(sales, 0.75) AS q3 FROM v GROUP BY level, group_id),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.level, f.group_id, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(iqr) AS iqr, min(CASE WHEN sales >= lo THEN sales END) AS lower_whisker,
       max(CASE WHEN sales <= hi THEN sales END) AS upper_whisker,
       count(*) FILTER (WHERE sales < lo OR sales > hi) AS n_outliers
FROM f JOIN v ON v.level = f.level AND v.group_id IS NOT DISTINCT FROM f.group_id
GROUP BY f.level, f.group_id"""

GROUPED_STATISTICS_SQL = f"""WITH {_PANEL}, v AS (SELECT * FROM p WHERE sales IS NOT NULL)
SELECT 'store' AS level, store, CAST(NULL AS INTEGER) AS item, count(sales) AS count, sum(sales) AS sum,
       avg(sales) AS mean, median(sales) AS median, stddev_samp(sales) AS std, min(sales) AS min, max(sales) AS max
FROM v GROUP BY store
UNION ALL SELECT 'item', NULL, item, count(sales), sum(sales), avg(sales), median(sales), stddev_samp(sales),
       min(sales), max(sales) FROM v GROUP BY item
UNION ALL SELECT 'store_item', store, item, count(sales), sum(sales), avg(sales), median(sales), stddev_samp(sales),
       min(sales), max(sales) FROM v GROUP BY store, item"""

SKEW_KURTOSIS_SQL = f"""WITH {_PANEL},
v AS (SELECT 'sales' AS c, sales AS x FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'log_sales', ln(1 + sales) FROM p WHERE sales IS NOT NULL),
m AS (SELECT c, count(*) AS n, avg(x) AS mu FROM v GROUP BY c),
mo AS (SELECT v.c, any_value(n) AS n, avg((x - mu) ^ 2) AS m2, avg((x - mu) ^ 3) AS m3, avg((x - mu) ^ 4) AS m4
       FROM v JOIN m ON m.c = v.c GROUP BY v.c)
SELECT c AS column_name, n,
       CASE WHEN n >= 3 AND m2 <> 0 THEN m3 / m2 ^ 1.5 * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skewness,
       CASE WHEN n >= 4 AND m2 <> 0 THEN ((n + 1.0) * (m4 / m2 ^ 2 - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END
         AS kurtosis
FROM mo"""

_MONTHLY = """mr AS (
  SELECT CAST(g.m AS DATE) AS month_start, avg(p.sales) AS mean_sales, count(p.sales) AS n_rows
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(date)) AS TIMESTAMP),
                                      CAST(date_trunc('month', max(date)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM p) g
  LEFT JOIN p ON date_trunc('month', p.date) = g.m
  GROUP BY g.m)"""

MONTHLY_RESAMPLE_SQL = f"WITH {_PANEL}, {_MONTHLY} SELECT * FROM mr"

SEASONAL_DECOMPOSITION_SQL = f"""WITH {_PANEL}, {_MONTHLY},
x AS (SELECT month_start, mean_sales AS observed, row_number() OVER (ORDER BY month_start) - 1 AS t FROM mr),
tr AS (SELECT *, (0.5 * lag(observed, 6) OVER w + lag(observed, 5) OVER w + lag(observed, 4) OVER w
                 + lag(observed, 3) OVER w + lag(observed, 2) OVER w + lag(observed, 1) OVER w + observed
                 + lead(observed, 1) OVER w + lead(observed, 2) OVER w + lead(observed, 3) OVER w
                 + lead(observed, 4) OVER w + lead(observed, 5) OVER w + 0.5 * lead(observed, 6) OVER w) / 12 AS trend
       FROM x WINDOW w AS (ORDER BY t)),
ph AS (SELECT t % 12 AS ph, avg(observed - trend) AS s FROM tr GROUP BY t % 12),
c AS (SELECT avg(s) AS cs FROM ph)
SELECT month_start, observed, trend, s - cs AS seasonal, observed - trend - (s - cs) AS resid
FROM tr JOIN ph ON ph.ph = tr.t % 12, c"""

SEASONAL_PROFILES_SQL = f"""WITH {_PANEL},
v AS (SELECT 'date' AS grouping, strftime(date, '%Y-%m-%d') AS period, sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'year_month', strftime(date, '%Y-%m'), sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'week', CAST(week(date) AS VARCHAR), sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'weekday', CAST(isodow(date) - 1 AS VARCHAR), sales FROM p WHERE sales IS NOT NULL
      UNION ALL SELECT 'day_of_month', CAST(day(date) AS VARCHAR), sales FROM p WHERE sales IS NOT NULL)
SELECT grouping, period, avg(sales) AS mean_sales, stddev_samp(sales) AS std_sales, count(*) AS n
FROM v GROUP BY grouping, period"""
