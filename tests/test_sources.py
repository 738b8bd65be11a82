"""Sources and sinks: CSV export round trip, parameter sheets, refresh and run logs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandspark.functions.columns import parse_decimal_text, parse_int_text
from demandspark.operators.overrides import expand_dated_rules
from demandspark.operators.profile import skew_kurtosis
from demandspark.sources import sinks
from demandspark.sources.files import read_daily_sales
from demandspark.sources.parameters import read_sheet
from demandspark.sources.tables import read_table


def test_csv_export_round_trip(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "daily_sales")
    path = str(tmp_path / "daily_sales_csv")
    raw.write.option("header", True).csv(path)
    back = read_daily_sales(spark, path, fmt="csv")
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_sheet_csv_cast(spark, tmp_path):
    path = str(tmp_path / "growth.csv")
    with open(path, "w") as fh:
        fh.write("wh_code,sku,start_date,end_date,growth_factor,rule_seq\n")
        fh.write("W,S,2025-01-01,2025-01-03,1.2,1\nW,S,2025-02-30,x,abc,\n")
    rows = read_sheet(spark, path, "sku_growth").collect()
    assert rows[0].growth_factor == 1.2 and rows[0].start_date == dt.date(2025, 1, 1)
    assert rows[1].start_date is None and rows[1].growth_factor is None and rows[1].rule_seq is None


def test_refresh_replaces_and_log_keeps_runs(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 2), 2)], "date_ date, v int")
    path = str(tmp_path / "table")
    sinks.replace_table(df, path)
    again = sinks.replace_table(df, path)
    assert again.count() == 2
    log = str(tmp_path / "log")
    sinks.append_run(df, log, dt.datetime(2025, 1, 1, 1))
    sinks.append_run(df, log, dt.datetime(2025, 1, 1, 1))
    sinks.append_run(df.withColumn("v", F.col("v") * 10), log, dt.datetime(2025, 1, 2, 1))
    all_runs = sinks.read_log(spark, log)
    assert all_runs.count() == 4
    assert os.path.isdir(log)


def test_earlier_results_stay_readable_after_a_refresh(spark, tmp_path):
    path = str(tmp_path / "table")
    day = dt.date(2025, 1, 1)
    first = sinks.replace_table(spark.createDataFrame([(day, 1), (day, 2)], "date_ date, v int"), path)
    second = sinks.replace_table(spark.createDataFrame([(day, 3)], "date_ date, v int"), path)
    assert sorted(r.v for r in first.collect()) == [1, 2]
    assert [r.v for r in second.collect()] == [r.v for r in sinks.read_table_at(spark, path).collect()] == [3]
    assert sinks.table_exists(spark, path) and not sinks.table_exists(spark, str(tmp_path / "none"))


def test_a_refresh_counts_only_once_it_is_finished(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.replace_table(spark.createDataFrame([(1,)], "v int"), path, None)
    begun = tmp_path / "table" / "99999999999999999999-begun"
    spark.createDataFrame([(2,)], "v int").write.parquet(str(begun))
    (begun / "_SUCCESS").unlink()  # as if its writer were still at work
    assert [r.v for r in sinks.read_table_at(spark, path).collect()] == [1]
    with pytest.raises(FileNotFoundError):
        sinks.read_table_at(spark, str(tmp_path / "none"))


def test_numbers_in_text_may_have_any_white_space(spark):
    df = spark.createDataFrame([("\t1.30", "1\n"), (" -2 ", " 7"), ("1 2", "x")], "d string, i string")
    got = [tuple(r) for r in df.select(parse_decimal_text(F.col("d")), parse_int_text(F.col("i"))).collect()]
    assert got[0] == (1.3, 1) and got[1][0] == -2.0 and got[2] == (None, None)


def test_endless_rules_are_expanded_for_the_forecast_days_only(spark):
    rules = spark.createDataFrame([("w", "s", dt.date(2024, 1, 1), dt.date(9999, 12, 31), 1.5, 1),
                                   ("w", "t", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 2.0, 2)],
                                  "wh_code string, sku string, start_date date, end_date date, growth_factor double, rule_seq int")
    days = (dt.date(2025, 1, 2), dt.date(2025, 1, 3))
    got = expand_dated_rules(rules, ["wh_code", "sku"], horizon=days).collect()
    assert sorted((r.sku, r.fdate_, r.growth_factor) for r in got) == [("s", d, 1.5) for d in days]


def test_constant_sales_have_no_skew(spark):
    panel = spark.createDataFrame([(7.0,)] * 1000, "sales double")
    assert all(r.skewness is None and r.kurtosis is None for r in skew_kurtosis(panel).collect())
