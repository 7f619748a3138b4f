"""Forecast horizon, model behaviour on synthetic series, and the band."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.functions.trend_model import business_days_after, fit_series, predict
from tickwise.operators.forecast import (business_day_horizon, forecast_backtest, forecast_by_ticker, forecast_choice,
                                         training_series)
from tickwise.plans import queries as Q
from tickwise.sources.tables import read_given


@pytest.mark.parametrize("last, expected", [
    (date(2024, 1, 26), ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02", "2024-02-05", "2024-02-06"]),
    (date(2024, 1, 27), ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02", "2024-02-05", "2024-02-06"]),
    (date(2024, 1, 30), ["2024-01-31", "2024-02-01", "2024-02-02", "2024-02-05", "2024-02-06", "2024-02-07", "2024-02-08"]),
])
def test_horizon_golden(spark, last, expected):
    df = spark.createDataFrame([("A", last, 1.0)], "ticker string, ds date, y double")
    got = [str(r.ds) for r in business_day_horizon(df).orderBy("k").collect()]
    assert got == expected
    assert [str(d) for d in business_days_after(np.datetime64(last), 7)] == expected


def test_horizon_spark_equals_numpy_for_every_weekday(spark):
    days = [date(2024, 3, 4) + timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(str(d), d, 1.0) for d in days], "ticker string, ds date, y double")
    got = {}
    for r in business_day_horizon(df).collect():
        got.setdefault(r.ticker, []).append((r.k, r.ds))
    for d in days:
        assert [x for _, x in sorted(got[str(d)])] == list(business_days_after(np.datetime64(d), 7).astype(object))


def _days(n, start=date(2020, 1, 1)):
    return np.array([np.datetime64(start) + np.timedelta64(i, "D") for i in range(n)]).astype("int64").astype(float)


def test_constant_series():
    d = _days(400)
    fit = fit_series(d, np.full(d.size, 42.0))
    yhat, lo, hi = predict(fit, d[-1] + np.arange(1, 8))
    assert np.allclose(yhat, 42.0, atol=1e-3)
    assert np.all(np.isfinite(lo)) and np.all(np.isfinite(hi)) and np.all(lo <= yhat) and np.all(yhat <= hi)


def test_recovers_slope_change_and_weekly_cycle():
    rng = np.random.default_rng(0)
    d = _days(3 * 365)
    t = np.arange(d.size)
    trend = np.where(t < 600, 100 + 0.05 * t, 100 + 0.05 * 600 + 0.2 * (t - 600))
    weekly = 2.0 * np.sin(2 * np.pi * d / 7.0)
    y = trend + weekly + rng.normal(0, 0.3, d.size)
    fit = fit_series(d, y)
    future = d[-1] + np.arange(1, 15)
    yhat, lo, hi = predict(fit, future)
    truth = (100 + 0.05 * 600 + 0.2 * (t[-1] + np.arange(1, 15) - 600)) + 2.0 * np.sin(2 * np.pi * future / 7.0)
    assert np.max(np.abs(yhat - truth)) < 1.5
    slope = (yhat[7] - yhat[0]) / 7.0
    assert abs(slope - 0.2) < 0.05
    inside = np.mean((y >= predict(fit, d)[1]) & (y <= predict(fit, d)[2]))
    assert 0.7 <= inside <= 0.9
    assert np.all(np.diff(hi - lo) >= -1e-9)


def test_two_closes_and_determinism(spark):
    rows = [("T2", date(2024, 1, 29), 10.0), ("T2", date(2024, 1, 30), 11.0), ("T2", date(2024, 1, 31), None),
            ("ONE", date(2024, 1, 29), 5.0), ("ONE", date(2024, 1, 30), float("nan"))]
    df = spark.createDataFrame(rows, "ticker string, ds date, y double")
    a = forecast_by_ticker(df).orderBy("ds").collect()
    b = forecast_by_ticker(df).orderBy("ds").collect()
    assert a == b and len(a) == 7 and {r.ticker for r in a} == {"T2"}
    assert str(a[0].ds) == "2024-02-01"
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in a)


def test_forecast_on_landed_history(spark):
    root = data_dir("sf0.01")
    fc = Q.forecast_intervals(spark, root)
    rows = fc.collect()
    eligible = {r.ticker for r in Q.forecast_eligible(spark, root).select("ticker").distinct().collect()}
    assert {r.ticker for r in rows} == eligible
    assert len(rows) == 7 * len(eligible)
    assert all(np.isfinite([r.yhat, r.yhat_lower, r.yhat_upper]).all() and r.yhat_lower <= r.yhat <= r.yhat_upper
               for r in rows)
    horizon = {(r.ticker, r.ds) for r in Q.business_day_horizon(spark, root).collect()}
    assert {(r.ticker, r.ds) for r in rows} <= horizon


def test_forecast_job_replaces_only_listed_eligible(spark):
    root = data_dir("sf0.01")
    out = Q.forecast_job(spark, root)
    stored = spark.read.parquet(f"{root}/stock_analysis.parquet")
    stale = {r.ticker for r in Q.stale_forecast_tickers(spark, root).collect()}
    kept = out.join(stored, ["ticker", "forecast_date", "yhat", "yhat_lower", "yhat_upper"], "left_semi")
    assert {r.ticker for r in stored.where(F.col("ticker").isin(list(stale))).collect()} <= {r.ticker for r in kept.collect()}
    assert out.groupBy("ticker", "forecast_date").count().where("count > 1").count() == 0


def test_backtest_equals_a_forecast_from_the_rows_known_then(spark):
    series = training_series(read_given(spark, data_dir("sf0.001"), "stock_history"))
    cutoffs = [date(2024, 6, 30), date(2024, 12, 31)]
    got = forecast_backtest(series, cutoffs).collect()
    closes = {(r.ticker, r.ds): r.y for r in series.collect() if r.y is not None and r.y == r.y}
    expected = {}
    for cutoff in cutoffs:
        known = series.where(F.col("ds") <= F.lit(cutoff))
        expected |= {(cutoff, r.ticker, r.ds): (r.yhat, r.yhat_lower, r.yhat_upper, closes[r.ticker, r.ds])
                     for r in forecast_by_ticker(known).collect() if (r.ticker, r.ds) in closes}
    assert {(r.cutoff, r.ticker, r.ds): (r.yhat, r.yhat_lower, r.yhat_upper, r.actual) for r in got} == expected
    assert len(got) == len(expected) > 0
    for r in got:
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        assert r.last_close == closes[max(k for k in closes if k[0] == r.ticker and k[1] <= r.cutoff)]


@pytest.mark.parametrize(("closes", "model"), [
    ([5.0 + 0.5 * i for i in range(60)], "trend"),
    ([3.0] * 40, "last"),
    ([1.0, 2.0, None], "season"),
    ([None, 2.0], None),
])
def test_the_method_with_the_least_error_is_chosen(spark, closes, model):
    start = date(2025, 1, 6)
    series = spark.createDataFrame([("A", start + timedelta(days=i), c) for i, c in enumerate(closes)],
                                   "ticker string, ds date, y double")
    rows = sorted(forecast_choice(series).collect(), key=lambda r: r.ds)
    assert {r.model for r in rows} == ({model} if model else set()) and len(rows) == (7 if model else 0)
    if model == "trend":
        assert rows[0].mae_trend < 1e-9 < rows[0].mae_last
        assert all(abs(r.yhat - 5 - 0.5 * (r.ds - start).days) < 1e-6 for r in rows)
    if model == "last":
        assert rows[0].mae_last == 0 and {r.yhat for r in rows} == {3.0}
    if model == "season":
        assert rows[0].mae_last is None and all(np.isfinite(r.yhat) for r in rows)
