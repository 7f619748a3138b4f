"""Forecast inputs, the per-ticker model pass, the trend-only baseline and
forecast accuracy.

A ticker's daily history is bounded by the calendar (one row per session), so a
per-ticker group always fits in one task; the grouped model pass ships each
ticker's (ds, y) once through Arrow and fits all tickers in parallel.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.prices import is_missing
from tickwise.functions.shipping import ship_package_by_value
from tickwise.functions.timefmt import nth_weekday_after
from tickwise.functions.trend_model import business_days_after, fit_series, predict

PERIODS = 7
BAND_WIDTH = 0.8
FORECAST_SCHEMA = "ticker string, ds date, yhat double, yhat_lower double, yhat_upper double"
BACKTEST_COLUMNS = ["cutoff", "ticker", "ds", "yhat", "yhat_lower", "yhat_upper", "actual", "last_close"]
BACKTEST_SCHEMA = ("cutoff date, ticker string, ds date, yhat double, yhat_lower double, yhat_upper double, "
                   "actual double, last_close double")


def training_series(history: DataFrame, symbols=None) -> DataFrame:
    """Each ticker's full close history as (ticker, ds, y), oldest first."""
    h = history if symbols is None else history.where(F.col("ticker").isin(list(symbols)))
    return h.select("ticker", F.col("date").alias("ds"), F.col("close").alias("y"))


def forecast_eligible(series: DataFrame, min_closes: int = 2) -> DataFrame:
    """Series rows of tickers with at least ``min_closes`` closes that are neither
    null nor NaN; null closes stay, since the horizon starts after the last row."""
    usable = F.count(F.when(~is_missing(F.col("y")), F.lit(1))).over(Window.partitionBy("ticker"))
    return series.withColumn("_n", usable).where(F.col("_n") >= min_closes).drop("_n")


def business_day_horizon(series: DataFrame, periods: int = PERIODS) -> DataFrame:
    """(ticker, k, ds): the next ``periods`` weekdays after each ticker's last date."""
    last = series.groupBy("ticker").agg(F.max("ds").alias("_last"))
    return (last.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(periods))))
            .select("ticker", F.col("k").cast("int").alias("k"), nth_weekday_after(F.col("_last"), F.col("k")).alias("ds")))


def _forecast_group(periods: int, width: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pdf["ds"].to_numpy(dtype="datetime64[D]")
        y = pdf["y"].to_numpy(dtype=float)
        ok = ~np.isnan(y)
        if ok.sum() < 2:
            return pd.DataFrame(columns=["ticker", "ds", "yhat", "yhat_lower", "yhat_upper"])
        days = ds.astype("int64").astype(float)
        model = fit_series(days[ok], y[ok])
        future = business_days_after(ds.max(), periods)
        yhat, lower, upper = predict(model, future.astype("int64").astype(float), width)
        return pd.DataFrame({
            "ticker": pdf["ticker"].iloc[0],
            "ds": pd.to_datetime(future).date,
            "yhat": yhat, "yhat_lower": lower, "yhat_upper": upper,
        })
    return run


def forecast_by_ticker(series: DataFrame, periods: int = PERIODS, width: float = BAND_WIDTH) -> DataFrame:
    """Fit the additive trend and seasonality model per ticker and predict the
    next ``periods`` weekdays with a ``width`` band. Tickers with fewer than two
    usable closes give no rows; a failing ticker fails the job."""
    ship_package_by_value()
    return (series.select("ticker", "ds", "y")
            .groupBy("ticker").applyInPandas(_forecast_group(periods, width), FORECAST_SCHEMA))


def _backtest_group(cutoffs: list[date], periods: int, width: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pdf["ds"].to_numpy(dtype="datetime64[D]")
        y = pdf["y"].to_numpy(dtype=float)
        usable = ~np.isnan(y)
        closes = dict(zip(ds[usable], y[usable]))
        rows = []
        for cutoff in cutoffs:
            known = int(np.searchsorted(ds, np.datetime64(cutoff), side="right"))
            past = np.flatnonzero(usable[:known])
            if past.size < 2:
                continue
            model = fit_series(ds[past].astype("int64").astype(float), y[past])
            future = business_days_after(ds[known - 1], periods)
            bands = zip(future, *predict(model, future.astype("int64").astype(float), width))
            rows += [(cutoff, pdf["ticker"].iloc[0], day.item(), *band, closes[day], y[past[-1]])
                     for day, *band in bands if day in closes]
        return pd.DataFrame(rows, columns=BACKTEST_COLUMNS)
    return run


def forecast_backtest(series: DataFrame, cutoffs: list[date], periods: int = PERIODS,
                      width: float = BAND_WIDTH) -> DataFrame:
    """Forecasts as they would have been made at each cut-off, next to the real closes.

    Each model sees only rows up to its cut-off. A ticker's series goes to one task once
    and is refitted there for every cut-off with two usable closes or more. Days without
    a usable close have no row. ``last_close`` is the latest close known at the cut-off,
    the forecast to beat. A failing ticker fails the job.
    """
    ship_package_by_value()
    return (series.select("ticker", "ds", "y")
            .groupBy("ticker").applyInPandas(_backtest_group(sorted(cutoffs), periods, width), BACKTEST_SCHEMA))


def _line(days: np.ndarray, y: np.ndarray, future: np.ndarray) -> np.ndarray:
    """Least-squares line through the closes; those of a single day give their mean."""
    middle = days.mean()
    spread = np.sum((days - middle) ** 2)
    slope = np.sum((days - middle) * (y - y.mean())) / spread if spread else 0.0
    return y.mean() + slope * (future - middle)


#: In the order in which equal errors are settled.
METHODS = {
    "last": lambda days, y, future: np.full(len(future), y[-1]),
    "trend": _line,
    "season": lambda days, y, future: predict(fit_series(days, y), future)[0],
}
CHOICE_COLUMNS = ["ticker", "ds", "model", "yhat", "mae_last", "mae_trend", "mae_season"]
CHOICE_SCHEMA = "ticker string, ds date, model string, yhat double, mae_last double, mae_trend double, mae_season double"


def _choice_group(periods: int, trials: int, horizon: int, min_closes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pdf["ds"].to_numpy(dtype="datetime64[D]")
        y = pdf["y"].to_numpy(dtype=float)
        usable = ~np.isnan(y)
        days, closes = ds[usable].astype("int64").astype(float), y[usable]
        if len(closes) < 2:
            return pd.DataFrame(columns=CHOICE_COLUMNS)
        errors, model = dict.fromkeys(METHODS), "season"
        if len(closes) >= min_closes:
            cuts = [len(closes) - horizon * k for k in range(1, trials + 1)]
            for name, method in METHODS.items():
                misses = [np.abs(method(days[:c], closes[:c], days[c:c + horizon]) - closes[c:c + horizon]) for c in cuts]
                errors[name] = float(np.mean(misses))
            model = min(errors, key=errors.get)
        future = business_days_after(ds[-1], periods)
        yhat = METHODS[model](days, closes, future.astype("int64").astype(float))
        return pd.DataFrame([(pdf["ticker"].iloc[0], day.item(), model, value, *errors.values())
                             for day, value in zip(future, yhat)], columns=CHOICE_COLUMNS)
    return run


def forecast_choice(series: DataFrame, periods: int = PERIODS, trials: int = 4, horizon: int = 7,
                    min_closes: int = 30) -> DataFrame:
    """Forecast every ticker by the method with the least error on its recent closes.

    ``last`` repeats the latest close, ``trend`` is a least-squares line and ``season`` the
    full model. Trial ``k`` hides the last ``k * horizon`` usable closes and predicts the
    first ``horizon`` of them. Tickers with fewer than ``min_closes`` closes take
    ``season`` untried, those with fewer than two have no row. All trials of a ticker run
    where its series is, so nothing is copied for them.
    """
    ship_package_by_value()
    return (series.select("ticker", "ds", "y")
            .groupBy("ticker").applyInPandas(_choice_group(periods, trials, horizon, min_closes), CHOICE_SCHEMA))


def forecast_trend_only(series: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Least-squares line close = a + b * t (t in days) per eligible ticker,
    evaluated on its weekday horizon. Entirely JVM-side aggregates."""
    t = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    usable = series.where(~is_missing(F.col("y")))
    lines = (usable.groupBy("ticker")
             .agg(F.regr_slope(F.col("y"), t).alias("b"), F.regr_intercept(F.col("y"), t).alias("a"),
                  F.count("*").alias("n"))
             .where(F.col("n") >= 2))
    horizon = business_day_horizon(series, periods).join(lines, "ticker")
    th = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    return horizon.select("ticker", "ds", (F.col("a") + F.col("b") * th).alias("yhat"))


def forecast_accuracy(analysis: DataFrame, history: DataFrame) -> DataFrame:
    """Each stored forecast against the realized close of the same ticker and date."""
    h = history.where(~is_missing(F.col("close"))).select("ticker", F.col("date").alias("forecast_date"), "close")
    a = analysis.where(~is_missing(F.col("yhat")))
    j = a.join(h, ["ticker", "forecast_date"])
    err = F.col("close") - F.col("yhat")
    band_known = ~is_missing(F.col("yhat_lower")) & ~is_missing(F.col("yhat_upper"))
    in_band = F.when(band_known, (F.col("yhat_lower") <= F.col("close")) & (F.col("close") <= F.col("yhat_upper")))
    return j.select("ticker", "forecast_date", "yhat", F.col("close").alias("actual"), err.alias("error"),
                    F.when(F.col("close") != 0, F.abs(err) / F.abs(F.col("close"))).alias("abs_pct_error"),
                    in_band.alias("in_band"))


def forecast_accuracy_by_ticker(analysis: DataFrame, history: DataFrame) -> DataFrame:
    """Per-ticker error summary of stored forecasts against realized closes."""
    acc = forecast_accuracy(analysis, history)
    return acc.groupBy("ticker").agg(
        F.count("*").alias("n_matched"),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("abs_pct_error").alias("mape"),
        F.avg(F.col("in_band").cast("double")).alias("band_coverage"))


def stale_forecast_tickers(analysis: DataFrame, listed: DataFrame, history: DataFrame) -> DataFrame:
    """Stored forecast tickers the forecast job will not refresh: unlisted, else
    too_few_closes."""
    stored = analysis.groupBy("ticker").agg(F.max("forecast_date").alias("last_forecast"))
    closes = (history.where(~is_missing(F.col("close"))).groupBy("ticker").agg(F.count("*").alias("_n")))
    flags = listed.select(F.col("Ticker").alias("ticker"), F.lit(True).alias("_listed"))
    j = stored.join(flags, "ticker", "left").join(closes, "ticker", "left")
    reason = (F.when(F.col("_listed").isNull(), F.lit("unlisted"))
              .when(F.coalesce(F.col("_n"), F.lit(0)) < 2, F.lit("too_few_closes")))
    return j.select("ticker", reason.alias("reason"), "last_forecast").where(F.col("reason").isNotNull())
