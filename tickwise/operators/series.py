"""Chart and price queries over stored daily and intraday bars.

A point is (ticker, source, window_start, close_price): daily closes become
``history`` points at local midnight of their date, window bars ``intraday``
points. "Today" is the local day of ``as_of`` in ``tz``, applied as a half-open
range on the bare ``window_start`` column so it reaches the scan as a pushed
filter.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.prices import is_missing
from tickwise.functions.timefmt import LOCAL_TZ, day_bounds, local_date_of, local_midnight
from tickwise.operators.quotes import session_open_at

# Calendar days back from as_of for each chart range; anything else means 3650.
RANGE_DAYS = {"5d": 5, "1mo": 30, "6mo": 180, "1y": 365, "5y": 1825, "10y": 3650}
DEFAULT_RANGE_DAYS = 3650
CHART_RANGES = ("5d", "1mo", "6mo", "1y", "5y", "10y")


def range_days(range_name: str | None) -> int:
    return RANGE_DAYS.get(range_name, DEFAULT_RANGE_DAYS)


def _symbols(df: DataFrame, symbols: list[str] | None, col: str = "ticker") -> DataFrame:
    return df if symbols is None else df.where(F.col(col).isin(list(symbols)))


def intraday_today(realtime: DataFrame, as_of: date, tz: str = LOCAL_TZ) -> DataFrame:
    start, end = day_bounds(as_of, tz)
    return realtime.where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))


def intraday_points(realtime: DataFrame) -> DataFrame:
    return realtime.select("ticker", F.lit("intraday").alias("source"), "window_start", "close_price")


def history_points(history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return history.select("ticker", F.lit("history").alias("source"),
                          local_midnight(F.col("date"), tz).alias("window_start"),
                          F.col("close").alias("close_price"))


def intraday_series(realtime: DataFrame, as_of: date, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Today's window closes per ticker, ordered by ticker then time."""
    return intraday_points(_symbols(intraday_today(realtime, as_of, tz), symbols)).orderBy("ticker", "window_start")


def history_since(history: DataFrame, as_of: date, days: int) -> DataFrame:
    return history.where(F.col("date") >= F.lit(as_of - timedelta(days=days)))


def history_range(history: DataFrame, as_of: date, range_name: str | None, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Daily close points with date >= as_of - N days (no upper bound)."""
    return history_points(_symbols(history_since(history, as_of, range_days(range_name)), symbols), tz)


def history_ranges(history: DataFrame, as_of: date, ranges=CHART_RANGES, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Daily close points for several ranges in one scan: each row is tagged with
    every range it falls into (the longest range bounds the scan)."""
    widest = max(range_days(r) for r in ranges)
    h = _symbols(history_since(history, as_of, widest), symbols)
    tags = F.array(*[F.when(F.col("date") >= F.lit(as_of - timedelta(days=range_days(r))), F.lit(r)) for r in ranges])
    return (h.withColumn("range", F.explode(F.array_compact(tags)))
            .select("range", "ticker", F.lit("history").alias("source"),
                    local_midnight(F.col("date"), tz).alias("window_start"), F.col("close").alias("close_price")))


def has_bar_on(history: DataFrame, as_of: date) -> DataFrame:
    """Tickers with a daily bar dated ``as_of`` (a null close still counts)."""
    return history.where(F.col("date") == F.lit(as_of)).select("ticker")


def intraday_unsettled(realtime: DataFrame, history: DataFrame, as_of: date, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Today's intraday points only for tickers with no daily bar dated today."""
    today = _symbols(intraday_today(realtime, as_of, tz), symbols)
    return intraday_points(today.join(has_bar_on(history, as_of), "ticker", "left_anti"))


def _ordered(points: DataFrame) -> DataFrame:
    # 'history' sorts before 'intraday'
    return points.orderBy("ticker", "source", "window_start")


def series_5d_points(history: DataFrame, realtime: DataFrame, as_of: date, tz: str = LOCAL_TZ,
                     symbols=None) -> DataFrame:
    h = history_range(history, as_of, "5d", tz, symbols)
    i = intraday_points(_symbols(intraday_today(realtime, as_of, tz), symbols))
    return h.unionByName(i)


def series_5d(history: DataFrame, realtime: DataFrame, as_of: date, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Five-day history, always followed by all of today's intraday points."""
    return _ordered(series_5d_points(history, realtime, as_of, tz, symbols))


def series_long_points(history: DataFrame, realtime: DataFrame, as_of: date, range_name: str = "1mo",
                       tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    h = history_range(history, as_of, range_name, tz, symbols)
    i = intraday_unsettled(realtime, history, as_of, tz, symbols)
    return h.unionByName(i)


def series_long(history: DataFrame, realtime: DataFrame, as_of: date, range_name: str = "1mo",
                tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Longer-range history, then today's intraday points unless today's bar exists."""
    return _ordered(series_long_points(history, realtime, as_of, range_name, tz, symbols))


def price_series_points(history: DataFrame, realtime: DataFrame, as_of: date, range_name: str | None,
                        tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Unordered points of a chart range: 1d today's points, 5d the five-day form,
    anything else the long form."""
    if range_name == "1d":
        return intraday_points(_symbols(intraday_today(realtime, as_of, tz), symbols))
    if range_name == "5d":
        return series_5d_points(history, realtime, as_of, tz, symbols)
    return series_long_points(history, realtime, as_of, range_name, tz, symbols)


def price_series(history: DataFrame, realtime: DataFrame, as_of: date, range_name: str | None,
                 tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Chart series for any range name, in chart order."""
    return _ordered(price_series_points(history, realtime, as_of, range_name, tz, symbols))


def price_series_ranges(history: DataFrame, realtime: DataFrame, as_of: date, ranges, tz: str = LOCAL_TZ,
                        symbols=None) -> DataFrame:
    """Several ranges at once, each row tagged with its range, from one scan of
    history and one pass over today's intraday points (instead of one plan per
    range): a daily row is tagged with every range it falls in; an intraday point
    with 1d and 5d always, and with longer ranges only when its ticker has no
    daily bar dated ``as_of``."""
    ranges = list(ranges)
    hist_ranges = [r for r in ranges if r != "1d"]
    long_ranges = [r for r in ranges if r not in ("1d", "5d")]
    parts = []
    if hist_ranges:
        widest = max(range_days(r) for r in hist_ranges)
        h = _symbols(history_since(history, as_of, widest), symbols)
        tags = F.array_compact(F.array(*[
            F.when(F.col("date") >= F.lit(as_of - timedelta(days=range_days(r))), F.lit(r)) for r in hist_ranges]))
        parts.append(h.withColumn("range", F.explode(tags)).select(
            "range", "ticker", F.lit("history").alias("source"),
            local_midnight(F.col("date"), tz).alias("window_start"), F.col("close").alias("close_price")))
    always = [r for r in ranges if r in ("1d", "5d")]
    if always or long_ranges:
        today = _symbols(intraday_today(realtime, as_of, tz), symbols)
        if long_ranges:
            settled = has_bar_on(history, as_of).distinct().withColumn("_settled", F.lit(True))
            today = today.join(settled, "ticker", "left")
            settled_flag = F.col("_settled").isNotNull()
        else:
            settled_flag = F.lit(True)
        tags = F.array_compact(F.array(*[F.lit(r) for r in always],
                                       *[F.when(~settled_flag, F.lit(r)) for r in long_ranges]))
        parts.append(today.withColumn("range", F.explode(tags)).select(
            "range", "ticker", F.lit("intraday").alias("source"), "window_start", "close_price"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest_per_ticker(points: DataFrame, order_cols: list[str]) -> DataFrame:
    """Top-1 per ticker as a max over a struct: an aggregate with partial
    aggregation, so a busy ticker does not pile up in one task."""
    payload = [c for c in points.columns if c != "ticker"]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *payload)).alias("b")
    return points.groupBy("ticker").agg(best).select("ticker", *[F.col(f"b.{c}").alias(c) for c in payload])


def last_price(realtime: DataFrame, as_of: date, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Each ticker's latest intraday point of today; none, no row."""
    pts = intraday_points(_symbols(intraday_today(realtime, as_of, tz), symbols))
    return _latest_per_ticker(pts, ["window_start"]).select("ticker", "source", "window_start", "close_price")


def live_price(realtime: DataFrame, now: datetime, tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Latest point per ticker: of any day while the exchange is open at ``now``,
    else of the local day of ``now``. ``symbol`` is the upper-cased ticker."""
    open_now = session_open_at(now, "exchange")
    rows = _symbols(realtime, symbols)
    if not open_now:
        rows = intraday_today(rows, local_date_of(now, tz), tz)
    best = _latest_per_ticker(rows.select("ticker", "window_start", "close_price"), ["window_start"])
    return best.select("ticker", F.upper("ticker").alias("symbol"), "window_start", "close_price")


def day_movers(realtime: DataFrame, history: DataFrame, as_of: date, tz: str = LOCAL_TZ) -> DataFrame:
    """Each ticker's latest intraday price of ``as_of`` against its previous usable daily close.

    A missing latest price gives no row; an earlier one never stands in for it. Daily
    bars dated ``as_of`` play no part. ``pct_change`` is null when the close was 0.
    """
    latest = last_price(realtime, as_of, tz).where(~is_missing(F.col("close_price")))
    closes = history.where((F.col("date") < F.lit(as_of)) & ~is_missing(F.col("close")))
    previous = closes.groupBy("ticker").agg(F.max(F.struct("date", "close")).alias("prev"))
    change = F.col("price") - F.col("prev_close")
    return (latest.join(previous, "ticker")
            .select("ticker", F.col("close_price").alias("price"), F.col("prev.date").alias("prev_date"),
                    F.col("prev.close").alias("prev_close"))
            .withColumn("change", change)
            .withColumn("pct_change", F.when(F.col("prev_close") != 0, F.col("change") / F.col("prev_close") * 100)))


def series_last_point(series: DataFrame) -> DataFrame:
    """Last point of a stitched series per ticker: its latest intraday point, else
    its latest daily point (even with a null close)."""
    pts = series.withColumn("_is_intraday", F.col("source") == F.lit("intraday"))
    return _latest_per_ticker(pts.select("ticker", "_is_intraday", "source", "window_start", "close_price"),
                              ["_is_intraday", "window_start"]).select("ticker", "source", "window_start", "close_price")


def distinct_symbols(history: DataFrame) -> DataFrame:
    return history.select("ticker").distinct()


def forecast_series(analysis: DataFrame, symbols=None) -> DataFrame:
    """Stored forecasts as (ticker, ds, yhat, bounds), ordered by ticker and date."""
    return (_symbols(analysis, symbols)
            .select("ticker", F.col("forecast_date").alias("ds"), "yhat", "yhat_lower", "yhat_upper")
            .orderBy("ticker", "ds"))


def chart_dataset(history: DataFrame, realtime: DataFrame, analysis: DataFrame, now: datetime,
                  range_name: str | None = "1mo", tz: str = LOCAL_TZ, symbols=None) -> DataFrame:
    """Chart rows (ticker, series, x, y): the stitched price series, a live starting
    point (the series' last point inside the browser session, else today's last
    price) and, unless the range is 1d, the stored forecast."""
    as_of = local_date_of(now, tz)
    series = price_series_points(history, realtime, as_of, range_name, tz, symbols)
    point = [F.col("window_start").alias("x"), F.col("close_price").alias("y")]
    if session_open_at(now, "browser"):  # the last point of each series appears twice, from one pass
        latest_first = Window.partitionBy("ticker").orderBy((F.col("source") == "intraday").desc(), F.desc("window_start"))
        kinds = F.when(F.row_number().over(latest_first) == 1, F.array(F.lit("price"), F.lit("live"))).otherwise(
            F.array(F.lit("price")))
        out = series.withColumn("kinds", kinds).select("ticker", F.explode("kinds").alias("series"), *point)
    else:
        live = last_price(realtime, as_of, tz, symbols)
        out = series.select("ticker", F.lit("price").alias("series"), *point).unionByName(
            live.select("ticker", F.lit("live").alias("series"), *point))
    if range_name != "1d":
        fc = _symbols(analysis, symbols).select("ticker", F.lit("forecast").alias("series"),
                                                local_midnight(F.col("forecast_date"), tz).alias("x"),
                                                F.col("yhat").alias("y"))
        out = out.unionByName(fc)
    return out


def symbol_chart(history: DataFrame, realtime: DataFrame, analysis: DataFrame, typed: str, now: datetime,
                 range_name: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """``(series, x, y)`` for one chart request: ``chart_dataset`` of the symbol a user typed.

    The text is upper-cased and then matches tickers exactly; an unknown symbol gives no
    rows. The symbol reaches the scans as a pushed filter.
    """
    return chart_dataset(history, realtime, analysis, now, range_name, tz, [typed.upper()]).select("series", "x", "y")
