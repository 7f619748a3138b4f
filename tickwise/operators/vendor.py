"""Landed vendor bars: ticker list, session scans, normalization, de-duplication,
quarantine, latest bar, quote validation, encoding and rejects."""

from __future__ import annotations

import json
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas as S
from tickwise.functions.prices import cents_exact, cents_quote, is_missing, volume_or_zero, volume_truncated
from tickwise.functions.timefmt import LOCAL_TZ, leading_date

VENDOR_COLUMNS = [f.name for f in S.VENDOR_DAILY.fields]


def ticker_universe(symbol_list: DataFrame) -> DataFrame:
    """Non-null symbols of the ticker list, unchanged (repeats, case and spaces kept)."""
    return symbol_list.select("Ticker").where(F.col("Ticker").isNotNull())


def listed_symbols(symbol_list: DataFrame) -> DataFrame:
    """Distinct non-null symbols, exact text; used as the right side of semi joins."""
    return ticker_universe(symbol_list).distinct()


def daily_bar_scan(vendor: DataFrame, symbol_list: DataFrame, as_of: date) -> DataFrame:
    """One session's landed bars for the listed tickers, rows unchanged.

    The session filter is a range on the leading date text, and the ticker filter a
    semi join, so a symbol listed twice does not double rows.
    """
    session = vendor.where(session_prefilter(as_of) & (leading_date(F.col("Date")) == F.lit(as_of)))
    return session.join(listed_symbols(symbol_list), "Ticker", "left_semi").select(*VENDOR_COLUMNS)


def session_prefilter(as_of: date):
    """A text-prefix test implied by "the leading date is ``as_of``"; Parquet can
    evaluate it from column statistics, so other sessions' row groups are skipped."""
    return F.col("Date").startswith(as_of.isoformat())


def bars_normalize(vendor: DataFrame) -> DataFrame:
    """Landed bars in stored history form; no row is dropped or merged."""
    return vendor.select(*_normalized_columns())


def _normalized_columns():
    return [leading_date(F.col("Date")).alias("date"),
            cents_exact(F.col("Open")).alias("open"),
            cents_exact(F.col("High")).alias("high"),
            cents_exact(F.col("Low")).alias("low"),
            cents_exact(F.col("Close")).alias("close"),
            volume_or_zero(F.col("Volume")).alias("volume"),
            F.col("Ticker").alias("ticker")]


def vendor_bars_dedup(vendor: DataFrame) -> DataFrame:
    """Normalized bars, one per (date, ticker): latest download, then larger close.

    Rows without a date, or with a null or empty ticker, are left out.

    ``max`` over a struct is an ordinary aggregate, so duplicates of a busy key are
    combined map-side before the shuffle.
    """
    n = (vendor.select(*_normalized_columns(), "fetched_at")
         .where(F.col("date").isNotNull() & (F.col("ticker") != "")))
    best = F.max(F.struct("fetched_at", "close", "open", "high", "low", "volume")).alias("b")
    return (n.groupBy("date", "ticker").agg(best)
            .select("date", "b.open", "b.high", "b.low", "b.close", "b.volume", "ticker", "b.fetched_at"))


def daily_load_quarantine(vendor: DataFrame) -> DataFrame:
    """Vendor rows whose key cannot be formed: bad_date, else no_ticker (null or only white space)."""
    reason = (F.when(leading_date(F.col("Date")).isNull(), F.lit("bad_date"))
              .when(F.col("Ticker").isNull() | ~F.col("Ticker").rlike(r"\S"), F.lit("no_ticker")))
    return vendor.select(*VENDOR_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_bar(vendor: DataFrame) -> DataFrame:
    """The last bar per Ticker (greatest date, then latest download), unchanged and
    before any validity check."""
    d = leading_date(F.col("Date"))
    payload = F.struct(d.alias("_d"), "fetched_at", *[c for c in VENDOR_COLUMNS if c not in ("Ticker", "fetched_at")])
    return (vendor.where(d.isNotNull())
            .groupBy("Ticker").agg(F.max(payload).alias("b"))
            .select("b.Date", "b.Open", "b.High", "b.Low", "b.Close", "b.Volume", "Ticker", "b.fetched_at"))


def quotes_valid(latest: DataFrame) -> DataFrame:
    """Latest bars usable as quotes: Close and Volume present (other prices unchecked)."""
    return latest.where(~is_missing(F.col("Close")) & ~is_missing(F.col("Volume")))


def fetch_stamp(now: datetime, tz: str = LOCAL_TZ) -> str:
    """ISO-8601 text of the fetch instant in the collector's local offset."""
    return now.astimezone(ZoneInfo(tz)).isoformat()


def quote_payload(valid: DataFrame, now: datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """Quotes as typed columns: one fetch time, prices rounded, volume truncated."""
    return valid.select(
        F.lit(fetch_stamp(now, tz)).alias("Date"),
        cents_quote(F.col("Open")).alias("Open"),
        cents_quote(F.col("High")).alias("High"),
        cents_quote(F.col("Low")).alias("Low"),
        cents_quote(F.col("Close")).alias("Close"),
        volume_truncated(F.col("Volume")).alias("Volume"),
        F.col("Ticker"))


def quote_encode(valid: DataFrame, now: datetime, tz: str = LOCAL_TZ) -> DataFrame:
    """One JSON message per quote, stamped with the shared fetch time.

    Spark writes a NaN double as the string "NaN"; the message format carries it
    as the bare token NaN, so price fields are unquoted after serializing.
    """
    p = quote_payload(valid, now, tz)
    text = F.to_json(F.struct(*p.columns), {"ignoreNullFields": "false"})
    bare = F.regexp_replace(text, r'"(Open|High|Low|Close)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return p.select("Ticker", bare.alias("value"))


def quote_rejects(symbol_list: DataFrame, vendor: DataFrame) -> DataFrame:
    """Listed symbols without a quote: no_data (no readable bar) or missing_value
    (latest bar lacks Close or Volume)."""
    latest = latest_bar(vendor).select("Ticker", "Close", "Volume", F.lit(True).alias("_seen"))
    reason = (F.when(F.col("_seen").isNull(), F.lit("no_data"))
              .when(is_missing(F.col("Close")) | is_missing(F.col("Volume")), F.lit("missing_value")))
    return (listed_symbols(symbol_list)
            .join(latest, "Ticker", "left")
            .select(F.col("Ticker").alias("ticker"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def bars_wide_to_long(wide: DataFrame, ticker: str | None = None) -> DataFrame:
    """Turn a wide frame (``Date`` plus one bar struct column per ticker) into long
    bar rows tagged with the ticker. A flat frame (Open ... Volume columns) is one
    ticker's bars and needs ``ticker``. A frame with dates alone has no bars.

    Every struct is first cast to one all-nullable bar type, so a missing field
    stays null and is never read as 0.
    """
    struct_cols = [f.name for f in wide.schema.fields if isinstance(f.dataType, T.StructType)]
    if wide.columns == ["Date"]:
        return wide.sparkSession.createDataFrame([], T.StructType([wide.schema["Date"], *S.BAR_STRUCT, S.QUOTE["Ticker"]]))
    if not struct_cols:
        if ticker is None:
            raise ValueError("a flat frame needs the ticker it belongs to")
        return wide.select("Date", "Open", "High", "Low", "Close", "Volume", F.lit(ticker).alias("Ticker"))
    by_place = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])  # tickers may differ in case only
    # with thousands of tickers, one text for all columns is built much faster than an object for each
    bar = S.BAR_STRUCT.simpleString()
    places = [i for i, f in enumerate(wide.schema.fields) if isinstance(f.dataType, T.StructType)]
    bars = F.expr(f"array({', '.join(f'CAST(c{i} AS {bar})' for i in places)})")
    tickers = F.from_json(F.lit(json.dumps(struct_cols)), "array<string>")
    # missing bars are left out within the list, as planning a filter above so many columns takes long
    present = F.filter(F.arrays_zip(tickers.alias("Ticker"), bars.alias("bar")), lambda place: place["bar"].isNotNull())
    long = by_place.select(F.col(f"c{wide.columns.index('Date')}").alias("Date"), F.inline(present).alias("Ticker", "bar"))
    return long.select("Date", "bar.Open", "bar.High", "bar.Low", "bar.Close", "bar.Volume", "Ticker")


def vendor_history_drift(vendor: DataFrame, history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Where a landed vendor bar and a stored daily bar share (date, ticker), how far
    the vendor's (adjusted) close is from the stored close.

    The daily merge replaces stored values with the vendor's, so this report shows
    what a load would rewrite: ``close_diff = vendor_close - stored_close``,
    ``rel_diff = close_diff / |stored_close|`` (null when the stored close is 0) and
    ``drifted`` when ``|rel_diff|`` exceeds ``tolerance``. Pairs with a missing close
    on either side are reported with null differences.
    """
    v = vendor_bars_dedup(vendor).select("date", "ticker", F.col("close").alias("vendor_close"))
    h = history.select("date", "ticker", F.col("close").alias("stored_close"))
    diff = F.col("vendor_close") - F.col("stored_close")
    rel = F.when(F.col("stored_close") != 0, diff / F.abs(F.col("stored_close")))
    return (v.join(h, ["date", "ticker"])
            .select("date", "ticker", "vendor_close", "stored_close", diff.alias("close_diff"), rel.alias("rel_diff"),
                    (F.abs(rel) > F.lit(tolerance)).alias("drifted")))
