"""Streaming jobs end to end: each must agree with the batch computation."""

from datetime import date, datetime, timedelta, timezone
from tickwise import schemas as S
from tickwise.operators.merge import purge, purge_before, upsert_intraday, upsert_intraday_batch
from tickwise.plans import jobs
from tickwise.sources.tables import new_run_folder, realtime_table

MEASURES = ["window_end", "max_high", "min_low", "avg_close", "close_price", "total_volume"]


def _by_key(df, cols):
    return {(r.window_start, r.ticker): tuple(round(v, 6) if isinstance(v, float) and v == v else ("nan" if isinstance(v, float) else v)
                                              for v in (r[c] for c in cols))
            for r in df.collect()}


def quotes(spark, rows, first_offset=0):
    """Made-up messages, one for each (event time, ticker, close)."""
    return spark.createDataFrame(
        [(f'{{"Date": "{at}Z", "Close": {close}, "Ticker": "{ticker}"}}', "t", 0, first_offset + i, datetime(2025, 4, 4))
         for i, (at, ticker, close) in enumerate(rows)], S.TOPIC_RECORD)


def bar(spark, second, ticker, value):
    """One made-up bar of a window that starts ``second`` seconds after one o'clock."""
    start = datetime(2025, 4, 4, 13) + timedelta(seconds=second)
    return spark.createDataFrame([(start, start + timedelta(seconds=10), ticker, *[value] * 6)], S.STOCK_REALTIME)


def test_a_new_merge_or_purge_takes_appended_batches_along(spark):
    table = realtime_table(spark, new_run_folder(spark, "test_along") + "/bars").create(bar(spark, 0, "A", 1.0))
    upsert_intraday_batch(table, bar(spark, 0, "A", 2.0), 7)
    upsert_intraday(table, bar(spark, 0, "A", 3.0))
    assert [(r.min_open, r.close_price) for r in table.read().collect()] == [(1.0, 3.0)]
    upsert_intraday_batch(table, bar(spark, 3600, "B", 2.0), 8)
    purge_before(table, datetime(2025, 4, 4, 14, tzinfo=timezone.utc))
    assert [r.ticker for r in table.read().collect()] == ["B"]
    purge(table)
    assert table.read().isEmpty()
