"""Made-up messages at the edge of what counts as one readable quote."""

import pytest

from tickwise.operators.quotes import decode_rejects, ticks
from tickwise.operators.vendor import bars_wide_to_long, daily_load_quarantine

DATE = '"Date": "2025-04-04T15:00:00+02:00"'

CASES = [
    (f'{{{DATE}, "Ticker": "A", "Close": 1.5}}', None),
    (f'\t\n{{{DATE}, "Ticker": "A"}}', None),
    (f'{{{DATE}, "Ticker": "A"}} tail', "unparseable"),
    (f'{{{DATE}, "Ticker": "A"}}{{{DATE}, "Ticker": "B"}}', "unparseable"),
    (f'{{{DATE}, "Ticker": "A"}},{{{DATE}, "Ticker": "B"}}', "unparseable"),
    (f'{{{DATE}, "Ticker": "A", "Close": "text"}}', None),
    ('{"Date": "12:30:00", "Ticker": "A"}', "bad_time"),
    (f"{{{DATE}}}", "no_ticker"),
    ("oops", "unparseable"),
    ("", "unparseable"),
    ("[]", "unparseable"),
    ("null", "unparseable"),
    (None, "unparseable"),
]


def test_every_message_is_one_tick_or_one_reject(spark):
    rows = [(value, 0, i) for i, (value, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "value string, partition int, offset long")
    accepted = {r.offset for r in ticks(messages, keep=("offset",)).collect()}
    rejected = {r.offset: r.reason for r in decode_rejects(messages).collect()}
    assert accepted == {i for i, (_, reason) in enumerate(CASES) if reason is None}
    assert rejected == {i: reason for i, (_, reason) in enumerate(CASES) if reason}


def test_only_messages_with_a_closing_bracket_are_parsed_twice(spark):
    messages = spark.createDataFrame([("{}", 0, 1)], "value string, partition int, offset long")
    plan = decode_rejects(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2 and "NOT Contains(value" in plan


def test_tickers_that_differ_in_case(spark):
    bar = "struct<Open: double, High: double, Low: double, Close: double, Volume: double>"
    wide = spark.createDataFrame([("2025-04-04", (1.0,) * 5, (2.0,) * 5)], f"Date string, abc {bar}, ABC {bar}")
    assert {(r.Ticker, r.Close) for r in bars_wide_to_long(wide).collect()} == {("abc", 1.0), ("ABC", 2.0)}


def test_a_frame_with_dates_alone_has_no_bars(spark):
    empty = bars_wide_to_long(spark.createDataFrame([("2025-04-04",)], "Date string"))
    assert empty.columns == ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"] and empty.count() == 0


@pytest.mark.parametrize("ticker", [None, "", " ", "\t"])
def test_blank_tickers_are_set_aside(spark, ticker):
    columns = "Date string, Open double, High double, Low double, Close double, Volume double, Ticker string, fetched_at timestamp"
    row = spark.createDataFrame([("2025-04-04", 1.0, 1.0, 1.0, 1.0, 1.0, ticker, None)], columns)
    assert daily_load_quarantine(row).count() == 1
