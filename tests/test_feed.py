"""The feed report and the ticker list file, on rows made up for the test."""

import csv
import random
from datetime import date, datetime, timedelta

import pytest

from tickwise import schemas as S
from tickwise.operators.feed import block_summaries, day_bars, feed_report
from tickwise.sources.files import read_ticker_list


def message(offset, ticker, arrival, sent=None, close=1, volume=2):
    value = (f'{{"Date": "{(sent or arrival).isoformat()}Z", "Open": NaN, "High": 3, "Close": {close}, '
             f'"Volume": {volume}, "Ticker": "{ticker}"}}')
    return value, "quotes", 0, offset, arrival


def test_silence_is_the_same_for_every_block_length(spark, monkeypatch):
    rng, start = random.Random(4), datetime(2025, 4, 4, 13, 0)
    arrivals = {t: sorted(start + timedelta(seconds=rng.expovariate(1 / gap), milliseconds=i * gap * 900) for i in range(80))
                for t, gap in (("BUSY", 1), ("calm", 60))} | {"ONCE": [start]}
    rows = [message(i, t, a) for t, times in arrivals.items() for i, a in enumerate(times)]
    rows += [message(900, "calm", arrivals["calm"][-1], arrivals["calm"][-1] - timedelta(minutes=11))]
    rows += [(rows[0][0], "quotes", 1, 5, start + timedelta(hours=2))]
    messages = spark.createDataFrame(rows, S.TOPIC_RECORD)
    listed = spark.createDataFrame([("BUSY",), ("SILENT",)], S.SYMBOL_LIST)
    arrivals["BUSY"].append(start + timedelta(hours=2))
    arrivals["calm"].append(arrivals["calm"][-1])
    for seconds in (1, 60, 10_000):
        monkeypatch.setattr(block_summaries, "__defaults__", (seconds,))
        got = {r.ticker: r for r in feed_report(messages, listed).collect()}
        assert set(got) == {*arrivals, "SILENT"}
        for t, times in arrivals.items():
            silence = max(((b - a).total_seconds() for a, b in zip(times, times[1:])), default=None)
            assert (got[t].n_ticks, got[t].max_silence_s) == (len(times), silence)
        assert tuple(got["SILENT"]) == ("SILENT", 0, 0, 0, None, None, None)
        assert (got["BUSY"].n_repeats, got["BUSY"].n_late, got["calm"].n_repeats, got["calm"].n_late) == (1, 1, 0, 1)


def test_the_last_complete_quote_makes_the_day_bar(spark):
    at = datetime(2025, 4, 4, 13, 0)
    rows = [message(1, "A", at, close=5, volume=10.9), message(2, "A", at, close=6, volume=11.9),
            message(3, "A", at + timedelta(hours=1), close="null"), message(4, "A", at + timedelta(hours=9), close=9),
            message(5, "a", at), message(6, "B", at, volume="NaN")]
    listed = spark.createDataFrame([("A",), ("B",)], S.SYMBOL_LIST)
    got = day_bars(spark.createDataFrame(rows, S.TOPIC_RECORD), listed, date(2025, 4, 4)).collect()
    assert [tuple(r) for r in got] == [(date(2025, 4, 4), None, 3.0, None, 6.0, 11, "A")]


SYMBOLS = ["AB", "ab", " AB ", "\tX", "NA", "null", "nan", "007", "a,b", 'say "hi"', '"', "back\\slash", "two\nlines",
           "two\r\nlines", "été", "#x", "", "AB", "-", "'", "\\"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_symbols_survive_the_csv_file(spark, tmp_path, quoting, line_end):
    path = tmp_path / "tickers.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, quoting=quoting, lineterminator=line_end).writerows([["Ticker"], *([s] for s in SYMBOLS)])
    assert [r.Ticker for r in read_ticker_list(spark, str(path)).collect()] == [
        s if line_end == "\n" else s.replace("\r\n", "\n") for s in SYMBOLS if s]


def test_a_ticker_list_with_a_header_only(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("Ticker\n")
    assert read_ticker_list(spark, str(tmp_path / "empty.csv")).count() == 0
