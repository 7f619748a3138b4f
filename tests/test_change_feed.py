"""The blocked price-change scan against a brute-force per-ticker replay."""

import random
from datetime import datetime, timedelta, timezone

from tickwise.operators.quotes import price_change_feed


def _msg(ts, ticker, close):
    c = "null" if close is None else repr(close)
    return f'{{"Date": "{ts.isoformat()}", "Close": {c}, "Ticker": "{ticker}"}}'


def _brute(rows):
    """rows: (broker_ts, partition, offset, ticker, event_ts, close) -> emitted (partition, offset)."""
    out, state = [], {}
    for b, p, o, t, ts, c in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        ws = ts - timedelta(seconds=ts.second % 10, microseconds=ts.microsecond)
        st = state.setdefault(t, {"latest": None, "win": {}, "sent": None})
        win = st["win"]
        if c is not None:
            win[ws] = c if win.get(ws) is None else max(win[ws], c)
        else:
            win.setdefault(ws, None)
        st["latest"] = ws if st["latest"] is None else max(st["latest"], ws)
        point = (st["latest"], win.get(st["latest"]))
        if st["sent"] is None or point != st["sent"]:
            out.append((p, o))
            st["sent"] = point
    return sorted(out)


def test_golden_sequence(spark):
    # made-up updates: first, unchanged, new price, new window, revision of an older window
    t0 = datetime(2025, 4, 4, 12, 30, 0, tzinfo=timezone.utc)
    seq = [(t0, 10.0), (t0 + timedelta(seconds=1), 10.0), (t0 + timedelta(seconds=2), 11.0),
           (t0 + timedelta(seconds=10), 11.0), (t0 + timedelta(seconds=3), 12.0)]
    rows = [(0, i, _msg(ts, "AAA", c), datetime(2025, 4, 4, 13, 0, i)) for i, (ts, c) in enumerate(seq)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string, timestamp timestamp")
    got = sorted(r.offset for r in price_change_feed(df).collect())
    assert got == [0, 2, 3]


def test_blocks_match_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2025, 4, 4, 13, 0, tzinfo=timezone.utc)
    rows, spark_rows = [], []
    for i in range(600):
        ticker = rnd.choice(["HOT", "HOT", "HOT", "B", "C"])
        broker = base + timedelta(seconds=rnd.randint(0, 300))
        event = broker - timedelta(seconds=rnd.choice([0, 0, 0, 3, 12, 40]))
        close = rnd.choice([None, 1.0, 2.0, 3.0, 2.0])
        p = rnd.randint(0, 2)
        rows.append((broker, p, i, ticker, event, close))
        spark_rows.append((p, i, _msg(event, ticker, close), broker))
    df = spark.createDataFrame(spark_rows, "partition int, offset bigint, value string, timestamp timestamp")
    for block in (5, 60, 100000):
        got = sorted((r.partition, r.offset) for r in price_change_feed(df, block_seconds=block).collect())
        assert got == _brute(rows), block


def test_ticks_are_sorted_once_for_each_reading(spark, capsys):
    messages = spark.createDataFrame([], "partition int, offset bigint, value string, timestamp timestamp")
    price_change_feed(messages).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line and "timestamp" in line]
    assert len(sorts) == 2  # one for the points, one for the ends of the blocks
