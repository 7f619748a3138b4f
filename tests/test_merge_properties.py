"""Merge rules against a plain-Python model on random small tables (invented rows)."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise import schemas as S
from tickwise.operators.merge import merge_history, merge_intraday

TICKERS = st.sampled_from(["A", "a", "B", " B"])
PRICE = st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False))

hist_rows = st.lists(st.tuples(st.integers(0, 5), PRICE, PRICE, PRICE, PRICE, st.integers(0, 100), TICKERS),
                     max_size=12, unique_by=lambda r: (r[0], r[6]))
bar_rows = st.lists(st.tuples(st.integers(0, 5), TICKERS, PRICE, PRICE, PRICE, PRICE, PRICE, PRICE),
                    max_size=12, unique_by=lambda r: (r[0], r[1]))


def _hist(spark, rows):
    return spark.createDataFrame([(date(2025, 4, 1) + timedelta(days=d), o, h, lo, c, v, t)
                                  for d, o, h, lo, c, v, t in rows], S.STOCK_HISTORY)


def _bars(spark, rows, end_shift):
    base = datetime(2025, 4, 4, 13, 0)
    return spark.createDataFrame([(base + timedelta(seconds=10 * w), base + timedelta(seconds=10 * w + end_shift), t,
                                   a, b, c, d, e, f) for w, t, a, b, c, d, e, f in rows], S.STOCK_REALTIME)


def _key(r):
    return tuple(str(v) for v in r)


@settings(max_examples=15, deadline=None)
@given(hist_rows, hist_rows)
def test_history_merge_model(spark, target, updates):
    got = sorted(_key(r) for r in merge_history(_hist(spark, target), _hist(spark, updates)).collect())
    model = {(d, t): (d, o, h, lo, c, v, t) for d, o, h, lo, c, v, t in target}
    model.update({(d, t): (d, o, h, lo, c, v, t) for d, o, h, lo, c, v, t in updates})
    want = sorted(_key(r) for r in _hist(spark, list(model.values())).collect())
    assert got == want
    again = merge_history(merge_history(_hist(spark, target), _hist(spark, updates)), _hist(spark, updates))
    assert sorted(_key(r) for r in again.collect()) == got


@settings(max_examples=15, deadline=None)
@given(bar_rows, bar_rows)
def test_intraday_merge_model(spark, target, updates):
    got = {(r.window_start, r.ticker): r for r in merge_intraday(_bars(spark, target, 10), _bars(spark, updates, 11)).collect()}
    stored = {(w, t): r for w, t, *r in target}
    new = {(w, t): r for w, t, *r in updates}
    assert len(got) == len(set(stored) | set(new))
    base = datetime(2025, 4, 4, 13, 0)
    for (w, t), r in got.items():
        k = (int((w - base).total_seconds() // 10), t)
        if k in new:
            m = new[k]
            assert [r.max_high, r.min_low, r.avg_close, r.close_price, r.total_volume] == list(m[1:])
            if k in stored:
                assert r.min_open == stored[k][0] and r.window_end == w + timedelta(seconds=10)
            else:
                assert r.min_open == m[0] and r.window_end == w + timedelta(seconds=11)
        else:
            assert [r.min_open, r.max_high, r.min_low, r.avg_close, r.close_price, r.total_volume] == list(stored[k])
