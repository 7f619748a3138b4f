"""Return peers against plain correlation of each pair, on prices made up for the test."""

from datetime import date, timedelta

import numpy as np
import pytest

from tickwise.operators.peers import return_peers

AS_OF = date(2025, 4, 4)
DAYS = [AS_OF - timedelta(days=n) for n in range(39, -1, -1)]
MIN_DAYS = 15


def prices() -> dict[str, list[float | None]]:
    """40 days: tickers with a common factor, gaps, copies, a halted one, and one with a huge jump."""
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.01, 40)
    closes = {f"T{i:02}": (50 * np.cumprod(1 + i / 10 * market + rng.normal(0, 0.01, 40))).tolist() for i in range(12)}
    closes["t00"] = closes["T00"]
    closes["É"] = closes["T00"]
    closes["HALT"] = [7.0] * 40
    closes["JUMP"] = [c if n < 20 else c * 1e7 for n, c in enumerate(closes["T03"])]
    closes["LATE"] = [None] * 30 + closes["T04"][30:]
    closes["GAPS"] = [(None, 0.0, float("nan"), float("inf"), c)[n % 5 if n % 3 else 4] for n, c in enumerate(closes["T05"])]
    # halted on all days that it shares with HALF, but not on the others
    closes["HALF"] = closes["T06"][:20] + [None] * 20
    closes["REST"] = [3.0] * 20 + closes["T07"][20:]
    return closes


def changes(closes: list[float | None]) -> dict[int, float]:
    usable = [(day, c) for day, c in enumerate(closes) if c is not None and 0 < c < float("inf")]
    return {day: c / before - 1 for (_, before), (day, c) in zip(usable, usable[1:])}


def expected(closes: dict[str, list[float | None]], top: int) -> list[tuple]:
    moves, rows = {t: changes(c) for t, c in closes.items()}, []
    for ticker, x in moves.items():
        found = []
        for peer, y in moves.items():
            days = sorted(x.keys() & y.keys())
            a, b = [x[d] for d in days], [y[d] for d in days]
            if peer != ticker and len(days) >= MIN_DAYS and len(set(a)) > 1 and len(set(b)) > 1:
                found.append((-round(np.corrcoef(a, b)[0, 1], 9), peer, len(days)))
        rows += [(ticker, rank, peer, round(-r, 7) + 0.0, n) for rank, (r, peer, n) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_tickers", [1000, 4])
def test_peers_equal_plain_correlation(spark, block_tickers):
    closes = prices()
    rows = [(ticker, day, close) for ticker, series in closes.items() for day, close in zip(DAYS, series)]
    history = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = return_peers(history, AS_OF, days=60, min_days=MIN_DAYS, top=4, block_tickers=block_tickers).collect()
    assert sorted((r.ticker, r.rank, r.peer, round(r.correlation, 7) + 0.0, r.n_days) for r in found) == expected(closes, 4)
    assert not {"HALT", "LATE"} & {r.ticker for r in found}
    figures = {(r.ticker, r.peer): r.correlation for r in found}
    assert all(figures.get((peer, ticker), r) == r for (ticker, peer), r in figures.items())


def test_changes_before_and_after_the_range_do_not_count(spark):
    rows = [(t, day, 10.0 + (n * k) % 7) for t, k in (("A", 3), ("B", 5)) for n, day in enumerate(DAYS)]
    history = spark.createDataFrame(rows, "ticker string, date date, close double")
    assert {r.n_days for r in return_peers(history, DAYS[30], days=20, min_days=5).collect()} == {21}


def test_no_history_gives_no_rows(spark):
    assert return_peers(spark.createDataFrame([], "ticker string, date date, close double"), AS_OF).collect() == []
