"""Quote encoding: the JSON text decodes back to the rounded values."""

import json
from datetime import datetime, timezone

from tests.conftest import data_dir
from tickwise.operators.quotes import decode_quotes
from tickwise.operators.vendor import quote_encode
from tickwise.plans import queries as Q

NOW = datetime(2025, 4, 4, 18, 0, tzinfo=timezone.utc)


def test_encode_golden(spark):
    # invented bars: exact half cents, NaN open, fractional volume
    rows = [("2025-04-04", float("nan"), 2.675, 2.665, 0.125, 12.9, "AAA", NOW)]
    df = spark.createDataFrame(rows, "Date string, Open double, High double, Low double, Close double, "
                                     "Volume double, Ticker string, fetched_at timestamp")
    (r,) = quote_encode(df, NOW).collect()
    msg = json.loads(r.value)
    assert r.Ticker == "AAA" and msg["Ticker"] == "AAA"
    assert msg["Date"].startswith("2025-04-04T20:00:00") and msg["Date"].endswith("+02:00")
    assert msg["Open"] != msg["Open"]  # NaN token survives
    assert (msg["High"], msg["Low"], msg["Close"], msg["Volume"]) == (2.68, 2.66, 0.12, 12)


def test_encode_decode_round_trip(spark):
    root = data_dir("sf0.01")
    enc = Q.quote_encode(spark, root)
    msgs = enc.selectExpr("0 AS partition", "CAST(row_number() OVER (ORDER BY Ticker) AS BIGINT) AS offset", "value")
    dec = {r.ticker: r for r in decode_quotes(msgs).collect()}
    enc_rows = {r.Ticker: json.loads(r.value) for r in enc.collect()}
    assert set(dec) == set(enc_rows)
    for t, m in enc_rows.items():
        d = dec[t]
        assert d.ts == datetime(2025, 4, 4, 18, 0)
        for f in ("Open", "High", "Low", "Close", "Volume"):
            a, b = m[f], getattr(d, f.lower())
            assert (a != a and b != b) or a == b
