"""Quote decoding and rejects on hand-made messages (all invented for the test)."""

from datetime import datetime, timezone

from tickwise.operators.quotes import decode_quotes, decode_rejects

MESSAGES = [
    (0, 1, '{"Date": "2025-04-04T15:00:00.5+02:00", "Open": NaN, "High": 2, "Low": 1, "Close": 1.5, "Volume": 10, "Ticker": "AB"}'),
    (0, 2, '{"Date": "2025-04-04T13:00:00Z", "Close": 3, "Ticker": "ab", "note": "xxxxxxxx"}'),
    (0, 3, '{"Date": "2025-04-04T15:00:00", "Close": 4, "Ticker": "AB"}'),
    (0, 4, '{"Date": "x", "Close": 4, "Ticker": "AB"}'),
    (0, 5, '{"Date": "2025-04-04T15:00:00Z", "Close": null, "Ticker": null}'),
    (0, 6, "oops"),
    (0, 7, ""),
    (0, 8, "[1, 2]"),
    (0, 9, '{"Date": '),
    (0, 10, None),
    (0, 11, "null"),
    (0, 12, "{}"),
]


def _df(spark):
    return spark.createDataFrame(MESSAGES, "partition int, offset bigint, value string")


def test_decode(spark):
    rows = {r.offset: r for r in decode_quotes(_df(spark)).collect()}
    assert len(rows) == len(MESSAGES)
    assert rows[1].ts == datetime(2025, 4, 4, 13, 0, 0, 500000)
    assert rows[1].open != rows[1].open  # NaN stays NaN
    assert rows[2].ticker == "ab" and rows[2].ts == datetime(2025, 4, 4, 13, 0)
    assert rows[3].ts == datetime(2025, 4, 4, 13, 0)  # no offset: Europe/Skopje, UTC+2 that day
    assert rows[4].ts is None and rows[4].ticker == "AB"
    for o in (6, 7, 8, 9, 10, 11, 12):
        assert rows[o].ticker is None and rows[o].ts is None and rows[o].close is None


def test_text_around_an_object_makes_it_unreadable(spark):
    quote = '{"Date": "2025-04-04T13:00:00Z", "Ticker": "A", "note": %s}'
    values = {quote % '"[x]"': "A", quote % "[1, [2]]": "A", f" {quote % 1}\n": "A"}
    broken = ["%s] junk", "%s], [%s", "%s]}", "%s}], {", "%s, %s", "%s] []", "[%s]", "%s}"]
    values |= {b.replace("%s", quote % '"]"'): None for b in broken}
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    assert {r.offset: r.ticker for r in decode_quotes(rows).collect()} == dict(enumerate(values.values()))


def test_decode_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.offset: r.us for r in decode_quotes(_df(spark)).select("offset", F.unix_micros("ts").alias("us")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(datetime(2025, 4, 4, 13, 0, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert rows[2] == expected and rows[3] == expected


def test_rejects(spark):
    got = {r.offset: r.reason for r in decode_rejects(_df(spark)).collect()}
    assert got == {4: "bad_time", 5: "no_ticker", 6: "unparseable", 7: "unparseable", 8: "unparseable",
                   9: "unparseable", 10: "unparseable", 11: "unparseable", 12: "bad_time"}
