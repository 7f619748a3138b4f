"""Trading-session presets on hand-checked instants, in Spark and on the driver."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickwise.operators.quotes import in_session, session_open_at

U = timezone.utc
CASES = [
    (datetime(2024, 1, 30, 13, 30, tzinfo=U), (False, True, True)),
    (datetime(2024, 1, 30, 14, 30, tzinfo=U), (True, True, True)),
    (datetime(2024, 1, 30, 20, 0, tzinfo=U), (True, False, True)),
    (datetime(2024, 1, 30, 21, 0, tzinfo=U), (True, False, False)),
    (datetime(2024, 1, 30, 21, 0, 0, 1, tzinfo=U), (False, False, False)),
    (datetime(2024, 1, 27, 15, 0, tzinfo=U), (True, True, True)),  # a Saturday
    (datetime(2024, 3, 20, 13, 30, tzinfo=U), (True, True, True)),  # only the US on summer time
    (datetime(2024, 7, 1, 12, 30, tzinfo=U), (False, True, False)),
]


@pytest.mark.parametrize("session_tz", ["UTC", "America/Los_Angeles"])
def test_presets_in_spark(spark, session_tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "ts timestamp")
        got = [tuple(r) for r in df.select(*[in_session(F.col("ts"), s) for s in ("exchange", "collector", "browser")]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [e for _, e in CASES]


def test_presets_on_driver():
    for t, expected in CASES:
        assert tuple(session_open_at(t, s) for s in ("exchange", "collector", "browser")) == expected
