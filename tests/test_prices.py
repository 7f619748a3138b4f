"""Cent rounding against Python's own rules, on chosen and random doubles."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.functions.prices import cents_exact, cents_quote, volume_or_zero


def _apply(spark, values, fn):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_daily_rule_matches_python_round_on_ties(spark):
    values = [0.125, 1.005, 2.665, 2.675, 0.5, 1.115, 10.005, -2.675, -0.125, 123.455]
    assert _apply(spark, values, cents_exact) == [round(v, 2) for v in values]


def test_quote_rule_rounds_the_double_product(spark):
    values = [0.125, 1.005, 2.665, 2.675]
    assert _apply(spark, values, cents_quote) == [0.12, 1.0, 2.66, 2.68]
    assert _apply(spark, values, cents_quote) == [float(np.rint(v * 100) / 100) for v in values]


def test_nan_handling(spark):
    out = _apply(spark, [float("nan")], cents_exact)
    assert out == [None]
    q = _apply(spark, [float("nan")], cents_quote)
    assert np.isnan(q[0])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                          st.integers(min_value=-10**7, max_value=10**7).map(lambda k: k / 1000)),
                min_size=1, max_size=200))
def test_daily_rule_random(spark, values):
    assert _apply(spark, values, cents_exact) == [round(v, 2) for v in values]


def test_daily_rule_on_landed_prices(spark):
    v = spark.read.parquet(f"{data_dir('sf0.01')}/vendor_daily.parquet")
    rows = v.select("Close", cents_exact(F.col("Close")).alias("c")).where("Close IS NOT NULL AND NOT isnan(Close)").collect()
    assert rows and all(r.c == round(r.Close, 2) for r in rows)


def test_volume(spark):
    df = spark.createDataFrame([(12.9,), (float("nan"),), (None,), (-3.7,)], "v double")
    assert [r[0] for r in df.select(volume_or_zero(F.col("v"))).collect()] == [12, 0, 0, -3]
