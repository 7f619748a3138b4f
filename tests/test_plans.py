"""Plan checks: filters reach the Parquet scan, columns are pruned, and Python
runs only where a grouped pandas function is the operator."""

import pytest

from tests.conftest import data_dir
from tickwise.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["intraday_series", "last_price", "intraday_unsettled"])
def test_today_filter_is_pushed_to_the_scan(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_history_range_filter_is_pushed(spark):
    plan = _plan(Q.series_long(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2025-03-05)" in plan


def test_window_bars_reads_only_the_value_column(spark):
    plan = _plan(Q.window_bars(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("name", ["window_bars", "bar_update_log", "price_change_feed", "session_flag",
                                  "series_long", "chart_dataset", "live_price", "forecast_trend_only",
                                  "vendor_bars_dedup", "quote_encode", "forecast_accuracy_by_ticker"])
def test_no_python_in_relational_queries(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_forecast_is_one_grouped_pandas_pass(spark):
    plan = _plan(Q.forecast_by_ticker(spark, data_dir("sf0.001")))
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_chart_of_one_symbol_reads_only_its_rows(spark):
    chart = Q.symbol_chart(spark, data_dir("sf0.001"), "bmz")
    assert _plan(chart).count("EqualTo(ticker,BMZ)") >= 3
    assert Q.symbol_chart(spark, data_dir("sf0.001"), "no such symbol").isEmpty()
