"""Stored-table maintenance: purges and reruns."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators.merge import purge, purge_before
from tickwise.plans import queries as Q
from tickwise.sources.tables import new_run_folder, read_given, realtime_table

CUTOFF = datetime(2025, 4, 3, 22, 0, tzinfo=timezone.utc)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_purge_before_drops_whole_hours_and_is_idempotent(spark):
    root = data_dir("sf0.01")
    path = new_run_folder(spark, "test_purge") + "/rt"
    table = realtime_table(spark, path).create(read_given(spark, root, "stock_realtime"))
    purge_before(table, CUTOFF)
    once = _rows(table.read())
    hours = {r[0] for r in spark.read.parquet(path).select("window_hour").distinct().collect()}
    assert hours and min(hours) >= int(CUTOFF.timestamp() // 3600)
    assert table.read().where(F.col("window_start") < F.lit(CUTOFF)).count() == 0
    purge_before(table, CUTOFF)
    assert _rows(table.read()) == once


def test_purge_keeps_schema(spark):
    root = data_dir("sf0.001")
    table = realtime_table(spark, new_run_folder(spark, "test_trunc") + "/rt").create(read_given(spark, root, "stock_realtime"))
    purge(table)
    purge(table)
    out = table.read()
    assert out.count() == 0 and out.columns == read_given(spark, root, "stock_realtime").columns


def test_forecast_job_rerun_gives_same_numbers(spark):
    root = data_dir("sf0.001")
    assert _rows(Q.forecast_job(spark, root)) == _rows(Q.forecast_job(spark, root))
