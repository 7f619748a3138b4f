"""Table merges: hand-made cases (invented rows) and rerun idempotence."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise import schemas as S
from tickwise.operators.merge import merge_intraday, upsert_history
from tickwise.operators.vendor import vendor_bars_dedup
from tickwise.sources.tables import history_table, new_run_folder, read_given


def _rows(table):
    return sorted(tuple(str(v) for v in r) for r in table.read().collect())


def test_intraday_merge_keeps_stored_min_open_and_window_end(spark):
    w = datetime(2024, 1, 30, 14, 30)
    e = datetime(2024, 1, 30, 14, 30, 10)
    stored = spark.createDataFrame([(w, e, "AAA", 9.5, 13.0, 9.0, 10.5, 11.0, 250.0),
                                    (w, e, "OLD", 1.0, None, 1.0, 1.0, 1.0, 1.0)], S.STOCK_REALTIME)
    update = spark.createDataFrame([(w, datetime(2024, 1, 30, 14, 31), "AAA", 8.0, 13.0, 7.0, 10.0, None, 300.0),
                                    (w, e, "NEW", 2.0, 2.0, 2.0, 2.0, 2.0, 2.0)], S.STOCK_REALTIME)
    got = {r.ticker: r for r in merge_intraday(stored, update).collect()}
    assert got["AAA"].min_open == 9.5 and got["AAA"].window_end == e
    assert got["AAA"].min_low == 7.0 and got["AAA"].close_price is None and got["AAA"].total_volume == 300.0
    assert got["OLD"].max_high is None and got["NEW"].min_open == 2.0


def test_history_upsert_is_idempotent(spark):
    root = data_dir("sf0.001")
    table = history_table(spark, new_run_folder(spark, "test_upsert") + "/h").create(read_given(spark, root, "stock_history"))
    updates = vendor_bars_dedup(read_given(spark, root, "vendor_daily")).drop("fetched_at")
    upsert_history(table, updates)
    once = _rows(table)
    upsert_history(table, updates)
    assert _rows(table) == once
    keys = table.read().groupBy("date", "ticker").count().where("count > 1").count()
    assert keys == 0


def test_empty_updates_change_nothing(spark):
    root = data_dir("sf0.001")
    table = history_table(spark, new_run_folder(spark, "test_empty") + "/h").create(read_given(spark, root, "stock_history"))
    before = _rows(table)
    upsert_history(table, spark.createDataFrame([], S.STOCK_HISTORY))
    assert _rows(table) == before


def test_only_touched_months_are_rewritten(spark):
    root = data_dir("sf0.001")
    path = new_run_folder(spark, "test_touch") + "/h"
    table = history_table(spark, path).create(read_given(spark, root, "stock_history"))
    files_before = {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    upd = spark.createDataFrame([(date(2025, 4, 4), 1.0, 1.0, 1.0, 1.0, 1, "ZZZ")], S.STOCK_HISTORY)
    upsert_history(table, upd)
    files_after = {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    changed = {f for f in files_before ^ files_after}
    assert changed and all("month=202504" in f for f in changed)
