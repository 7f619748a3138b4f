"""Readjusted history, its gaps and provisional day bars, on rows made up for the test."""

import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickwise import schemas as S
from tickwise.operators.history import history_gaps, readjust_history
from tickwise.operators.merge import insert_history, purge_before
from tickwise.sources.tables import ParquetTable, history_table, new_run_folder, realtime_table

D = [date(2024, 11, 28), date(2024, 12, 30), date(2025, 1, 30), date(2025, 2, 3), date(2025, 2, 4)]


def bars(spark, ticker, closes):
    rows = [(day, close, None, float("nan"), close, 7, ticker) for day, close in closes]
    return spark.createDataFrame(rows, S.STOCK_HISTORY)


def closes(table):
    return {(r.ticker, r.date): r.close for r in table.read().collect()}


@pytest.fixture
def stored(spark):
    """A split two for one: the vendor's prices are half the stored ones."""
    table = history_table(spark, new_run_folder(spark, "readjust") + "/history")
    rows = bars(spark, "AB", zip(D[:4], [10.0, None, 12.0, 14.0])).union(bars(spark, "ab", [(D[0], 5.0), (D[3], 6.0)]))
    return table.create(rows)


SPLIT = {("AB", D[0]): 5.0, ("AB", D[1]): None, ("AB", D[2]): 6.0, ("AB", D[3]): 7.0, ("AB", D[4]): 7.5,
         ("ab", D[0]): 5.0, ("ab", D[3]): 6.0}


def updates(spark):
    return bars(spark, "AB", [(D[3], 7.0), (D[4], 7.5)])


def test_older_bars_move_onto_the_new_scale_once(spark, stored):
    for _ in range(2):
        readjust_history(stored, updates(spark))
        assert closes(stored) == SPLIT
    first = stored.read().where((F.col("ticker") == "AB") & (F.col("date") == D[0])).first()
    assert first.open == 5.0 and first.high is None and first.low != first.low and first.volume == 7


def test_a_crash_between_two_months_does_not_scale_twice(spark, stored, monkeypatch):
    finish, calls = ParquetTable.finish_pending, []

    def swap_one_month_only(table):
        calls.append(1)
        if len(calls) < 3:  # before the merge
            return finish(table)
        month = spark.read.schema(table.layout.stored_schema()).parquet(table._pending).where("month = 202411")
        (month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table.path))
        raise ConnectionError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(ParquetTable, "finish_pending", swap_one_month_only)
        with pytest.raises(ConnectionError):
            readjust_history(stored, updates(spark))
    assert closes(stored)["AB", D[0]] == 5.0 and closes(stored)["AB", D[2]] == 12.0
    readjust_history(stored, updates(spark))
    assert closes(stored) == SPLIT


def test_no_common_close_leaves_older_bars(spark, stored):
    before = closes(stored)
    readjust_history(stored, bars(spark, "AB", [(D[1], 3.0), (D[4], 7.5)]))
    assert closes(stored) == before | {("AB", D[1]): 3.0, ("AB", D[4]): 7.5}
    readjust_history(stored, bars(spark, "AB", []))
    assert closes(stored) == before | {("AB", D[1]): 3.0, ("AB", D[4]): 7.5}


def test_stored_bars_are_never_replaced_by_provisional_ones(spark, stored):
    before = closes(stored)
    for _ in range(2):
        insert_history(stored, bars(spark, "AB", [(D[1], 3.0), (D[4], 7.5)]))
        assert closes(stored) == before | {("AB", D[4]): 7.5}


def test_gaps_reach_over_weekends_and_to_the_last_session(spark):
    days = [date(2025, 3, n) for n in range(3, 15)]  # a Monday to the second Friday
    full = [d for d in days if d.weekday() < 5]
    lacks = {"HOLE": [full[3], full[4], full[5], full[7]], "STOP": full[6:], "NONE": []}
    rows = [(d, t) for t, missing in lacks.items() for d in full if d not in missing]
    rows += [(date(2025, 3, 8), "LATE"), (full[6], "LATE"), (full[9], "OFF")]
    history = spark.createDataFrame([(d, 1.0, 1.0, 1.0, None, 1, t) for d, t in rows], S.STOCK_HISTORY)
    listed = spark.createDataFrame([("HOLE",), ("STOP",), ("NONE",), ("LATE",), ("NEW",)], S.SYMBOL_LIST)
    got = sorted(map(tuple, history_gaps(history, listed).collect()))
    assert got == [("HOLE", full[3], full[5], 3), ("HOLE", full[7], full[7], 1), ("LATE", full[5], full[5], 1),
                   ("LATE", full[7], full[9], 3), ("STOP", full[6], full[9], 4)]
    assert history_gaps(history.where("false"), listed).count() == 0


@pytest.fixture
def own_database(spark):
    """An empty catalog, whatever tables other queries of the session keep."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.usefixtures("own_database")
@pytest.mark.parametrize(("minute", "kept"), [(0, [13, 14]), (30, [14])])
def test_purge_leaves_later_hours_untouched(spark, minute, kept):
    table = realtime_table(spark, new_run_folder(spark, "purge") + "/bars")
    starts = [datetime(2025, 4, 3, hour, 15) for hour in (9, 11, 13, 14)]
    table.create(spark.createDataFrame([(s, s, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for s in starts], S.STOCK_REALTIME))

    def later_files():
        return table.read_stored().where(F.hour("window_start") == 14).select(F.input_file_name()).collect()

    files = later_files()
    for _ in range(2):
        purge_before(table, datetime(2025, 4, 3, 13, minute, tzinfo=timezone.utc))
        assert sorted(r.window_start.hour for r in table.read().collect()) == kept
    assert later_files() == files
    assert spark.catalog.listTables() == []
