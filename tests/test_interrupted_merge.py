from datetime import date

from tickwise import schemas as S
from tickwise.operators.merge import upsert_history
from tickwise.sources.tables import ParquetTable, history_table, new_run_folder


def bars(spark, rows):
    return spark.createDataFrame([(day, close, close, close, close, 1, "A") for day, close in rows], S.STOCK_HISTORY)


def test_a_merge_that_stopped_while_swapping_is_finished_by_the_next(spark, monkeypatch):
    table = history_table(spark, new_run_folder(spark, "interrupted") + "/history")
    first, second, third = date(2025, 1, 2), date(2025, 1, 3), date(2025, 2, 3)
    table.create(bars(spark, [(first, 1.0)]))
    with monkeypatch.context() as m:
        calls = []
        finish = ParquetTable.finish_pending
        m.setattr(ParquetTable, "finish_pending", lambda self: calls.append(1) or (finish(self) if len(calls) == 1 else None))
        upsert_history(table, bars(spark, [(second, 2.0)]))
    assert {r.date for r in table.read().collect()} == {first}
    upsert_history(table, bars(spark, [(third, 3.0)]))
    assert {(r.date, r.close) for r in table.read().collect()} == {(first, 1.0), (second, 2.0), (third, 3.0)}
