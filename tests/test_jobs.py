"""Jobs write their side tables (quarantine, rejects) and streams agree with
batch results for any trigger split."""

from datetime import date, datetime, timezone
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.functions.timefmt import LOCAL_TZ, local_clock
from tickwise.operators.quotes import ticks, window_bars
from tickwise.operators.vendor import daily_load_quarantine, quote_rejects
from tickwise.plans import jobs
from tickwise.sources.tables import history_table, new_run_folder, read_given


def _rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_nightly_loads_set_every_undated_row_aside_once(spark):
    root = data_dir("odd")
    run = new_run_folder(spark, "test_ingest")
    table = history_table(spark, f"{run}/h").create(read_given(spark, root, "stock_history"))
    vendor = read_given(spark, root, "vendor_daily")
    bad_dates = daily_load_quarantine(vendor).where("reason = 'bad_date'")
    nights = {r[0].date() for r in bad_dates.select(local_clock(F.col("fetched_at"), LOCAL_TZ)).distinct().collect()}
    assert len(nights) > 1
    for night in sorted(nights):
        jobs.daily_ingest_job(read_given(spark, root, "symbol_list"), vendor, table, night, f"{run}/q")
    quarantined = spark.read.parquet(f"{run}/q")
    assert _rows(quarantined.where("reason = 'bad_date'"), bad_dates.columns) == _rows(bad_dates)
