"""How streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_PARTITIONS = 12
PARTITIONS = "spark.sql.shuffle.partitions"
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def small_triggers(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Settings for streams started in this block: they keep them as long as their checkpoint lives.

    A trigger opens and commits every partition of the state, however few records it
    has, so there are no more of them than one trigger's records need. State lies on
    disk and each trigger writes its changes only, so its cost does not grow with the state.
    """
    wanted = ON_DISK | {PARTITIONS: str(min(partitions, int(spark.conf.get(PARTITIONS))))}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
