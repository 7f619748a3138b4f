"""How updates of intraday bars change the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import schemas as S

# Values a matched intraday window keeps from the stored row.
KEEP_ON_MATCH = ("min_open", "window_end")


def merge_intraday(target: DataFrame, updates: DataFrame, keep: tuple[str, ...] = KEEP_ON_MATCH) -> DataFrame:
    """Insert new windows whole; a matched window takes the update's measures except
    the columns in ``keep``, which stay as stored. Row presence decides, not nulls,
    so a stored null is kept and an updated null is written."""
    cols = [f.name for f in S.STOCK_REALTIME.fields]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in cols], F.lit(True).alias("_u"))
    cond = [F.col(f"t_{k}") == F.col(f"u_{k}") for k in S.REALTIME_KEY]
    j = t.join(u, cond[0] & cond[1], "full_outer")
    out = []
    for c in cols:
        from_update = F.col("_u").isNotNull() & ~(F.col("_t").isNotNull() & F.lit(c in keep))
        out.append(F.when(from_update, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return j.select(*out)


def merge_batches(target: DataFrame, batches: DataFrame) -> DataFrame:
    """The target after all ``batches``, merged one by one in the order of their ``batch_id``.

    So a window's last update gives its measures, and its first one what later ones leave alone.
    """
    measures = [f.name for f in S.STOCK_REALTIME.fields if f.name not in (*S.REALTIME_KEY, *KEEP_ON_MATCH)]
    updates = batches.groupBy(*S.REALTIME_KEY).agg(F.min_by(F.struct(*KEEP_ON_MATCH), "batch_id").alias("first"),
                                                   F.max_by(F.struct(*measures), "batch_id").alias("last"))
    return merge_intraday(target, updates.select(*S.REALTIME_KEY, "first.*", "last.*"))
