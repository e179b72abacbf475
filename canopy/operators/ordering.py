"""Per-key ordered operations that stay parallel when one key is very hot.

A window partitioned by key puts all records of a key into one task. When a
single key can hold a large share of the log, that task becomes the job. Here a
key's records are cut into runs of consecutive seq values (seq div
``run_width``), the window runs per (key, run), and each run's first row takes
its predecessor from the last row of the key's previous run, found through a
small per-(key, run) aggregate. Since seq values are distinct within a key, no
task holds more than ``run_width`` records of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RUN_WIDTH = 1 << 20


def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    default=None,
    *,
    run_width: int = DEFAULT_RUN_WIDTH,
) -> DataFrame:
    """Add column ``out``: ``value`` of the key's previous row by ``order``, else ``default``.

    Rows equal in (key, order) are copies: one of them is kept. Copies meet in
    the same window partition, so no separate shuffle is needed to drop them.
    """
    run = F.floor(F.col(order) / F.lit(run_width))
    runs = df.withColumn("_run", run)
    w = Window.partitionBy(key, "_run").orderBy(order)
    runs = (
        runs.withColumn("_prev", F.lag(value).over(w))
        .withColumn("_prev_order", F.lag(order).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .where(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
    )
    tails = runs.groupBy(key, "_run").agg(F.max_by(value, order).alias("_tail"))
    carry = tails.select(
        key,
        "_run",
        F.lag("_tail").over(Window.partitionBy(key).orderBy("_run")).alias("_carry"),
    )
    joined = runs.join(carry, [key, "_run"], "left")
    fallback = F.lit(default) if default is not None else F.lit(None)
    prev = F.when(F.col("_first"), F.coalesce(F.col("_carry"), fallback)).otherwise(F.col("_prev"))
    return joined.withColumn(out, prev).drop("_run", "_prev", "_prev_order", "_first", "_carry")
