"""Building blocks shared by the operators: bounded broadcasts, chunked prefix sums, top-k with ties."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly. Above it the
# join is left to a shuffle (and to adaptive execution).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    The count is one cheap job over a reference-sized table; a side that
    turns out larger is returned unmarked, so the join falls back to a
    shuffle instead of overloading every executor.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def dealt(df: DataFrame, rows: int, key: str | list[str], per_task: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``key`` (one column or several) to as many tasks as keep each near ``per_task`` rows.

    For grouping by keys that are nearly all different. Counting before the
    shuffle would then only fill a task's memory with its whole input split.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / per_task))
    return df.repartition(tasks, *([key] if isinstance(key, str) else key))


def lit_long(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("long")


def prefix_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    chunk: int = 1 << 16,
) -> DataFrame:
    """Running total of ``value_col`` in ascending ``order_col`` (unique, integer), without a global window.

    Rows are cut into chunks of ``chunk`` consecutive order values. Each chunk
    is summed in its own window partition; the chunk totals (one row per
    chunk) get their own running total, which is added back with a join. No
    task ever sees more than one chunk.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
    within = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumn("_local", F.sum(value_col).over(within))
    totals = keyed.groupBy("_chunk").agg(F.sum(value_col).alias("_total"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return keyed.join(offsets, "_chunk").withColumn(out_col, F.col("_local") + F.col("_offset")).drop(
        "_chunk", "_local", "_offset"
    )


def top_k_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, where rank is 1 + the number of rows with a larger value.

    The k-th largest value is found by a distributed partial top-k (a scalar
    subquery); every row at or above it has rank <= k. Ranks come from the
    at most k distinct kept values, so no global window over the data runs.
    """
    kth = df.select(value_col).orderBy(F.desc(value_col)).limit(k).agg(F.min(value_col)).scalar()
    kept = df.where(F.col(value_col) >= kth)
    per_value = kept.groupBy(value_col).agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value_col, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("long").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), value_col)
