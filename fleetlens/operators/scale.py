"""Building blocks that keep plans safe at scale: bounded top-k, checked broadcasts, prefix sums.

* ``top_k_per_group`` ranks with ``row_number`` and keeps the first k. Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows per
  group and a hot group never reaches one task whole.
* ``join_small`` materialises the side expected to be small in the shared checkpoint
  folder, counts it, and broadcasts it only when the count is within a bound; beyond it
  the join is a shuffle join whose hot keys adaptive execution splits.
* ``ordered_prefix_sum`` computes a running sum in time order per key without putting a
  key's whole history in one window partition: a running sum inside bounded time chunks
  plus the sum of all earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

# Largest small side broadcast to every executor; the small sides here are a few narrow
# columns wide, so this keeps a broadcast within a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 500_000


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k.

    For a single ungrouped list use ``orderBy(...).limit(k)`` and ``number_rows``.
    """
    if not group_cols:
        raise ValueError("top_k_per_group needs group columns")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number the rows of a small, bounded DataFrame 1..n in ``order`` (one window partition).

    Only for inputs already cut to a known size, such as a top-k list.
    """
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join with a side expected to be small, broadcasting it only after checking its size."""
    small = materialize(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def ordered_prefix_sum(df: DataFrame, key: str, order_col: str, value: Column, chunk: Column, out: str) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order_col`` order, inclusive of the current row.

    ``chunk`` must be non-decreasing in ``order_col`` (for example the hour of a timestamp).
    Rows are windowed per (key, chunk); chunk totals are prefix-summed per key over the
    much smaller chunk table and joined back.
    """
    base = df.withColumn("_chunk", chunk).withColumn("_v", value)
    w_in = Window.partitionBy(key, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.withColumn("_run", F.sum("_v").over(w_in))
    totals = base.groupBy(key, "_chunk").agg(F.sum("_v").alias("_tot"))
    w_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.coalesce(F.sum("_tot").over(w_chunks), F.lit(0))).drop("_tot")
    return (
        inner.join(before, [key, "_chunk"], "inner")
        .withColumn(out, F.col("_before") + F.col("_run"))
        .drop("_chunk", "_v", "_run", "_before")
    )
