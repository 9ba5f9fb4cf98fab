"""Ranks and running totals over a total order without funnelling rows through one task.

A global ``row_number()`` or running-sum window moves every row into a single
partition. Instead the rows are range-sorted across the cluster, each row takes its
position (or running sum) inside its partition, and a prefix sum over the
per-partition totals (one small row per partition, broadcast) turns that into the
global value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def _sorted_partitions(df: DataFrame, order: list) -> DataFrame:
    """Range-sort ``df`` and checkpoint it with each row's partition and local index,
    so every later pass sees the same partitions."""
    shared_dir(df.sparkSession)
    return (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS),
        )
        .checkpoint()
    )


def _partition_offsets(tagged: DataFrame, sums: dict) -> DataFrame:
    totals = tagged.groupBy("_pid").agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "_pid", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in sums]
    )


def with_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be total."""
    tagged = _sorted_partitions(df, order)
    offsets = _partition_offsets(tagged, {"n": F.lit(1)})
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.select((F.col("_off_n") + F.col("_local") + 1).cast("long").alias(name), *df.columns)


def with_running_totals(df: DataFrame, order: list, columns: dict[str, str]) -> DataFrame:
    """Add running sums (``{output: input}``) over ``order``, current row included."""
    tagged = _sorted_partitions(df, order)
    offsets = _partition_offsets(tagged, {out: F.col(src) for out, src in columns.items()})
    local = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.join(F.broadcast(offsets), "_pid")
    return summed.select(
        *df.columns,
        *[(F.col(f"_off_{out}") + F.sum(src).over(local)).cast("long").alias(out) for out, src in columns.items()],
    )


def top_k(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their rank (a distributed top-k)."""
    best = df.orderBy(*order).limit(int(k))
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(name), *df.columns)
