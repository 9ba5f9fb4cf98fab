"""Declared data-quality tests: not-null, unique and accepted values.

Each test returns its violations instead of raising, so a run can publish its
results and let the caller decide. One aggregate per table covers all of its tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per tested column: NULL count and whether the test passed."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns]))
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def duplicated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once."""
    repeats = (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    return repeats.agg(F.count(F.lit(1)).alias("duplicated_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("duplicated_values").cast("long"), (F.col("duplicated_values") == 0).alias("passed"),
    )


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each value outside ``accepted`` (compared exactly) with its row count; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return bad.groupBy(F.col(column).alias("bad_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value",
        F.col("rows").cast("long"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
