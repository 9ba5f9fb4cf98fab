"""Folds and bounded samples that depend on row values alone, so reruns repeat them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.tables import broadcast_if_small, stored


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's digits modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def _place(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that depends on the seed and the row's values, in steps of ``2 ** -53``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def bounded_sample(rows: DataFrame, most: int, seed: int = 1) -> DataFrame:
    """About ``most`` rows at random, or all if there are fewer; needs ``doc_id``."""
    share = most / max(1, rows.count())
    if share >= 1:
        return rows
    return rows.where(_place(seed, "doc_id") < share)


def sample_of_each(rows: DataFrame, column: str, most: int, least: int, seed: int = 1) -> DataFrame:
    """About equally many rows for each value of ``column``, or all that a value has.

    ``most`` rows are shared among the values, but each gets ``least``. Needs ``doc_id`` and ``text``.
    """
    sizes = stored(rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n")), "sample-sizes")
    each = max(most // max(1, sizes.count()), least)
    return rows.join(broadcast_if_small(sizes), column).where(_place(seed, "doc_id", "text") * F.col("_n") < each).select(*rows.columns)
