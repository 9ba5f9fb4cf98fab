"""Tables with one row per key, changed in place.

The rows lie in hash buckets of their keys, each bucket a load of its own in the table's commit
(:mod:`grantscope.sinks.manifest`). An upsert reads and rewrites only the buckets of the keys
that it changes; the new commit takes the other buckets over as they are. Take about one bucket
for every few million keys that the table will ever hold: the number is fixed by the first upsert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import hadoop_fs
from grantscope.sinks.manifest import LOADS, Commit, commit, newest_commit, read_loads

BUCKETS = 64
_PART = "_bucket="


class BucketCountError(ValueError):
    """The table was begun with another number of buckets."""


def _buckets_of(state: Commit) -> dict[int, str]:
    return {int(name.rsplit(_PART, 1)[1]): name for name in state.loads}


def upsert(changes: DataFrame, table: str, key: str, deleted: Column, batch: tuple[str, int], buckets: int = BUCKETS) -> list[int]:
    """Put ``changes``, one row per ``key``, in the place of what ``table`` holds for these keys.

    Keys whose row is ``deleted`` go. ``batch`` names a stream and the number of its batch; one that
    the table already holds changes nothing. Keys must not be NULL. Returns the rewritten buckets.
    """
    spark = changes.sparkSession
    before = newest_commit(spark, table)
    held = before or Commit(batches={"buckets": buckets})
    if held.batches["buckets"] != buckets:
        raise BucketCountError(f"{table} has {held.batches['buckets']} buckets, not {buckets}")
    if batch[1] <= held.batches.get(batch[0], -1):
        return []
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    changes = changes.persist()
    touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())  # at most ``buckets``
    stored = _buckets_of(held)
    rows = changes.where(~deleted)
    old = [f"{table}/{stored[b]}" for b in touched if b in stored]
    if old:
        kept = spark.read.schema(changes.schema).parquet(*old).join(changes.select(key), key, "left_anti")
        rows = kept.unionByName(rows)
    load = f"{LOADS}/{uuid.uuid4().hex}"
    rows.select("*", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{table}/{load}")
    changes.unpersist()
    fs, folder = hadoop_fs(spark, f"{table}/{load}")
    written = [s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(_PART)]
    loads = [name for b, name in stored.items() if b not in touched] + [f"{load}/{name}" for name in written]
    commit(spark, table, before, Commit(loads=tuple(sorted(loads)), batches=held.batches | dict([batch])))
    return touched


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's present rows; none if it was never written or every key is deleted."""
    state = newest_commit(spark, table)
    if state is None or not state.loads:
        return spark.createDataFrame([], schema)
    return read_loads(spark, table).select(*spark.createDataFrame([], schema).columns)
