"""Deal documents into shards of near equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, sorted by size, go one by one to
the least loaded shard, held in a heap. Only groups that matter to the balance are dealt
singly, those above ``1 / UNITS`` of a shard, of which there can be no more than
``shards * UNITS``. All smaller groups fall by hash into as many bundles, which are dealt in
the same way. So the schedule has a bounded size whatever the corpus, and two documents with
the same text always meet in one shard.

A null text has no bytes; all null texts are one group. Repeated rows are equal texts. A
group larger than a fair share makes its shard larger, since it may not be split.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import stored

SHARDS = 24
UNITS = 200
ROW_BYTES = 8  # counted for each row besides its text
RUNS = 64  # parts in which the rows of a shard are numbered


def text_group(text: Column) -> Column:
    return F.coalesce(F.md5(text.cast("binary")), F.lit("null"))


def row_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def longest_first(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The shard of every unit, largest units first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def schedule(groups: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, Column]:
    """The placed units (``unit, shard``) and the bundle of a small ``text_group``.

    ``groups`` has ``text_group`` and ``size``.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    units = shards * UNITS
    bundle = F.concat(F.lit("bundle-"), F.pmod(F.xxhash64("text_group"), F.lit(units)).cast("string"))
    unit = F.when(F.col("size") * units > total, F.col("text_group")).otherwise(bundle)
    sizes = groups.groupBy(unit.alias("unit")).agg(F.sum("size").alias("size")).collect()  # at most 2 * units rows
    placed = longest_first({r["unit"]: r["size"] for r in sizes}, shards)
    return groups.sparkSession.createDataFrame(list(placed.items()), "unit string, shard int"), bundle


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All documents with their ``shard`` added."""
    docs = docs.drop("shard")
    groups = docs.groupBy(text_group(F.col("text")).alias("text_group")).agg(F.sum(row_size(F.col("text"))).alias("size"))
    placed, bundle = schedule(stored(groups, "shard-groups"), shards)
    single = F.broadcast(placed.where("unit not like 'bundle-%'").select(F.col("unit").alias("_single"), F.col("shard").alias("_own")))
    shared = F.broadcast(placed.select(F.col("unit").alias("_bundle"), F.col("shard").alias("_with")))
    columns = [F.col(f"_row.{c}").alias(c) for c in docs.columns]
    return (
        docs.select(F.struct(*docs.columns).alias("_row"), text_group(F.col("text")).alias("text_group"))
        .join(single, F.col("text_group") == F.col("_single"), "left")
        .join(shared, bundle == F.col("_bundle"), "left")
        .select(*columns, F.coalesce("_own", "_with").alias("shard"))
    )


def number_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document; slots count from 0 without gaps.

    Rows of a shard are numbered in ``RUNS`` parts at once, each from the end of the part before.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_group(F.col("text")).alias("text_group"),
        F.pmod(F.monotonically_increasing_id(), F.lit(RUNS)).cast("int").alias("run"),
    )
    narrow = stored(narrow, "shard-rows")
    placed, bundle = schedule(narrow.groupBy("text_group").agg(F.sum("size").alias("size")), shards)
    placed = F.broadcast(placed)
    single = placed.select(F.col("unit").alias("text_group"), F.col("shard").alias("_own"))
    shared = placed.select(F.col("unit").alias("_bundle"), F.col("shard").alias("_with"))
    rows = (
        narrow.join(single, "text_group", "left")
        .join(shared, bundle == F.col("_bundle"), "left")
        .select("doc_id", "size", "text_crc32", "run", F.coalesce("_own", "_with").alias("shard"))
    )
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("shard", "run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(offsets), ["shard", "run"])  # at most RUNS rows a shard
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_place") - 1).alias("slot"))
    )
