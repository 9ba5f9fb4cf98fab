"""Find benchmark items inside documents of any length.

An item counts as leaked into a document when at least ``threshold`` of its distinct
five-word shingles are there. Comparing whole MinHash signatures fails here, since a short
item is a tiny part of a long document. So only the item is sketched: its sketch holds the
shingles with the smallest hashes, and a document is a candidate once it holds any of
them. Items are partitioned by size (powers of two), and the sketch of a size class is one
longer than the number of shingles that its largest member may miss, which makes the
search complete. Candidates are then verified on the shingles' words themselves.

Texts are lower-cased and cut into runs of letters and digits. An item of fewer than five
words is one shingle of all its words; an item or document without words matches nothing,
and a null text has none. Equal rows and rows that share a ``doc_id`` give one row per item,
with the largest containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.expressions import BREAK, let, split_words
from grantscope.llm.tables import broadcast_if_small, stored

SHINGLE = 5
THRESHOLD = 0.8


def _words(text: Column) -> Column:
    return split_words(F.lower(text), BREAK)


def _shingles(words: Column, length: Column) -> Column:
    """The shingles of ``length`` words as strings, one for each start."""

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
        starts = F.coalesce(starts, F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))

    return let(words, of)


def _shingle_hashes(words: Column, length: int, below: int) -> Column:
    """Hashes of the same shingles, as far as they are at most ``below``."""

    def of(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length))
        run = F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(length)]),
        )
        return F.filter(run, lambda h: h <= F.lit(below))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def _item_hashes(shingles: Column, length: int) -> Column:
    """The hashes that ``_shingle_hashes`` gives the words of these shingles."""

    def of(words: Column) -> Column:
        return F.xxhash64(*[F.xxhash64(F.get(words, j)) for j in range(length)])

    return F.transform(shingles, lambda shingle: let(F.split(shingle, " "), of))


def sketch_items(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per item: its shingle length, distinct shingles and sketch of smallest hashes."""
    words = items.select("item_id", _words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    length = F.least(F.size("_words"), F.lit(SHINGLE))
    cut = words.select("item_id", length.alias("length"), F.array_distinct(_shingles(F.col("_words"), length)).alias("shingles"))
    hashed = F.lit(None).cast("array<bigint>")
    for n in range(1, SHINGLE + 1):
        hashed = F.when(F.col("length") == n, _item_hashes(F.col("shingles"), n)).otherwise(hashed)
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    depth = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    return cut.withColumn("sketch", F.slice(F.sort_array(hashed), 1, depth))


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _leaks(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Every leak with a hash of its document's row."""
    items = stored(sketch_items(items, threshold), "item-sketches")
    keys = stored(items.select("item_id", "length", F.explode("sketch").alias("hash")).distinct(), "item-sketch-keys")
    tops = {r["length"]: r["top"] for r in keys.groupBy("length").agg(F.max("hash").alias("top")).collect()}

    def hashes(words: Column) -> Column:
        found = [_shingle_hashes(words, length, top) for length, top in sorted(tops.items())]
        return F.array_distinct(F.concat(F.array().cast("array<bigint>"), *found))

    candidates = stored(
        docs.select(_row().alias("_row"), F.explode(let(_words(F.col("text")), hashes)).alias("hash"))
        .join(broadcast_if_small(keys), "hash")
        .select("_row", "item_id")
        .distinct(),
        "leak-candidates",
    )
    pairs = (
        docs.select("doc_id", "text", _row().alias("_row"))
        .join(broadcast_if_small(candidates), "_row")
        .join(broadcast_if_small(items.drop("sketch")), "item_id")
    )
    shared = F.size(F.array_intersect("shingles", _shingles(_words(F.col("text")), F.col("length"))))
    return (
        pairs.select("_row", "doc_id", "item_id", F.size("shingles").alias("item_shingles"), shared.alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= threshold)
    )


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, item_shingles, shared_shingles, containment`` of every leak."""
    return (
        _leaks(docs, items, threshold)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("item_shingles").cast("long").alias("item_shingles"),
            F.max("shared_shingles").cast("long").alias("shared_shingles"),
            F.max("containment").alias("containment"),
        )
    )


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without any benchmark item in them."""
    leaked = broadcast_if_small(stored(_leaks(docs, items, threshold).select(F.col("_row").alias("_leaked")).distinct(), "leaked"))
    return docs.join(leaked, _row() == F.col("_leaked"), "left_anti")
