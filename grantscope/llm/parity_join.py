"""Near-duplicate classes of documents by a parity-sketch join.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least ``THRESHOLD``; classes are the connected components of these links.

The sketch of a set is the parity of its shingles at every possible hash value. Two sets
that differ in few shingles differ in few of those bits, so when the bits are cut into
pieces, some pieces agree completely (the pigeonhole principle), while unrelated sets agree
in none. A piece is held as the XOR of its shingles' hashes. Pieces depend on the size band
of the set, about seven shingles each; every one of ``SEEDS`` hash functions shifts the
bands, so sets of slightly different size share most of them. With ``SEEDS * PIECES``
pieces, a pair right at the threshold goes unseen with a probability of about 1 in 100,000,
and a closer pair far less often.

Sets that share a piece are compared by a second sketch of 1,024 bits, whose Hamming
distance is at most the symmetric difference, and what that cannot rule out is verified on
the texts. Large groups never expand into all pairs: equal sets count as one, each group is
first linked to its most typical member, and afterwards only members that are still outside
that member's class are compared with the others.

A text of fewer than five words is one shingle of all its words. A null text and one without
words have an empty set and link with nothing. Equal rows fall into one class. Rows that
share a ``doc_id`` are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.components import connected_components
from grantscope.llm.hashing import chunks, hash_words, mix, shingle_sets
from grantscope.llm.tables import broadcast_if_small, stored

THRESHOLD = (80, 100)
SEEDS, PIECES = 12, 7
LOAD = 7  # shingles in a piece
SKETCH_LONGS = 16
LAST = 2**63 - 1  # a null id comes after all others
SET = ["n_shingles", "set_a", "set_b"]  # size and two sums of hashes identify a set
PROFILE = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, sketch array<long>, pieces array<long>"


def _bit_sketches(shingles: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Parity of each text's shingles at ``64 * SKETCH_LONGS`` positions, as rows of longs."""
    bits = 64 * SKETCH_LONGS
    place = (mix(shingles, 1) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(owner * bits + place, minlength=texts * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(texts, SKETCH_LONGS)


def _pieces(shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, key)`` of the first ``PIECES`` pieces under every seed."""
    owners, keys = [], []
    value = mix(shingles, 2)
    for seed in range(SEEDS):
        shift = seed / SEEDS
        band = np.floor(np.log2(np.maximum(sizes, 1)) + shift)
        middle = np.exp2(band + 0.5 - shift)
        count = np.ceil(middle / LOAD) + 2
        least = np.clip(np.floor(middle / (2 * count)), 1, 3)
        place = ((mix(shingles, 3 + seed) >> np.uint64(11)) * 2.0**-53 * count[owner]).astype(np.int64)
        first = np.flatnonzero(place < PIECES)
        cell = owner[first] * PIECES + place[first]
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        if not len(starts):
            continue
        parity = np.bitwise_xor.reduceat(value[first][order], starts)
        text, piece = np.divmod(cell[starts], PIECES)
        name = (band[text].astype(np.uint64) * np.uint64(SEEDS) + np.uint64(seed)) * np.uint64(PIECES) + piece.astype(np.uint64)
        full = np.diff(starts, append=len(cell)) >= least[text]
        owners.append(text[full])
        keys.append(mix(parity ^ mix(name, 4), 5)[full])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, sketch and pieces of every text's shingle set."""
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            sets = list(shingle_sets(hash_words(data, offsets)))
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            shingles = np.concatenate(sets)
            sums = []
            for seed in (20, 21):
                running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, seed), dtype=np.uint64)])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                sums.append(np.diff(running[ends]).view(np.int64))
            text, keys = _pieces(shingles, owner, sizes)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(len(sets) + 1)).astype(np.int32)
            sketch = _bit_sketches(shingles, owner, len(sets))
            rows = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_hash"),
                    pa.array(sizes),
                    pa.array(sums[0]),
                    pa.array(sums[1]),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH_LONGS, pa.array(sketch.ravel())),
                    pa.ListArray.from_arrays(cuts, pa.array(keys[order].view(np.int64))),
                ],
                names=["doc_id", "text_hash", *SET, "sketch", "pieces"],
            )


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles that the two texts of each pair share."""
    for batch in batches:
        for first in range(0, len(batch), 200):
            rows = batch.slice(first, 200)
            left, right = (
                [s for _, _, data, offsets in chunks(rows.column(c)) for s in shingle_sets(hash_words(data, offsets))]
                for c in ("text_a", "text_b")
            )
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("a"), rows.column("b"), rows.column("sizes"), pa.array(common, pa.int64())],
                names=["a", "b", "sizes", "common"],
            )


def _text_hash() -> Column:
    return F.xxhash64("text")


def _plausible(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of node numbers that size and sketch distance allow to be similar."""
    part, whole = THRESHOLD
    side = broadcast_if_small(nodes.select("node", "n_shingles", "sketch"), rows=50_000)
    for name in ("a", "b"):
        pairs = pairs.join(
            side.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}")), name
        )
    return pairs.where(_may_link(part, whole)).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"))


def _may_link(part: int, whole: int) -> Column:
    differ = F.lit(0)
    for i in range(SKETCH_LONGS):
        differ = differ + F.bit_count(F.get("s_a", F.lit(i)).bitwiseXOR(F.get("s_b", F.lit(i))))
    sizes = F.col("n_a") + F.col("n_b")
    close = differ * (whole + part) <= sizes * (whole - part)
    return close & (F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * part)


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a, b, sizes``) whose texts reach the threshold."""
    part, whole = THRESHOLD
    pairs = stored(pairs, "parity-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id", "text_hash"), "node")
    wanted = stored(wanted.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "parity-texts")
    same = (_text_hash() == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), same).select("node", "text").dropDuplicates(["node"])
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    both = both.select("a", "b", "sizes", "text_a", "text_b").mapInArrow(_common, "a long, b long, sizes long, common long")
    return both.where(F.col("common") * whole >= (F.col("sizes") - F.col("common")) * part).select("a", "b")


def _leads(shared: DataFrame) -> DataFrame:
    """For every piece held by several sets, the set that shares most pieces with others."""
    typical = shared.groupBy("node").agg(F.sum("holders").alias("score"))
    return (
        shared.join(typical, "node")
        .groupBy("piece")
        .agg(F.max(F.struct("score", "node")).alias("_best"))
        .select("piece", F.col("_best.node").alias("lead"))
    )


def _members(docs: DataFrame) -> DataFrame:
    """Every document with the smallest id of its class and the document that stands for it."""
    columns = docs.select("doc_id", "text", _text_hash().alias("text_hash"))
    profile = stored(columns.mapInArrow(_profile, PROFILE), "parity-profile")
    nodes = (
        profile.where("n_shingles > 0")
        .groupBy(*SET)
        .agg(
            F.min("doc_id").alias("smallest"),
            F.min_by(F.struct("doc_id", "text_hash", "sketch", "pieces"), F.coalesce("doc_id", F.lit(LAST))).alias("_row"),
        )
        .select(F.monotonically_increasing_id().alias("node"), *SET, "smallest", "_row.*")
    )
    nodes = stored(nodes, "parity-nodes")

    keyed = nodes.select(F.explode("pieces").alias("piece"), "node")
    held = keyed.groupBy("piece").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(keyed.join(held, "piece"), "parity-shared")
    leads = stored(shared.join(_leads(shared), "piece").select("piece", "node", "lead"), "parity-leads")
    pairs = leads.where("node <> lead").select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()
    links = stored(_verified(docs, nodes, _plausible(nodes, pairs)), "parity-links")

    classes = connected_components(links)
    links = links.union(_verified(docs, nodes, _outside_pairs(nodes, leads, classes)))
    classes = connected_components(links).withColumnRenamed("component", "class")
    named = nodes.select("node", *SET, "smallest", "doc_id", "text_hash").join(classes, "node", "left")
    named = named.withColumn("class", F.coalesce("class", "node"))
    smallest = named.groupBy("class").agg(
        F.min("smallest").alias("component_id"),
        F.min_by(F.struct(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")), F.coalesce("doc_id", F.lit(LAST))).alias("_kept"),
    )
    names = stored(named.join(smallest, "class").select(*SET, "component_id", "_kept.*"), "parity-classes")
    return profile.select("doc_id", "text_hash", *SET).join(names, SET, "left")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` of the class; with no link, the document's own.
    """
    return _members(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays."""
    members = stored(_members(docs).where("n_shingles > 0"), "parity-members")
    stays = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    key = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_hash() == F.col("_hash"))
    gone = broadcast_if_small(stored(members.where(~stays).select(*key).distinct(), "parity-gone"))
    repeated = members.where(stays).groupBy(*key).count().where("count > 1").drop("count")
    repeated = broadcast_if_small(stored(repeated, "parity-repeated"))
    kept = docs.join(gone, same, "left_anti")
    once = kept.join(repeated, same, "left_semi").withColumn("_hash", _text_hash()).dropDuplicates(["doc_id", "_hash"])
    return kept.join(repeated, same, "left_anti").unionByName(once.drop("_hash"))


def _outside_pairs(nodes: DataFrame, leads: DataFrame, classes: DataFrame) -> DataFrame:
    """Plausible pairs between sets that share a piece but are not yet in one class.

    One side is outside the class of the piece's lead; groups that are one class drop out.
    """
    classes = broadcast_if_small(classes)
    side = leads.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component")
    lead = classes.select(F.col("node").alias("lead"), F.col("component").alias("main"))
    side = side.join(lead, "lead", "left").withColumn("main", F.coalesce("main", "lead")).drop("lead")
    open_pieces = side.where("class <> main").select("piece").distinct()
    side = stored(side.join(open_pieces, "piece", "left_semi"), "parity-open")
    facts = broadcast_if_small(nodes.select("node", "n_shingles", "sketch"), rows=50_000)
    side = stored(side.join(facts, "node"), "parity-sides")
    a, b = (
        side.select(
            "piece",
            F.col("node").alias(name),
            F.col("class").alias(f"class_{name}"),
            F.col("main").alias(f"main_{name}"),
            F.col("n_shingles").alias(f"n_{name}"),
            F.col("sketch").alias(f"s_{name}"),
        )
        for name in ("a", "b")
    )
    a = a.where("class_a <> main_a")
    once = (F.col("class_b") == F.col("main_b")) | (F.col("a") < F.col("b"))
    found = a.join(b, "piece").where((F.col("class_a") != F.col("class_b")) & once & _may_link(*THRESHOLD))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("n_a") + F.col("n_b")).alias("sizes")).distinct()
