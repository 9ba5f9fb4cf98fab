"""Near-duplicate classes by SimHash fingerprints that differ in few bits.

A fingerprint has one bit for each bit of the hashes of a text's four-word shingles, repeats
included: 1 if more than half of the hashes have it. Two texts link when their fingerprints
differ in at most ``DISTANCE`` bits; classes are the connected components of these links.

Links are found by the generalised pigeonhole principle. The 64 bits are dealt into parts,
and each part ``i`` may differ in up to ``t_i`` bits. If all ``t_i + 1`` together exceed
``DISTANCE``, two close fingerprints agree that well in some part, so it is enough to look each
fingerprint up in every part with up to ``t_i`` bits flipped. Correlated bits go into one part:
they seldom tell fingerprints apart, and spread over all parts they would weaken each. The
number of parts and the ``t_i`` are those of least expected work, found by dynamic programming
over candidate counts that are estimated from a sample. The choice changes the work, not the links.

Equal fingerprints count as one. Those that meet in a part are compared with each other, and
each is linked at most once, so large groups never expand into all pairs. Where more than
``CROWD`` meet, the bits that the part leaves over are dealt into ``DISTANCE + 1`` finer parts.
Close fingerprints agree in at least one of them, so only those that do meet again. What is still
crowded after ``SPLITS`` such steps agrees in most bits and is not compared. Instead each names all
fingerprints within half the distance, and those that name the same one are linked to the smallest
of them. Fingerprints at most ``DISTANCE`` apart always share such a midpoint, so no link between
classes is lost, and the work grows with the number of fingerprints, not of pairs.

A text of fewer than four words is one shingle of all its words. A null text and one without
words have the fingerprint zero, which links like any other. Long texts are hashed whole.
Rows that share a ``doc_id`` are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.components import connected_components
from grantscope.llm.hashing import chunks, is_space, lower_bytes
from grantscope.llm.tables import broadcast_if_small, stored

BITS = 64
DISTANCE = 4
SHINGLE = 4
SEED = 42
CROWD = 2_000
SPLITS = 3  # how often a crowd is divided by further bits
COPIES = 1_000  # a fingerprint of more texts is joined by broadcast
SAMPLE = 4_096  # fingerprints from which candidate counts are estimated
PAIR_COST = 0.05  # comparing two candidates, against shuffling a row


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the texts, and the number of shingles of each text."""
    solid = ~is_space(data)
    before = np.concatenate([[False], solid[:-1]])
    after = np.concatenate([solid[1:], [False]])
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    kept = solid | before  # words and one space after each
    moved = np.concatenate([[0], np.cumsum(kept)])
    joined = np.where(solid, lower_bytes(data), 32).astype(np.uint8)[kept].tobytes()
    first = np.searchsorted(starts, offsets)
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - SHINGLE + 1, 1), 0)
    opens = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(shingles)[:-1]]), shingles) + np.arange(shingles.sum())
    closes = np.minimum(opens + SHINGLE, np.repeat(first[1:], shingles)) - 1
    spans = map(slice, moved[starts[opens]].tolist(), moved[ends[closes]].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(opens)), shingles


def _majority(hashes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of each text from the hashes of its shingles."""
    found = np.zeros(len(shingles), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        starts = (np.cumsum(shingles) - shingles)[full]
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts).astype(np.int64)
            found[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return found


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            found = _majority(*_shingle_hashes(data, offsets))
            ids = batch.column("doc_id").slice(first, end - first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The bits dealt into ``parts`` of near equal size, each of bits that go together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, dealt = list(range(BITS)), []
    for k in range(parts):
        part = [max(left, key=lambda b: related[b, left].max())]
        left.remove(part[0])
        while len(part) < (BITS + k) // parts:
            part.append(max(left, key=lambda b: related[b, part].mean()))
            left.remove(part[-1])
        dealt.append(part)
    return dealt


def _mask(bits: tuple[int, ...] | list[int]) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def _agreement(sample: np.ndarray, part: list[int]) -> np.ndarray:
    """Share of pairs that differ in at most 0, 1, ... ``DISTANCE`` bits of ``part``.

    It is counted over the sample's pairs, but never below what independent bits would give.
    """
    masked = sample & _mask(part)
    counts = np.zeros(BITS + 1)
    for first in range(0, len(masked), 256):
        apart = np.bitwise_count(masked[first : first + 256, None] ^ masked[None, :])
        counts += np.bincount(apart.ravel(), minlength=BITS + 1)
    counts[0] -= len(masked)
    seen = np.cumsum(counts)[: DISTANCE + 1] / max(1, len(masked) * (len(masked) - 1))
    alone = np.ones(1)
    for bit in part:
        ones = ((sample >> np.uint64(bit)) & np.uint64(1)).mean() if len(sample) else 0.5
        alone = np.convolve(alone, [1 - 2 * ones * (1 - ones), 2 * ones * (1 - ones)])
    return np.maximum(seen, np.cumsum(np.pad(alone, (0, DISTANCE)))[: DISTANCE + 1])


def allot_thresholds(sample: np.ndarray, total: int) -> list[tuple[list[int], int]]:
    """``(part, threshold)`` of least expected work for ``total`` fingerprints like those of ``sample``."""
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    best = (float("inf"), [])
    for count in range(1, DISTANCE + 2):
        plans = {0: (0.0, [])}  # sum of threshold + 1 so far: cost and choice
        for part in correlated_parts(sample, count):
            agree = _agreement(sample, part)
            longer = {}
            for used, (cost, chosen) in plans.items():
                for slack in range(DISTANCE + 2 - used):  # 0: the part is not looked at
                    lookups = 1 + sum(comb(len(part), k) for k in range(1, slack)) if slack else 0
                    work = cost + (lookups + total / 2 * agree[slack - 1] * PAIR_COST if slack else 0)
                    if work < longer.get(used + slack, (float("inf"),))[0]:
                        longer[used + slack] = (work, [*chosen, (part, slack - 1)] if slack else chosen)
            plans = longer
        best = min(best, plans[DISTANCE + 1], key=lambda plan: plan[0])
    return best[1]


def _flips(bits: list[int], most: int) -> list[int]:
    """All ways to flip up to ``most`` of ``bits``, as signed 64-bit masks."""
    return [int(_mask(c).astype(np.int64)) for k in range(most + 1) for c in combinations(bits, k)]


def _midpoint_links(nodes: DataFrame) -> DataFrame:
    """Links that join all of ``nodes`` that are close to each other, through shared midpoints."""
    flips = F.array(*[F.lit(f) for f in _flips(list(range(BITS)), DISTANCE // 2)])
    named = nodes.select("fingerprint", F.explode(flips).alias("flip"))
    named = named.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    first = named.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return named.join(first, "middle").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def _forest(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close ``members`` that connect all that are connected, at most one for each."""
    none = np.zeros(0, members.dtype)
    if np.count_nonzero(np.bitwise_count(members[:, None] ^ members[None, :]) <= DISTANCE) == len(members):
        return none, none
    left, ends = members, ([none], [none])
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached:
            node = reached.pop()
            close = np.bitwise_count(left ^ node) <= DISTANCE
            ends[0].append(np.full(np.count_nonzero(close), node))
            ends[1].append(left[close])
            reached += list(left[close])
            left = left[~close]
    return np.concatenate(ends[0]), np.concatenate(ends[1])


def _link_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("members")
        values, cuts = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        links = [_forest(values[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        a, b = (np.concatenate([link[k] for link in links]) if links else values[:0] for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def finer_masks(masks: list[int], order: list[int]) -> list[tuple[int, int]]:
    """``(mask, added)``: the bits outside each mask, dealt in runs of ``order`` into parts that are added to it.

    Fingerprints at most ``DISTANCE`` apart agree in at least one of the parts of a mask.
    """
    free = {mask: [b for b in order if not mask >> b & 1] for mask in masks}
    return [(mask, int(_mask(part.tolist()).astype(np.int64))) for mask, bits in free.items() for part in np.array_split(bits, DISTANCE + 1)]


def close_links(nodes: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` of close fingerprints that connect all that are connected, from distinct ``fingerprint`` rows."""
    spark, total = nodes.sparkSession, nodes.count()
    picked = nodes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"]
    sample = picked.to_numpy(np.int64).view(np.uint64) if total else np.zeros(1, np.uint64)
    plan = [(int(_mask(part).astype(np.int64)), _flips(part, most)) for part, most in allot_thresholds(sample, total)]
    probes = [F.struct(F.lit(mask).alias("mask"), F.lit(flip).alias("flip")) for mask, flips in plan for flip in flips]
    probes = nodes.select("fingerprint", F.explode(F.array(*probes)).alias("p")).select(
        "fingerprint", "p.mask", F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value")
    )
    masks, order = [mask for mask, _ in plan], [b for part in correlated_parts(sample, DISTANCE + 1) for b in part]
    meeting, crowded = [], False
    for split in range(SPLITS + 1):
        crowds = stored(probes.groupBy("mask", "value").count().where(F.col("count") > crowd).select("mask", "value"), "simhash-crowds")
        crowded = not crowds.isEmpty()
        if not crowded:
            meeting.append(probes)
            break
        crowds = broadcast_if_small(crowds)
        meeting.append(probes.join(crowds, ["mask", "value"], "left_anti"))
        probes = probes.join(crowds, ["mask", "value"], "left_semi")
        if split < SPLITS:
            finer = finer_masks(masks, order)
            masks = sorted({mask | added for mask, added in finer})
            probes = probes.join(F.broadcast(spark.createDataFrame(finer, "mask long, added long")), "mask").select(
                "fingerprint",
                F.col("mask").bitwiseOR(F.col("added")).alias("mask"),
                F.col("value").bitwiseOR(F.col("fingerprint").bitwiseAND(F.col("added"))).alias("value"),
            )
            probes = stored(probes.distinct(), "simhash-probes")
    groups = reduce(DataFrame.union, [m.select("fingerprint", "mask", "value") for m in meeting]).groupBy("mask", "value")
    groups = groups.agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = groups.select("members").mapInArrow(_link_members, "a long, b long").distinct()
    return links.union(_midpoint_links(stored(probes.select("fingerprint").distinct(), "simhash-crowded"))) if crowded else links


def fingerprint_classes(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` of the class.
    """
    prints = docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long")
    prints = stored(prints, "simhash-fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "simhash-nodes")
    classes = connected_components(stored(close_links(nodes.select("fingerprint"), crowd), "simhash-links"))
    named = nodes.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    names = stored(named.join(first, "component").select("fingerprint", "copies", "component_id"), "simhash-names")
    common = broadcast_if_small(names.where(F.col("copies") > COPIES).drop("copies"))
    rare = broadcast_if_small(names.where(F.col("copies") <= COPIES).drop("copies"))
    found = prints.join(common, "fingerprint", "left_anti").join(rare, "fingerprint", "left").unionByName(prints.join(common, "fingerprint"))
    return found.select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
