"""SimHash classes against fingerprints and pairs computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from corpus import SCHEMA, make_documents, sentence

from grantscope.llm import jobs, simhash_search
from grantscope.llm.simhash_search import BITS, DISTANCE, allot_thresholds, correlated_parts, fingerprint_classes


def fingerprint(text: str | None) -> int:
    words = [w for w in re.split(rb"[\x20\x09-\x0d]+", (text or "").encode().lower()) if w]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3) if words else 0)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints: list[int]) -> list[int]:
    """For each fingerprint, the first one that it can reach over links."""
    names = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and names[i] != names[j]:
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return names


def long_near_copies(n: int) -> list[tuple]:
    """Long texts that differ in few words, so their fingerprints are close but seldom equal."""
    rng = random.Random(9)
    bases = [sentence(rng, 700).split() for _ in range(2)]
    rows = []
    for i in range(n):
        words = list(bases[i % 2])
        for _ in range(i % 12):
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        rows.append((i, " ".join(words), "en", "site0", 0, None))
    return rows


@pytest.mark.parametrize("crowd", [2_000, 3], ids=["pairs", "midpoints"])
@pytest.mark.parametrize("rows", [make_documents(), long_near_copies(80)], ids=["odd rows", "near copies"])
def test_classes_match_all_pairs(spark, rows, crowd):
    found = fingerprint_classes(spark.createDataFrame(rows, SCHEMA), crowd).collect()
    prints = [fingerprint(r[1]) for r in rows]
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64) for r in found) == sorted(
        (str(r[0]), p) for r, p in zip(rows, prints, strict=True)
    )
    names = classes(prints)
    smallest = {n: min((r[0] for r, m in zip(rows, names, strict=True) if m == n and r[0] is not None), default=None) for n in names}
    expected = sorted(((r[0], smallest[n]) for r, n in zip(rows, names, strict=True)), key=str)
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == expected
    if len(rows) == 80:
        assert len(set(prints)) > len(set(names))  # links between different fingerprints


def test_job_writes_hexadecimal_digits(spark, scratch):
    spark.createDataFrame([(1, None, *[None] * 4), (2, "b", *[None] * 4)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r["fingerprint"] for r in jobs.fingerprint_duplicates(spark, scratch).collect()}
    assert found == {1: "0" * 16, 2: f"{xxhash.xxh64_intdigest(b'b', 42):016x}"}


def test_empty_table(spark):
    assert fingerprint_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_crowd_of_unlike_fingerprints_is_divided(spark, monkeypatch):
    """Fingerprints that share half of their bits crowd some parts; further bits tell them apart, without midpoints."""
    def no_midpoints(nodes):
        raise AssertionError("midpoints of fingerprints that are not close")

    monkeypatch.setattr(simhash_search, "_midpoint_links", no_midpoints)
    prints = [int(p) for p in np.random.default_rng(3).integers(0, 2**31, 300) << 32]
    pairs = {(p, p ^ 0b1011) for p in prints[:20]}
    nodes = spark.createDataFrame([(p,) for p in {*prints, *(b for _, b in pairs)}], "fingerprint long")
    links = simhash_search.close_links(nodes, crowd=100).collect()
    close = {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= DISTANCE}
    assert not close and {frozenset((r["a"], r["b"])) for r in links} == {frozenset(p) for p in pairs}


def test_correlated_bits_share_a_part():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 2_000).astype(np.uint64)
    for copy in range(20, 30):  # ten copies of bit 5
        sample = sample & ~np.uint64(1 << copy) | ((sample >> np.uint64(5)) & np.uint64(1)) << np.uint64(copy)
    parts = correlated_parts(sample, 4)
    assert sorted(b for p in parts for b in p) == list(range(BITS))
    assert any({5, *range(20, 30)} <= set(p) for p in parts)


@pytest.mark.parametrize("total", [10, 10**6, 10**8, 10**11])
def test_thresholds_cover_the_distance(total):
    """However the slack is dealt, no pair within the distance can exceed every threshold."""
    sample = np.random.default_rng(2).integers(0, 2**63, 500).astype(np.uint64)
    plan = allot_thresholds(sample, total)
    assert sum(most + 1 for _, most in plan) == DISTANCE + 1
    assert simhash_search.CROWD > total * max(0.5 ** len(part) for part, _ in plan) or total > 10**8
