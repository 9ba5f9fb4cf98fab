"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
from corpus import SCHEMA, make_documents, sentence

from grantscope.llm.parity_join import keep_one_per_class, near_duplicate_classes


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def smallest(*ids: int | None) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def expected_classes(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(r[1]) for r in rows]
    names = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and names[i] != smallest(names[i], names[j]):
                    names[i] = smallest(names[i], names[j])
                    changed = True
    return sorted(((r[0], len(s), n) for r, s, n in zip(rows, sets, names, strict=True)), key=str)


def near_copies(seed: int) -> list[tuple]:
    """A large group of copies of one text, each with some words changed."""
    rng = random.Random(seed)
    base = sentence(rng, 120).split()
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        rows.append((i, " ".join(words), "en", "site0", 0, None))
    return rows


@pytest.mark.parametrize("rows", [make_documents(), near_copies(1), []], ids=["odd rows", "one group", "empty"])
def test_classes_match_all_pairs(spark, rows):
    found = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == expected_classes(rows)


def test_one_document_of_each_class_stays(spark):
    rows = make_documents()
    kept = keep_one_per_class(spark.createDataFrame(rows, SCHEMA)).collect()
    classes = {name for _, size, name in expected_classes(rows) if size}
    assert sorted((r["doc_id"] for r in kept if shingles(r["text"])), key=str) == sorted(classes, key=str)
    assert sum(not shingles(r["text"]) for r in kept) == sum(not shingles(r[1]) for r in rows)
