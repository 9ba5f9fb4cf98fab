"""The Merkle manifest against a plain recomputation of the whole tree."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from corpus import SCHEMA, make_documents

from grantscope.llm import jobs


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over ``nodes`` and each node's siblings before and after it, level by level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k in range(len(run)):
                for leaf in groups[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(h(*run))
            merged.append([leaf for g in groups[start : start + 8] for leaf in g])
        nodes, groups = above, merged
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, row_leaf(r))) for x in langs}
    tops = {x: climb([row_leaf(r) for r in trees[x]]) for x in langs}
    if not langs:
        return []
    root, crown = climb([tops[x][0] for x in langs])
    out = []
    for x, upper in zip(langs, crown, strict=True):
        for row, path in zip(trees[x], tops[x][1], strict=True):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            text = "".join(c.lower() if c.isascii() else c for c in row[1]) if changed else row[1]
            node = row_leaf((row[0], text, *row[2:]))
            for before, after in path + upper:
                node = h(before, node, after)
            proof = h(*[b + a for b, a in path + upper])
            out.append((row[0], row_leaf(row), tops[x][0], root, proof, node, node == root))
    return sorted(out, key=str)


def many_rows(n: int) -> list[tuple]:
    rng = random.Random(3)
    langs = ["en"] * 8 + ["de", "fr", None, "es"]
    return [(i, rng.choice(["Text", "text", ""]) + str(i), rng.choice(langs), "s", i, "x") for i in rng.sample(range(10 * n), n)]


@pytest.mark.parametrize(
    "rows", [make_documents(), many_rows(1_500), make_documents()[:1], []], ids=["odd rows", "several subtrees", "one row", "empty"]
)
def test_proofs_match_the_whole_tree(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.dataset_proofs(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
