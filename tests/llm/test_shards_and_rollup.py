"""Balanced shards, the token rollup and the pipeline over a made-up corpus."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from corpus import SCHEMA, make_documents, sentence

import corpus_pipeline
from grantscope.llm.balanced_shards import assign_shards, longest_first, number_shards
from grantscope.llm.token_rollup import commit_batch, count_tokens, deletes, inserts, revisions, token_totals


def test_longest_go_first():
    assert longest_first({"a": 7, "b": 5, "c": 4, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards(spark):
    rows = make_documents(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = number_shards(docs, shards=4).collect()
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(loads.values()) == sum(len((r[1] or "").encode()) + 8 for r in rows)
    assert max(loads.values()) - min(loads.values()) <= 0.3 * max(loads.values())
    for r in assign_shards(docs, shards=4).collect():
        homes[r["text"]].add(r["shard"])
    assert all(len(shards) == 1 for shards in homes.values())
    assert number_shards(docs.limit(0)).isEmpty() and assign_shards(docs.limit(0)).isEmpty()


def test_token_rollup(spark, scratch):
    docs = spark.createDataFrame(make_documents(30), SCHEMA)
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = counts.collect()

    def totals(*parts) -> dict:
        expected: dict = defaultdict(lambda: [0, 0])
        for sign, part in parts:
            for r in part:
                group = expected[r["source"], r["lang"], r["tokenizer"]]
                group[0] += sign
                group[1] += sign * r["tokens"]
        return {k: tuple(v) for k, v in expected.items() if v != [0, 0]}

    def stored() -> dict:
        return {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in token_totals(spark, scratch).collect()}

    assert stored() == {}
    assert commit_batch(inserts(counts), scratch, "load-1")
    assert not commit_batch(inserts(counts), scratch, "load-1")
    assert stored() == totals((1, rows))
    old = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 5]
    new = [r.asDict() | {"tokens": r["tokens"] + 2} for r in old]
    revised = spark.createDataFrame(new, counts.schema)
    commit_batch(revisions(counts.where("doc_id < 5"), revised), scratch, "load-2")
    assert stored() == totals((1, rows), (-1, old), (1, new))
    current = counts.where("doc_id >= 5").union(revised)
    commit_batch(deletes(current.where("source = 'site1'")), scratch, "load-3")
    assert {k[0] for k in stored()} == {"site0", "site2", None}


def test_pipeline(spark, scratch):
    rows = make_documents(120)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    leak = " ".join(rows[8][1].split()[:15])
    spark.createDataFrame([(1, leak), (2, sentence(random.Random(9), 20))], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        assert result.columns[: len(docs.columns)] == docs.columns
        seen[name] = [r["doc_id"] for r in result.collect()]
        docs = result if name == "sharding" else corpus_pipeline.stored(result, "test-stage")
    assert 120 not in seen["language"] and 5 in seen["language"]
    assert 2 in seen["near_duplicates"] and 3 not in seen["near_duplicates"] and seen["near_duplicates"].count(0) == 1
    assert 8 in seen["near_duplicates"] and 8 not in seen["decontamination"]
    assert len(seen["decontamination"]) == len(seen["near_duplicates"]) - 1
    assert sorted(map(str, seen["mixing"])) == sorted(map(str, seen["sharding"]))
