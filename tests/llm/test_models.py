"""Learned operators: held-out accuracy, exact base scores and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from corpus import SCHEMA, make_documents, sentence
from pyspark.sql import functions as F

from grantscope.llm.language_centroids import UNKNOWN, fit_languages, identify_languages
from grantscope.llm.pu_quality import fit_quality, score_quality
from grantscope.llm.suffix_tree import DEPTH, DISCOUNT, END, SYMBOLS, count_runs, grow_tree
from grantscope.llm.text_likelihood import score_texts


def test_language_of_held_out_texts(spark):
    docs = spark.createDataFrame(make_documents(300), SCHEMA)
    model = fit_languages(docs.where("doc_id % 2 = 0"))
    rows = identify_languages(docs, model).collect()
    held_out = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 300 and r["doc_id"] % 2 and r["doc_id"] % 10 not in (3, 7)]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held_out]) > 0.97
    assert all(0 <= r["similarity"] <= 1 and r["size"] in ("x", None) for r in rows)
    silent = {r["doc_id"] for r in rows if r["lang_pred"] == UNKNOWN}
    assert silent == {300, 301, 302, 305} and all(r["rejected"] for r in rows if r["doc_id"] in silent)
    nothing = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}


def test_rare_language_is_learned_among_many_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 30, "de" if i % 500 == 7 else "en"), "de" if i % 500 == 7 else "en") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, rows=60)
    found = identify_languages(docs.where("lang = 'de'"), model).collect()
    assert len(found) == 6 and all(r["lang_pred"] == "de" and not r["rejected"] for r in found)


def test_quality_learned_from_good_texts_alone(spark):
    rng = random.Random(3)
    good = [(i, sentence(rng, 80)) for i in range(300)]
    bad = [(1000 + i, " | ".join(sentence(rng, 60).split())) for i in range(100)]
    rows = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    model = fit_quality(rows.where("doc_id < 100"), rows.where("doc_id % 2 = 0"), prior=0.75)
    score = {r["doc_id"]: r["score"] for r in score_quality(rows, model).collect()}
    assert np.mean([score[i] >= 0.3 for i, _ in good[100:]]) > 0.97
    assert np.mean([score[i] < 0.3 for i, _ in bad]) > 0.97
    assert score[5000] == score[5001] and 0 <= score[5000] <= 1
    blank = fit_quality(rows.limit(0), rows, prior=0.75)
    assert {round(r["score"], 6) for r in score_quality(rows, blank).collect()} == {0.75}


def test_text_likelihood(spark):
    rows = make_documents(300)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = [(r[0], (r[1] or "").encode().lower().split() + [None]) for r in rows]
    counts = Counter(t for i, words in tokens if i is not None and i % 5 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), len(w), sum(t in counts for t in w), total, round(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in w), 6))
        for i, w in tokens
    )
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected
    held_out = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert score_texts(docs.limit(0), F.lit(True)).isEmpty()
    assert all(math.isfinite(r["score"]) for r in score_texts(docs, F.lit(False)).collect())


def test_runs_looked_up_by_a_join_score_the_same(spark):
    docs = spark.createDataFrame(make_documents(300), SCHEMA).where("doc_id is not null").distinct()
    sent, joined = ({r["doc_id"]: r["score"] for r in score_texts(docs, F.lit(True), 3, share).collect()} for share in (1 << 21, 1))
    assert sent.keys() == joined.keys() and all(math.isclose(sent[i], joined[i], rel_tol=1e-9) for i in sent)


def plain_tree(sequences: list[list[int]], least: int) -> tuple[dict, dict]:
    """Kept contexts with what follows them and what they leave to their suffix; and chances without context."""
    runs = Counter(tuple(s[i : i + k]) for s in sequences for k in range(1, DEPTH + 2) for i in range(len(s) - k + 1))
    total = sum(n for run, n in runs.items() if len(run) == 1)
    root = {s: (runs[s,] + 1 / SYMBOLS) / (total + 1) for s in range(SYMBOLS)}
    states = {}
    for context in sorted((r for r, n in runs.items() if n >= least and len(r) <= DEPTH and r[-1] != END), key=len):
        after = {r[-1]: n for r, n in runs.items() if r[:-1] == context and n >= least}
        if not after:
            continue
        before = {s: plain_chance(states, root, context[1:], s) for s in after}
        n, others = runs[context], runs[context] - sum(after.values())
        gain = sum(c * math.log(c / n / before[s]) for s, c in after.items())
        gain += others * math.log(others / n / (1 - sum(before.values()))) if others else 0
        if gain > 0.5 * len(after) * math.log(n):
            spare = (others + DISCOUNT * len(after)) / n
            states[context] = {s: (c - DISCOUNT) / n for s, c in after.items()}, spare
    return states, root


def plain_chance(states: dict, root: dict, history: tuple, symbol: int) -> float:
    """The chance of a symbol by the longest suffix of its history that is a state."""
    for start in range(len(history)):
        if history[start:] in states:
            after, spare = states[history[start:]]
            return after.get(symbol, 0) + spare * plain_chance(states, root, history[start + 1 :], symbol)
    return root[symbol]


def test_suffix_tree_equals_a_plain_one(spark):
    rng = random.Random(8)
    sequences = [[END], [SYMBOLS - 1, END]]
    for _ in range(150):
        text = [rng.randint(1, 4)]
        while len(text) < 40:
            text.append(text[-2] if len(text) > 2 and text[-1] == 3 else rng.choice([1, 2, 3, 4, text[-1] % 4 + 1, SYMBOLS - 1]))
        sequences.append([*text, END])
    table = spark.createDataFrame([(bytearray(np.array(s, np.uint16).tobytes()),) for s in sequences], "symbols binary")
    counts = np.bincount(np.concatenate(sequences), minlength=SYMBOLS).astype(float)
    single, tree = grow_tree(table, counts, least=5)
    weights = {r["run"]: r["weight"] for r in tree.collect()}
    states, root = plain_tree(sequences, 5)
    assert {len(s) for s in states} == {1, 2, 3}
    for s in sequences[:40]:
        found = sum(single[s])
        for k in range(2, DEPTH + 2):
            for i in range(len(s) - k + 1):
                found += weights.get((k << 60) + sum(x << 15 * (k - 1 - j) for j, x in enumerate(s[i : i + k])), 0)
        expected = sum(math.log(plain_chance(states, root, tuple(s[max(0, i - DEPTH) : i]), x)) for i, x in enumerate(s))
        assert math.isclose(found, expected, rel_tol=1e-9)
    assert count_runs(table.limit(0), 2, None, 4, 1).isEmpty()
