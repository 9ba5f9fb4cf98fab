"""Text counts, licence phrases, benchmark leaks and source targets against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from re import _constants as sre
from re import _parser as sre_parser

import pytest
from corpus import SCHEMA, make_documents, sentence
from pyspark.sql import functions as F

from grantscope.llm.decontamination import drop_leaks, find_leaks
from grantscope.llm.license_rules import BASE_PHRASES, signature_rules
from grantscope.llm.license_scan import scan_licenses
from grantscope.llm.robust_outliers import judge_quality
from grantscope.llm.source_mix import mix_sources, repeat_documents
from grantscope.llm.text_statistics import text_statistics

LICENSED = [
    (200, "Free. Released under the MIT License, and under-the-mit\nlicense", "en", "site0", 0, None),
    (201, "Licensed under CC BY-NC 4.0", "en", "site0", 0, None),
    (202, "apache License, version 2.0; apache license version 20", "en", "site0", 0, None),
    (203, "This work is licensed under the GNU General Public License, version 3.", "en", "site0", 0, None),
    (204, "the mit licenses are many", "en", "site0", 0, None),
]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(spark):
    texts = [r[1] for r in make_documents()] + ["a b c a b c a", "x\nx\n \n \nx", "a a a a", "a # | b", "é è é è é è"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_statistics(F.col("text")).alias("s")).collect()
    for row in rows:
        assert tuple(row["s"])[:5] == counts(row["text"])


def test_quality_rules_reject_outliers(spark):
    usual = [r for r in make_documents(260, seed=8) if r[0] is not None and r[0] < 260 and len(r[1].split()) >= 50]
    symbols = " ".join(f"word{i} ###" for i in range(80))
    repeated = "again and again " * 40
    rows = [*usual, (900, symbols, "en", "site0", 0, None), (901, repeated, "en", "site0", 0, None), (902, None, "en", "site0", 0, None)]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA), min_group=40).collect()}
    assert not found[900]["kept"] and not found[900]["base_failed"]
    assert found[901]["base_failed"] and found[902]["base_failed"] and not found[902]["kept"]
    assert sum(found[r[0]]["kept"] for r in usual if r[1].islower()) >= 0.98 * sum(r[1].islower() for r in usual)


@pytest.mark.parametrize("bad", [130, 240])
def test_quality_rules_reject_a_large_bad_share(spark, bad):
    rng = random.Random(4)
    good = [(i, sentence(rng, rng.randint(60, 160)), "en", "site0", 0, None) for i in range(300)]
    # Made-up spam: every third word or so is followed by symbols.
    spam = [
        (1000 + i, " ".join(w + " $$" * (rng.random() < 0.3) for w in sentence(rng, rng.randint(60, 160)).split()), "en", "site0", 0, None)
        for i in range(bad)
    ]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(good + spam, SCHEMA)).collect()}
    assert sum(kept[r[0]] for r in good) >= 0.98 * len(good)
    assert sum(kept[r[0]] for r in spam) <= 0.02 * len(spam)


def test_quality_rules_judge_lone_documents_among_all(spark):
    """A group of one would be its own centre and always pass."""
    rng = random.Random(5)
    good = [(i, sentence(rng, rng.randint(60, 160)), "en", None, 0, None) for i in range(300)]
    spam = " ".join(f"{w} $$ ##" for w in sentence(rng, 100).split())
    rows = [*good, (1000, spam, "xx", "site0", 0, None), (1001, spam, None, None, 0, None), (1002, sentence(rng, 100), "xx", None, 0, None)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept[1000] and not kept[1001] and kept[1002]
    assert sum(kept[i] for i in range(300)) >= 294
    assert judge_quality(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_license_places(spark):
    rows = make_documents(10) + LICENSED
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {
            (i, label) for label, phrase in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        }
        row = found[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    labels = [found[i]["labels"] for i in range(200, 205)]
    assert labels == ["mit", "cc-by-nc", "apache,apache-2", "gpl-3", ""]  # "version 20" is no known version


def test_license_names_with_and_without_versions(spark):
    expected = {
        "Licensed under the GNU GPL.": "gpl",
        "It is under the BSD license": "bsd",
        "See the Apache License for details": "apache",
        "MIT-licensed code": "mit",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        "under the GNU Lesser General Public License version 3": "lgpl-3",
        "the GNU Lesser General Public License": "lgpl",
        "GNU Affero General Public License": "agpl-3",
        "the BSD 3-Clause license and the Simplified BSD License": "bsd-2,bsd-3",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3": "gpl-3",
        "an artistic choice of creative people in common": "",
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(expected)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(rows).collect()}
    assert dict(zip(expected, (found[i] for i in range(len(expected))), strict=True)) == expected
    assert scan_licenses(rows.limit(0)).isEmpty()


def examples(parsed) -> list[str]:
    """Strings that take every alternative of a parsed pattern at least once."""
    parts = []
    for kind, value in parsed:
        if kind is sre.LITERAL:
            parts.append([chr(value)])
        elif kind is sre.IN:
            parts.append([chr(v) for _, v in value])
        elif kind is sre.ANY:
            parts.append(["x"])
        elif kind is sre.SUBPATTERN:
            parts.append(examples(value[-1]))
        elif kind is sre.BRANCH:
            parts.append([text for branch in value[1] for text in examples(branch)])
        else:
            low, high, inner = value
            parts.append([" "] if high > 1 else ["", *examples(inner)])
    first = [p[0] for p in parts]
    return ["".join(first), *["".join([*first[:i], other, *first[i + 1 :]]) for i, p in enumerate(parts) for other in p[1:]]]


def test_every_alternative_of_a_license_rule_is_found_alone(spark):
    rules = signature_rules()
    texts = sorted({text for rule in rules for text in examples(sre_parser.parse(rule.pattern))})
    patterns = [(rule, re.compile(f"(?<= )(?:{rule.pattern})(?= )")) for rule in rules]
    texts += ["this code is released under apache 2 0", "this file is gplv3 or later", "creative commons zero"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    labels = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(rows).collect()}
    for i, text in enumerate(texts):
        found = [(-r.priority, -len(m[0].split()), r.label) for r, p in patterns for m in p.finditer(f" {text} ")]
        assert min(found)[2] in labels[i], text


def test_leaks(spark):
    docs = make_documents(30)
    passage = docs[4][1].split()[:18]
    items = [(1, " ".join(passage).title() + "!"), (2, "absent words of an item that no text has anywhere"), (3, "One, two"), (4, None), (5, "...")]
    docs.append((500, docs[5][1] + " " + " ".join(passage[:17]) + " " + docs[6][1], "en", "site0", 0, None))
    frame, benchmark = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(frame, benchmark).collect()}
    assert {k for k in found if k[1] == 1} >= {(4, 1), (500, 1)}
    assert found[4, 1]["containment"] == 1 and found[500, 1]["shared_shingles"] == 13
    assert {k for k in found if k[1] != 1} == {(33, 3), (34, 3)}
    leaked = {k[0] for k in found}
    assert [r["doc_id"] for r in drop_leaks(frame, benchmark).collect()] == [r[0] for r in docs if r[0] not in leaked]
    assert find_leaks(frame, benchmark.limit(0)).isEmpty() and find_leaks(frame.limit(0), benchmark).isEmpty()


def water_fill(sizes: dict[str | None, int], weights: tuple, epochs: float) -> dict:
    """Share by weight, clamp what is full, and share the rest again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict = {}
    while True:
        rest = [s for s in names if s not in target]
        level = (sum(sizes.values()) - sum(target.values())) / max(sum(weight[s] for s in rest), 1e-9)
        full = [s for s in rest if weight[s] * level > epochs * sizes[s]]
        if not full:
            return target | {s: weight[s] * level for s in rest}
        target |= {s: epochs * sizes[s] for s in full}


@pytest.mark.parametrize("weights", [(5.0, 2.0, 1.0), (1.0, 400.0)])
def test_source_targets(spark, weights):
    # One text longer than its source's target would leave no choice that comes near it.
    docs = spark.createDataFrame([r for r in make_documents() if len(r[1] or "") < 10_000], SCHEMA)
    rows = mix_sources(docs, weights).collect()
    sizes: dict = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    target = water_fill(sizes, weights, 3.0)
    for source, size in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == size and own[0]["target"] == pytest.approx(target[source])
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(target[source], abs=160)
        assert max(r["copies"] for r in own) <= 3
    assert rows == mix_sources(docs, weights).collect()
    assert repeat_documents(mix_sources(docs, weights)).count() == sum(r["copies"] for r in rows)
    assert mix_sources(docs.limit(0), weights).isEmpty()
