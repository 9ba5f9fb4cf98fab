"""Collocations against counts of every phrase, one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from corpus import SCHEMA, make_documents

from grantscope.llm.phrase_mining import collocations


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows: list[tuple], least: int, top: int = 2_000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in long.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i : i + n]] = max(held[p[i : i + n]], a)
        found = []
        for p, a in long.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def talk(n: int, seed: int = 4) -> list[tuple]:
    """Texts of few words, so that many phrases repeat; some only late in the corpus."""
    rng = random.Random(seed)
    words = "The of Data grid, new york city. cloud\tcomputing; HPC größe\n über a b c".split(" ")
    rows = []
    for i in range(n):
        text = [rng.choice(words if i % 3 else words[:8]) for _ in range(rng.randrange(60))]
        if i % 3 == 0:
            text += ["rare", "set", "phrase", "here", "once"] * rng.randrange(6)
        rows.append((i, rng.choice([" ", "  "]).join(text), rng.choice(["en", "en", "de", None]), "s", 0, "x"))
    return rows


@pytest.mark.parametrize("least,shards", [(30, 4), (5, 3), (2, 1)])
def test_phrases_match_full_counts(spark, least, shards):
    rows = talk(120) + make_documents(20)
    found = collocations(spark.createDataFrame(rows, SCHEMA), least=least, shards=shards).collect()
    assert sorted(map(tuple, found)) == expected(rows, least)
    assert any(len(r["phrase"].split()) == 4 for r in found)


def test_only_the_best_are_ranked(spark):
    found = collocations(spark.createDataFrame(talk(80), SCHEMA), top=3, least=5).collect()
    assert sorted(map(tuple, found)) == expected(talk(80), 5, 3)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
