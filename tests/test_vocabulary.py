"""Taxonomy jobs against plain counts over the same texts."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from grantscope.functions.words import terms_outside, words_around
from grantscope.operators import vocabulary as V
from grantscope.operators.tagging import keyword_matcher
from grantscope.plans import records, vocabulary
from pages import TEST_TAXONOMY, taxonomy_df

RECORD = "project_id string, title string, abstract_text string, tech_abstract_text string, potential_impact string"


def is_word(c: str) -> bool:
    return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"


def plain_words(text: str) -> list[tuple[int, int]]:
    marks = [is_word(c) for c in text] + [False]
    starts = [i for i, m in enumerate(marks) if m and (i == 0 or not marks[i - 1])]
    return [(i, marks.index(False, i)) for i in starts]


def hits(text: str, keyword: str) -> list[tuple[int, int]]:
    return [(i, i + len(keyword)) for i in range(len(text)) if text.startswith(keyword, i)]


def plain_terms(text: str, keywords: list[str]) -> set[str]:
    spans = [s for k in keywords for s in hits(text, k)]
    words = [(a, b, not any(a < d and c < b for c, d in spans)) for a, b in plain_words(text)]
    out = {text[a:b] for a, b, free in words if free}
    for (a, b, free), (c, d, also) in zip(words, words[1:]):
        if free and also and not text[b:c].strip():
            out.add(f"{text[a:b]} {text[c:d]}")
    return out


def plain_around(text: str, keyword: str) -> set[str]:
    out = set()
    for a, b in hits(text, keyword):
        while a and is_word(text[a - 1]):
            a -= 1
        while b < len(text) and is_word(text[b]):
            b += 1
        out.add(text[a:b])
    return out


TEXTS = ["", "laws on aws, aws2 and aws", "hybrid cloud clouds x² größe_cloud", "anana ananas  an an", "the cloud", "mpi-compile 12 34"]


@pytest.mark.parametrize("text", TEXTS)
def test_terms_and_words_of_one_text(text):
    keywords = [k for k in ("aws", "cloud", "hybrid cloud", "ana", "mpi", "an an") if k in text]
    assert set(terms_outside(text, keywords)) == plain_terms(text, keywords)
    assert set(words_around(text, keywords)) == {f"{k}\0{w}" for k in keywords for w in plain_around(text, k)}


@pytest.fixture(scope="module")
def searched(spark, data_dir):
    """Texts and categories of the landed projects, and the taxonomy."""
    root = f"{data_dir}/sf0.001"
    texts = defaultdict(list)
    for r in records.combined_text(spark, root).collect():
        texts[r["project_id"]].append(r["combined_text"])
    return root, texts, {r["keyword"]: r["category"] for r in records.taxonomy_load(spark, root).collect()}


def test_candidates_match_plain_counts(spark, searched):
    root, texts, taxonomy = searched
    terms = {p: set().union(*[plain_terms(t, [k for k in taxonomy if k in t]) for t in ts]) for p, ts in texts.items()}
    categories = {p: {c for k, c in taxonomy.items() if any(k in t for t in ts)} for p, ts in texts.items()}
    overall = Counter(t for p in texts for t in terms[p])
    sizes = Counter(c for p in texts for c in categories[p])
    pairs = Counter((c, t) for p in texts for c in categories[p] for t in terms[p])
    expected = {
        (c, t): (n, overall[t], pytest.approx(n / sizes[c] / (overall[t] / len(texts)))) for (c, t), n in pairs.items() if n >= 10
    }
    found = {(r["category"], r["term"]): (r["projects"], r["term_projects"], r["lift"]) for r in vocabulary.keyword_candidates(spark, root).collect()}
    assert found == expected and found


def test_embedded_hits_match_plain_counts(spark, searched):
    root, texts, taxonomy = searched
    expected = {}
    for k, c in taxonomy.items():
        around = [set().union(*[plain_around(t, k) for t in ts]) for ts in texts.values()]
        for word in set().union(*around) - {k}:
            holders = [a for a in around if word in a]
            expected[k, word] = (c, len(holders), sum(k not in a for a in holders))
    found = vocabulary.embedded_keyword_hits(spark, root).collect()
    assert {(r["keyword"], r["word"]): (r["category"], r["projects"], r["only_embedded"]) for r in found} == expected


def test_projects_without_their_keyword_rank_first(spark):
    """Made-up projects: one group computes and mostly says so with a keyword, the other counts birds."""
    compute = "solver runs on parallel nodes with large meshes and turbulence step {}"
    birds = "volunteers count garden birds at dawn near hedges and ponds walk {}"
    rows = [(f"c{i}", "t", compute.format(i) + (" using mpi" if i >= 5 else ""), None, None) for i in range(40)]
    rows += [(f"b{i}", "t", birds.format(i), None, None) for i in range(40)]
    keywords = keyword_matcher(taxonomy_df(spark, TEST_TAXONOMY))
    found = V.missed_projects(V.searched_texts(spark.createDataFrame(rows, RECORD), keywords)).orderBy("score", ascending=False).collect()
    assert {r["project_id"] for r in found[:5]} == {f"c{i}" for i in range(5)} and len(found) == 45


def test_missed_projects_after_an_observed_job(spark, data_dir):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    found = vocabulary.missed_projects(spark, f"{data_dir}/sf0.001").collect()
    assert seen.get == {"n": 3} and found and all(0 <= r["score"] <= 1 for r in found)


def test_no_texts(spark):
    texts = V.searched_texts(spark.createDataFrame([], RECORD), keyword_matcher(taxonomy_df(spark, TEST_TAXONOMY)))
    assert V.keyword_candidates(texts).count() == V.missed_projects(texts).count() == 0
