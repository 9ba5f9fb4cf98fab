"""Scan documents for licence statements with ordered signature rules.

Each rule is a pattern over a text's words. Words that every match must hold are read off the
pattern: only texts with those of some rule are rewritten to plain words, and only rules whose
words are there are tried.
All matches are intervals of words. Where one lies inside another, the one of higher
priority stays, then the longer one, then the first label. So a long grant for "CC BY-NC
4.0" is not also reported as "CC BY".

The base phrases are counted at every place, and their labels stay whatever else matches.
Words are runs of letters and digits, with A-Z lower-cased; other scripts are letters. A
null or empty text has no words, no labels and score 0. Equal rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.expressions import BREAK, LOWER, UPPER, count_words, let
from grantscope.llm.license_rules import BASE_PHRASES, Rule, signature_rules

MIXED_BREAK = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"  # the same separators before lower-casing
SHARED = 10  # rules that make a needed word worth a look of its own
PLACE = "struct<start:int,stop:int,label:string,priority:int>"


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _uses(rules: list[Rule]) -> Counter[frozenset[str]]:
    """How many rules need each set of words."""
    return Counter(words for rule in rules for words in set(rule.needs))


def _holds(lower: Column, words: Iterable[str]) -> Column:
    """Whether a lower-case text holds any of the needed words; those of one first letter are tried together."""
    tails: dict[str, list[str]] = {}
    for word in sorted(words):
        if word[0] == " ":
            tails.setdefault(re.escape(word[1]), []).append(re.escape(word[2:]))
    begins = "|".join(f"{head}(?:{'|'.join(rest)})" for head, rest in tails.items())
    inside = [re.escape(word) for word in sorted(words) if word[0] != " "]
    return lower.rlike("|".join([f"(?<![a-z0-9])(?:{begins})"] * bool(begins) + inside))


def _gate(text: Column, rules: list[Rule]) -> Column:
    """Whether any rule can match, by its most shared and its rarest needed words."""
    if not all(rule.needs for rule in rules):
        return F.lit(True)
    uses = _uses(rules)
    rarest: dict[frozenset[str], set[str]] = {}
    for rule in rules:
        shared = max(rule.needs, key=lambda words: (uses[words], min(map(len, words)), sorted(words)))
        rare = min(rule.needs, key=lambda words: (uses[words], -min(map(len, words)), sorted(words)))
        rarest.setdefault(shared if uses[shared] >= SHARED else frozenset(), set()).update(rare)

    def any_group(lower: Column) -> Column:
        groups = []
        for shared, rare in rarest.items():
            near = [lower.contains(word.strip()) for word in sorted(shared)]  # much cheaper than a pattern
            groups.append(reduce(Column.__or__, near) & _holds(lower, rare) if near else _holds(lower, rare))
        return reduce(Column.__or__, groups, F.lit(False))

    return let(F.lower(text), any_group)


def _places(plain: Column, pattern: Column) -> Column:
    """Word positions ``{start, stop}`` of all matches, marked in the text and read off its words."""
    marked = F.regexp_replace(plain, pattern, F.lit("\x01$0\x02"))

    def read(words: Column) -> Column:
        where = F.sequence(F.lit(0), F.size(words) - 1)
        starts = F.filter(where, lambda i: F.get(words, i).startswith("\x01"))
        stops = F.filter(where, lambda i: F.get(words, i).endswith("\x02"))
        return F.arrays_zip(starts.alias("start"), stops.alias("stop"))

    return let(F.split(F.btrim(marked), " "), read)


def _detections(plain: Column, rules: list[Rule]) -> Column:
    uses = _uses(rules)
    table = F.array(
        *[
            F.struct(
                F.lit(r.label).alias("label"),
                F.lit(r.priority).alias("priority"),
                F.array(*[F.array(*map(F.lit, sorted(words))) for words in sorted(r.needs, key=uses.__getitem__)]).cast("array<array<string>>").alias("needs"),
                F.lit(_whole_words(r.pattern)).alias("pattern"),
            )
            for r in rules
        ]
    )

    def hits(text: Column) -> Column:
        def can_match(rule: Column) -> Column:
            return F.forall(rule["needs"], lambda words: F.exists(words, lambda word: text.contains(word)))

        live = F.filter(table, lambda r: can_match(r) & F.regexp_like(text, r["pattern"]))
        return F.flatten(
            F.transform(
                live,
                lambda r: F.transform(
                    _places(text, r["pattern"]),
                    lambda p: F.struct(
                        p["start"].alias("start"), p["stop"].alias("stop"), r["label"].alias("label"), r["priority"].alias("priority")
                    ),
                ),
            )
        )

    return let(plain, hits)


def _suppress(found: Column) -> Column:
    """Drop every detection that lies inside a better one."""

    def rank(d: Column) -> Column:
        return F.struct(-d["priority"], d["start"] - d["stop"], d["label"])

    def survives(d: Column, all_found: Column) -> Column:
        return ~F.exists(
            all_found,
            lambda other: (other["start"] <= d["start"]) & (other["stop"] >= d["stop"]) & (rank(other) < rank(d)),
        )

    return let(F.array_distinct(found), lambda x: F.filter(x, lambda d: survives(d, x)))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per document: word count, places of base phrases, labels, detections and a score."""
    rules = signature_rules() if rules is None else rules
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_join(F.split(F.translate(text, UPPER, LOWER), f"{BREAK}+"), " ")
    plain = F.concat(F.lit(" "), F.btrim(words), F.lit(" "))
    base = [Rule(label, 100, phrase) for label, phrase in BASE_PHRASES.items()]
    none = F.array().cast(f"array<{PLACE}>")

    def summary(base_found: Column, found: Column) -> Column:
        base_labels = F.transform(base_found, lambda d: d["label"])
        labels = F.concat(base_labels, F.transform(found, lambda d: d["label"]))
        best = F.array_max(F.transform(F.concat(base_found, found), lambda d: d["priority"]))
        starts = F.transform(base_found, lambda d: d["start"].cast("long"))
        return F.struct(
            F.size(base_found).cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
            (F.coalesce(best, F.lit(0)) / 100.0).cast("double").alias("score"),
            found.alias("detections"),
        )

    def scan(source: Column) -> Column:
        return let(
            _detections(source, base).cast(f"array<{PLACE}>"),
            lambda base_found: let(
                _suppress(_detections(source, rules).cast(f"array<{PLACE}>")), lambda found: summary(base_found, found)
            ),
        )

    result = F.when(_gate(text, base + rules), let(plain, scan)).otherwise(summary(none, none))
    return docs.select("doc_id", count_words(text, MIXED_BREAK).alias("n_words"), result.alias("_r")).select(
        "doc_id", "n_words", "_r.*"
    )
