"""Words of a text and how keyword occurrences lie among them.

A word is a run of letters and decimal digits of any script. Both functions work on Arrow
batches of lower-cased texts, each with the keywords that it contains.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WORD = regex.compile(r"[\p{L}\p{Nd}]+")
BETWEEN = "\0"  # stands between keyword and word in the results of ``keyword_words``


def occurrences(text: str, keyword: str) -> Iterator[tuple[int, int]]:
    """Start and end of every occurrence of ``keyword``, overlapping ones included."""
    at = text.find(keyword) if keyword else -1
    while at >= 0:
        yield at, at + len(keyword)
        at = text.find(keyword, at + 1)


def terms_outside(text: str, keywords: list[str]) -> list[str]:
    """The distinct words and two-word phrases of ``text`` that no keyword touches."""
    covered = bytearray(len(text))
    for keyword in keywords:
        for start, end in occurrences(text, keyword):
            covered[start:end] = b"\1" * (end - start)
    terms, last, last_end = set(), None, 0
    for word in WORD.finditer(text):
        if covered.find(1, word.start(), word.end()) >= 0:
            last = None
            continue
        terms.add(word[0])
        if last is not None and text[last_end : word.start()].isspace():
            terms.add(f"{last} {word[0]}")
        last, last_end = word[0], word.end()
    return sorted(terms)


def words_around(text: str, keywords: list[str]) -> list[str]:
    """Each keyword with every distinct text that its occurrences grow to when extended to whole words."""
    spans = [w.span() for w in WORD.finditer(text)]
    starts, ends = [s for s, _ in spans], [e for _, e in spans]
    found = set()
    for keyword in keywords:
        for start, end in occurrences(text, keyword):
            left = bisect_left(ends, start)  # the word that holds or touches the letter before
            right = bisect_right(starts, end) - 1
            first = starts[left] if left < len(starts) and starts[left] < start else start
            last = ends[right] if right >= 0 and ends[right] > end else end
            found.add(f"{keyword}{BETWEEN}{text[first:last]}")
    return sorted(found)


@F.pandas_udf(ArrayType(StringType()))
def free_terms(texts: pd.Series, keywords: pd.Series) -> pd.Series:
    """:func:`terms_outside` for each text."""
    return pd.Series([terms_outside(t, list(k)) for t, k in zip(texts, keywords, strict=True)])


@F.pandas_udf(ArrayType(StringType()))
def keyword_words(texts: pd.Series, keywords: pd.Series) -> pd.Series:
    """:func:`words_around` for each text."""
    return pd.Series([words_around(t, list(k)) for t, k in zip(texts, keywords, strict=True)])
