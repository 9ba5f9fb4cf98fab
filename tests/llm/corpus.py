"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
SYLLABLES = {
    "en": ["the", "ing", "ter", "wh", "ock", "ly", "ow"],
    "de": ["der", "ung", "sch", "heit", "ach", "ein", "pf"],
    "fr": ["eux", "oi", "eau", "que", "lle", "ier", "ou"],
}


def sentence(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def make_documents(n: int = 60, seed: int = 5) -> list[tuple]:
    """Documents in three languages with copies, then nulls, blanks, a repeated row and a long text.

    ``size`` is an extra column whose name the operators use themselves.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        text = sentence(rng, rng.randint(20, 160), lang)
        if i % 10 == 3:
            words = rows[-1][1].split()
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        if i % 10 == 7:
            text = rows[-1][1].upper()
        rows.append((i, text, lang, f"site{i % 3}", len(text), "x"))
    rows += [
        (n, None, None, None, None, None),
        (n + 1, "", "en", "site0", 0, None),
        (n + 2, " \t\n ", "en", None, 4, None),
        (n + 3, "one two", "en", "site1", 7, None),
        (n + 4, "One  Two", None, "site1", 8, None),
        (n + 5, "12345 !!! ###", "en", "site1", 13, None),
        (n + 6, "größer ÉTÉ ünd", "de", "site2", 14, None),
        (n + 7, sentence(rng, 4_000), "en", "site0", 0, None),
        (None, sentence(rng, 60), "en", "site0", 0, None),
    ]
    return rows + [rows[0], rows[0]]
