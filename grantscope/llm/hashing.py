"""Word hashes of whole Arrow batches of texts, computed with NumPy.

Words are runs of bytes other than ASCII white space, lower-cased A-Z. Every word gets
a 64-bit hash that depends on its bytes alone, so hashes agree across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 21  # texts handled at once; one longer text is a chunk of its own
CHUNK_TEXTS = 2_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection for each seed)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + _BASE * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    table = mix(codes + np.uint64(32) * upper, 7)
    table[_SPACE] = 0
    return table


_BYTE = _byte_values()


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def roll(sums: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of runs that go on by one word each; the last runs, without one, go on by zero."""
    with np.errstate(over="ignore"):
        longer = sums * _STEP
        longer[: len(following)] += following
        return longer


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and where each text starts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of every word, and the index of each text's first word."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = solid[begins]
    at = np.flatnonzero(first)
    return at, np.searchsorted(at, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of all words of the texts that start at ``offsets`` in ``data``."""
    at, starts = word_starts(data, offsets)
    if not len(at):
        return Words(np.zeros(0, np.uint64), starts)
    spans = np.diff(at, append=len(data))
    with np.errstate(over="ignore"):
        powers = np.full(int(spans.max()), _STEP)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        place = np.arange(at[0], len(data)) - np.repeat(at, spans)
        return Words(mix(np.add.reduceat(_BYTE[data[at[0] :]] * powers[place], at - at[0])), starts)


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, bytes, offsets)`` of runs of texts of about ``CHUNK_BYTES`` or ``CHUNK_TEXTS``."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + CHUNK_TEXTS)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text of fewer words has one, of all its words."""
    hashes, starts = words.hashes, words.starts
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for j in range(size):
            rolled = rolled * _STEP + hashes[j : j + len(rolled)]
        rolled = mix(rolled, size)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                whole = np.uint64(0)
                for h in hashes[a:b]:
                    whole = whole * _STEP + h
                yield mix(np.array([whole]), int(b - a))
            else:
                yield np.zeros(0, np.uint64)
