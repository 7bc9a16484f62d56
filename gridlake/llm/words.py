"""Vectorised hashing of words and word runs, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_CHARS = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a million characters, which bounds the arrays made from them.

    A longer text is a range of its own; its arrays take some 40 bytes a character.
    """
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _CHUNK_CHARS:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Hashes the words of many texts at once; A-Z count as a-z.

    ``separators`` are the ASCII bytes between words. A word's hash is a polynomial in its bytes,
    taken from running sums over the whole buffer, so no word becomes a Python object.
    """

    def __init__(self, separators: bytes):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        assert not self.is_word[0x20], "texts are joined by a space"
        values = mix(np.arange(1, 257, dtype=np.uint64))
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        self.values = values
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
        parsed = self.parse(texts)
        return parsed.hashes(), parsed.bounds

    def parse(self, texts: Sequence[str | None]) -> Words:
        parts = [(text or "").encode() for text in texts]
        data = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
        if len(self.powers) < len(data):
            self.powers, self.inverses = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        edges = np.flatnonzero(np.diff(self.is_word[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(self.values[data] * self.powers[:len(data)], dtype=np.uint64)
        offsets = np.cumsum([1, *(len(part) + 1 for part in parts)])
        return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets, sums, self.inverses)


@dataclass
class Words:
    """The words of some texts: byte ranges in their joined buffer, and where each text's words and bytes begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    inverses: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash of each word or, where it is longer, of its first ``prefix_bytes`` bytes."""
        ends = self.ends if prefix_bytes is None else np.minimum(self.ends, self.starts + prefix_bytes)
        return mix((self.sums[ends - 1] - self.sums[self.starts - 1]) * self.inverses[self.starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; runs may cross texts, which callers leave out."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total + np.uint64(length))
