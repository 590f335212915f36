"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings, modulo the prime
2**31 - 1. The hash of any span follows from two entries, so spans of one or two texts compare in
constant time, and the longest common extension of two positions is found by binary search.

A fingerprint is a hash of the whole text and a sample of its span hashes: all spans of a fixed
length are hashed through the prefix array, and the smallest values are kept. Two fingerprints
then tell how much text the documents share, wherever it stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barline.llm.common import map_batches, mixed

PRIME = np.uint64((1 << 31) - 1)
BASE = 1_103_515_245
SPAN_CHARS = 24
SAMPLE = 64


def _mod(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for ``x`` below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


def powers(n: int) -> np.ndarray:
    """The base's powers 0 to ``n``, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) <= n:
        step = np.uint64(pow(BASE, len(out), int(PRIME)))
        out = np.concatenate([out, _mod(out * step)])
    return out[:n + 1]


class PrefixHashes:
    """Prefix array of a text; answers span equality and longest common extensions."""

    def __init__(self, text: str, power: np.ndarray | None = None):
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        n = len(code)
        self.power = power if power is not None and len(power) > n else powers(n)
        # With weights instead of Horner's rule the prefixes are plain sums: the entry for i is
        # the sum of code[j] * base**(n - 1 - j) for j < i.
        self.n = n
        terms = _mod((code + np.uint64(1)) * self.power[:n][::-1])
        self.sums = np.zeros(n + 1, np.uint64)
        # Sums of fewer than 2**31 terms below 2**31 stay below 2**62.
        np.cumsum(terms, out=self.sums[1:])
        self.sums = _mod(self.sums)

    def spans(self, length: int, scale: int) -> np.ndarray:
        """Hashes of all spans of one length, in order of their start.

        They compare between texts that use the same ``scale``, which no text may exceed.
        """
        n = self.n - length + 1
        raw = _mod(self.sums[length:] + PRIME - self.sums[:n])
        # A character at j has weight base**(n-1-j); this gives a span's first character the same
        # weight in every text.
        return _mod(raw * self._power(scale)[scale - self.n:][:n])

    def span(self, start: int, length: int, scale: int) -> int:
        """The hash of one span."""
        raw = int(self.sums[start + length]) - int(self.sums[start])
        return raw * int(self._power(scale)[scale - self.n + start]) % int(PRIME)

    def _power(self, exponent: int) -> np.ndarray:
        if exponent >= len(self.power):
            self.power = powers(exponent)
        return self.power

    def equal(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether two spans are equal; wrong once in two billion times for unequal ones."""
        scale = max(self.n, other.n)
        return self.span(i, length, scale) == other.span(j, length, scale)

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """Length of the longest equal run from ``i`` here and ``j`` in the other text."""
        low, high = 0, min(self.n - i, other.n - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(i, other, j, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str | None) -> str:
    """128 bits of the whole text, then up to 64 sampled span hashes, in hexadecimal.

    Texts shorter than a span count as one span; null and empty texts have no sample.
    """
    text = text or ""
    whole = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
    sample = np.zeros(0, np.uint32)
    for at in range(0, max(1, len(text) - SPAN_CHARS + 1), 1 << 18):
        piece = text[at:at + (1 << 18) + SPAN_CHARS - 1]
        if not piece:
            break
        hashes = PrefixHashes(piece, _powers())
        width = min(SPAN_CHARS, len(piece))
        found = mixed(hashes.spans(width, _SCALE) + np.uint64(width)) >> np.uint64(32)
        if len(found) > 4 * SAMPLE:
            low = np.unique(found[found <= np.partition(found, 2 * SAMPLE)[2 * SAMPLE]])
            # Repeated spans can leave too few distinct values among the smallest.
            found = low if len(low) >= SAMPLE else found
        sample = np.union1d(sample, found.astype(np.uint32))[:SAMPLE]
    return whole + sample.astype(">u4").tobytes().hex()


_SCALE = (1 << 18) + SPAN_CHARS
_shared: list[np.ndarray] = []


def _powers() -> np.ndarray:
    if not _shared:
        _shared.append(powers(_SCALE))
    return _shared[0]


def likeness(a: str, b: str) -> float:
    """Share of text in common, 0 to 1, as two fingerprints tell it; 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(v[32:]), ">u4") for v in (a, b))
    if not len(x) or not len(y):
        return 0.0
    both = np.union1d(x, y)[:SAMPLE]
    shared = np.intersect1d(np.intersect1d(x, y), both)
    jaccard = len(shared) / len(both)
    return 2 * jaccard / (1 + jaccard)


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column, in place of any column of that name.

    Null texts have the fingerprint of the empty text. Every row stays.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{name: [fingerprint(x) for x in batch[text]]})

    docs = docs.drop(name)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, add, f"{fields}, `{name}` string")
