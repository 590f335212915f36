"""Shared pieces of the corpus operators: stored tables, Python passes and word hashing.

A *word* is everywhere a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return in the UTF-8 text, after lowering A-Z only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from barline.session import checkpoint_root, ship_package

# Java and SQL spelling of a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Entries that a worker's word cache may hold before it starts anew.
CACHE_WORDS = 200_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/barline_corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# What a Python worker keeps from one task to the next.
HELD: dict = {}


def _forget_held() -> None:
    HELD.clear()


def map_batches(df: DataFrame, fn: Callable, schema: str, keep_held: bool = False) -> DataFrame:
    """``mapInPandas`` with this package shipped to the workers first.

    Workers serve one step after another. Unless ``keep_held`` is set, a task first frees what
    earlier steps have left in its worker's memory.
    """
    def run(batches: Iterator) -> Iterator:
        if not keep_held:
            _forget_held()
        yield from fn(batches)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


_LETTERS: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """Per code point, whether it is a letter; built once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words; none for shorter texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    return mixed(out)


def consecutive_groups(batches: Iterator, key: str, columns: list[str]) -> Iterator[list]:
    """Arrays of ``columns`` for each run of equal ``key`` in batches sorted by ``key``.

    Runs may cross batches. Only one run and one batch are held at a time.
    """
    held, held_key = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        data = [batch[c].to_numpy() for c in columns]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            part = [x[lo:hi] for x in data]
            if held and held_key == keys[lo]:
                held.append(part)
                continue
            if held:
                yield _joined(held)
            held, held_key = [part], keys[lo]
    if held:
        yield _joined(held)


def _joined(parts: list) -> list:
    return parts[0] if len(parts) == 1 else [np.concatenate(x) for x in zip(*parts)]
