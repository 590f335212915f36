"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit a binary classifier over letter trigrams, learned
from the languages whose bit is 1 against those whose bit is 0, gives a margin. Decoding adds up
the losses of the margins under each codeword, weighted by how well each classifier separates
its two sides, and picks the codeword with the least loss. When the runner-up is nearly as good,
the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.common import letter_table, map_batches

BUCKETS = 1 << 14
UNDETERMINED = "und"
# Trigrams after which more text adds no certainty.
FULL_EVIDENCE = 60
AMBIGUOUS_BELOW = 0.6
_PIECE = 1 << 18

def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the trigrams around every letter, in pieces; anything else counts as a space."""
    letters = letter_table()
    text = (text or "").lower()
    for at in range(0, len(text), _PIECE):
        part = text[max(0, at - 1):at + _PIECE + 1]
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = letters[code]
        code = np.concatenate([[0], np.where(is_letter, code, 0), [0]]).astype(np.uint32)
        is_letter = is_letter.copy()
        if at:
            is_letter[0] = False
        if at + _PIECE < len(text):
            is_letter[-1] = False
        centre = np.flatnonzero(is_letter) + 1
        mixed = (code[centre - 1] * np.uint32(0x9E3779B1) ^ code[centre] * np.uint32(0x85EBCA77)
                 ^ code[centre + 1] * np.uint32(0xC2B2AE3D))
        yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(18)


def codewords(languages: int) -> np.ndarray:
    """Rows of -1 and 1, one per language: every possible split of up to six languages, else a
    fixed random code of ten bits per doubling, checked to tell all languages apart."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(languages)))
    while True:
        words = rng.choice([-1, 1], (languages, bits))
        if len(np.unique(words, axis=0)) == languages and (np.abs(words.sum(0)) < languages).all():
            return words


@dataclass
class LanguageCodes:
    """A learned model: one weight per trigram bucket and bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, total: np.ndarray, n: int) -> tuple[str, float]:
        """The nearest language and its certainty, from summed weights of ``n`` trigrams."""
        if not n or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = total / n * min(n, FULL_EVIDENCE)
        loss = (np.logaddexp(0, -self.words * margins) * self.trust).sum(1) / self.trust.sum()
        likeness = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        return self.languages[best], float(likeness[best] / likeness.sum())

    def score(self, text: str | None) -> tuple[str, float]:
        total, n = np.zeros(self.weights.shape[1]), 0
        for found in trigrams(text):
            total += self.weights[found].sum(0, dtype=np.float64)
            n += len(found)
        return self.decode(total, n)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for found in trigrams(text):
                own += np.bincount(found, minlength=BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})


def learn_languages(docs: DataFrame) -> LanguageCodes:
    """Learn from the rows of ``docs(text, lang)`` that have a language.

    All rows count. What reaches the driver is one number per language and trigram bucket. With
    no labelled letters at all the model knows no language.
    """
    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    table = (map_batches(rows.where("lang is not null and text is not null"), _count,
                         "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]), table["bucket"]] = table["n"]
    words = codewords(len(languages))
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)
    one = np.stack([share[w > 0].mean(0) for w in words.T], 1) if words.size else share[:0].T
    zero = np.stack([share[w < 0].mean(0) for w in words.T], 1) if words.size else one
    weights = np.log(one / zero)
    # How far apart a classifier's two sides lie, on average over their own trigrams.
    trust = ((one - zero) * weights).sum(0)
    return LanguageCodes(languages, words, weights.astype(np.float32), trust)


def identify_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    Only ``text`` decides. Null texts and texts without a letter are ``und`` with score 0. Columns
    of ``docs`` with one of the new names are replaced.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.score(x) for x in batch["text"]]
            batch["lang_pred"] = [x[0] for x in found]
            batch["lang_score"] = [x[1] for x in found]
            batch["lang_ambiguous"] = batch["lang_score"] < AMBIGUOUS_BELOW
            yield batch

    docs = docs.drop("lang_pred", "lang_score", "lang_ambiguous")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, predict, fields + ", lang_pred string, lang_score double, "
                                               "lang_ambiguous boolean")
