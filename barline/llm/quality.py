"""Quality rules as a ledger: measure each text once, then apply and compare policies cheaply.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy is a bit mask, a new policy version needs no second look at the texts,
and the effect of leaving out a rule comes from sums over the stored bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.common import WordHashes, letter_table, map_batches, window_hashes

WINDOW_WORDS = 8
_SYMBOLS = str.maketrans("", "", "#*$%&|<>")
_WHITE = str.maketrans("", "", " \t\n\v\f\r")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_lines long, n_letters long, n_upper long")

# Failure condition of each rule over the measurements, in the order of their bits. Ratios are
# written as products, so texts without words or letters divide by nothing.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 40 * n_words",
    "upper_case": "100 * n_upper > 50 * n_letters",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "long_words": "word_chars > 25 * n_words",
}

# Policies by version; each names the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: tuple(RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """Bit mask of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def measure(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    """The measurements of one text, in the order of :data:`MEASURES`; zeros for null."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.translate(_WHITE)]
    windows = window_hashes(hashes.of(words), WINDOW_WORDS)
    repeated = 0
    if len(windows):
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[place] > 1)
        if len(starts):
            # Words under at least one repeated window.
            edge = np.zeros(len(words) + 1, np.int64)
            edge[starts] += 1
            edge[starts + WINDOW_WORDS] -= 1
            repeated = int(np.count_nonzero(np.cumsum(edge) > 0))
    bare = text.translate(_WHITE)
    code = np.frombuffer(bare.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = int(np.count_nonzero(letter_table()[code]))
    return (len(words), len(bare), len(text) - len(text.translate(_SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), letters,
            len(_UPPER.findall(bare)))


def _measure_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for batch in batches:
        found = pd.DataFrame([measure(x, hashes) for x in batch["text"]], columns=names)
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found.astype(np.int64)], axis=1)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, <measurements>, failed)``: one row per row of ``docs(doc_id, text)``.

    ``failed`` has bit k set when the k-th rule of :data:`RULES` fails. Null and empty texts
    measure zero everywhere and fail only ``few_words``. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return (map_batches(texts, _measure_all, f"doc_id long, {MEASURES}")
            .withColumn("failed", failed.cast("long")))


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[version]))) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    mask = mask_of(POLICIES[version])
    under = F.col("failed").bitwiseAND(F.lit(mask))
    counted = [F.struct(F.lit(name).alias("rule"),
                        F.count_if(under.bitwiseAND(F.lit(mask_of((name,)))) != 0).alias("failed"),
                        F.count_if(under == mask_of((name,))).alias("only_this"))
               for name in POLICIES[version]]
    return ledger.agg(F.array(*counted).alias("rules")).select(F.inline("rules"))
