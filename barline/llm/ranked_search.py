"""Ranked lexical search: the best documents for many items, found by groups of matched terms.

1. Every document becomes a posting row: its length and how often it holds each term of any item.
2. Documents are looked at in blocks. A block keeps one bitmap per term, and for an item the bitmaps
   of its terms give each document a *mask* of matched terms. Documents with equal masks form a group.
3. No document scores more than the largest impacts that its mask's terms have in the block. Groups
   are evaluated from the highest such maximum down, until the next one lies below the item's
   lowest ranked score so far.
4. Every task ends with its own best documents per item, and a window keeps the best of those.

Scores are whole numbers, so every order of evaluation gives the same ranks. Terms are runs of
letters, digits and non-ASCII characters, with A-Z lowered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.common import map_batches, stored

# Everything in ASCII but letters and digits separates terms; A-Z become a-z.
_FOLD = (bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128))
         + bytes(range(128, 256)))
# Characters of items that are searched in one pass; more items take several.
ITEM_CHARS = 16_000_000
# Impacts that a block of documents holds at once.
BLOCK_CELLS = 6_000_000
# Weight of a document's length, in percent.
LENGTH_SHARE = 90


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _count_terms(vocabulary: dict):
    """Per document its number of terms, the vocabulary's terms in it and how often each occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, terms, times = [], [], []
            for text in batch["text"]:
                found = terms_of(text)
                known = np.fromiter((x for x in map(vocabulary.get, found) if x is not None), np.int32)
                values, counts = np.unique(known, return_counts=True)
                n.append(len(found))
                terms.append(values.astype(np.int32).tobytes())
                times.append(counts.astype(np.int32).tobytes())
            yield pd.DataFrame({"id": batch["id"], "n": np.array(n, np.int64), "terms": terms,
                                "times": times})

    return count


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32))
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[:len(found)] += found
    at = np.flatnonzero(total)
    yield pd.DataFrame({"term": at.astype(np.int32), "df": total[at]})


def _group_limits(bits: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """The sum of ``largest`` over the set bits of every packed mask, eight terms at a time."""
    table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    padded = np.pad(largest, (0, 8 * bits.shape[1] - len(largest))).reshape(-1, 8)
    return sum((table @ padded[k])[bits[:, k]] for k in range(bits.shape[1]))


def best_in_block(bitmaps: np.ndarray, impacts: np.ndarray, ids: np.ndarray, best: list,
                  top: int) -> list:
    """``best`` ((-score, id), sorted) brought up to date with a block of documents for one item.

    ``bitmaps`` and ``impacts`` have a row per term of the item and a column per document.
    """
    masks = np.packbits(bitmaps, axis=0).T
    whole = np.ascontiguousarray(np.pad(masks, ((0, 0), (0, -masks.shape[1] % 8)))).view(">u8")
    if whole.shape[1] == 1:
        _, first, group = np.unique(whole[:, 0], return_index=True, return_inverse=True)
    else:
        order = np.lexsort(whole.T)
        new = np.r_[True, (whole[order][1:] != whole[order][:-1]).any(1)]
        first, group = order[new], np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
    limits = _group_limits(masks[first], impacts.max(1))
    by_limit = np.argsort(-limits, kind="stable")
    place = np.empty(len(by_limit), np.int64)
    place[by_limit] = np.arange(len(by_limit))
    documents = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group]))
    at, step = 0, 4 * top
    while at < len(by_limit):
        limit = limits[by_limit[at]]
        if limit <= 0 or len(best) == top and limit < -best[-1][0]:
            break
        start = ends[at - 1] if at else 0
        upto = min(len(by_limit), int(np.searchsorted(ends, start + step)) + 1)
        chosen = documents[start:ends[upto - 1]]
        scores = impacts[:, chosen].sum(0)
        floor = -best[-1][0] if len(best) == top else 1
        good = scores >= floor
        best = sorted([*best, *zip((-scores[good]).tolist(), ids[chosen[good]].tolist())])[:top]
        at, step = upto, 2 * step
    return best


def _best_documents(items: list, weights: np.ndarray, n_documents: int, all_terms: int, top: int):
    """Each task's best documents for every item: ``(item_id, doc_id, score)``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[] for _ in items]
        rows = max(64, BLOCK_CELLS // max(1, len(weights)))
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                terms = np.frombuffer(b"".join(part["terms"]), np.int32)
                times = np.frombuffer(b"".join(part["times"]), np.int32).astype(np.int64)
                owner = np.repeat(np.arange(len(part)), [len(x) // 4 for x in part["terms"]])
                n = part["n"].to_numpy(np.int64)
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_documents // max(1, all_terms)
                impacts = np.zeros((len(weights), len(part)), np.int64)
                impacts[terms, owner] = weights[terms] * (
                    10**9 * times // (1000 * times + 8 * length[owner]))
                present, ids = impacts > 0, part["id"].to_numpy(np.int64)
                for i, (_, own) in enumerate(items):
                    best[i] = best_in_block(present[own], impacts[own], ids, best[i], top)
        found = [(item, doc, -score) for (item, _), ranked in zip(items, best) for score, doc in ranked]
        yield pd.DataFrame(found, columns=["item_id", "doc_id", "score"])

    return search


def _search_pass(texts: DataFrame, items: DataFrame, top: int) -> DataFrame:
    vocabulary, own = {}, {}
    for row in items.orderBy("item_id").collect():
        own.setdefault(row["item_id"], set()).update(
            vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(row["text"]))
    searched = [(item, np.array(sorted(terms))) for item, terms in own.items() if terms]
    counted = stored(map_batches(texts, _count_terms(vocabulary),
                                 "id long, n long, terms binary, times binary").where("n > 0"), "term_counts")
    n_documents, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in (map_batches(counted.select("terms"), _document_counts, "term int, df long")
                     .groupBy("term").agg(F.sum("df")).collect()):
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
    return map_batches(counted.where("id is not null"),
                       _best_documents(searched, weights, n_documents, all_terms, top),
                       "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` highest-scoring documents of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A rare term, often in a short document, scores high; each term of an item counts once.
    Equal scores rank by ascending ``doc_id``. Items without a term, or whose terms no document
    holds, have no rows; rows that share an ``item_id`` are one item with the terms of all. Null and
    empty texts hold no term. Documents without an id count for the weights but are not returned,
    and every row of a repeated ``doc_id`` is a document of its own. Items without an id are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"),
                         F.col("text").cast("string").alias("text")).where("item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // ITEM_CHARS + 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        ranked = _search_pass(texts, part, top)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
