"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Every document becomes the set of its distinct five-word shingles. Documents with equal sets
   form one class, and only the class representative (its smallest id) is compared further.
2. A representative's signature has 64 MinHash coordinates. Each coordinate-value pair is a
   posting. Two sets of similarity 0.85 agree on 54 of 64 coordinates on average and on fewer
   than 42 about once in 20,000 cases, so 42 collisions are asked for. Then each document needs to
   be posted only under its 23 rarest pairs: two documents with 42 collisions share one of them.
   Lower similarities ask for fewer collisions, with the same risk of a miss.
3. Within a posting list, one document at a time is compared with those not yet reached; the ones
   that collide often enough are skipped from then on. Lists longer than a block are split into
   pairs of blocks. What comes out is a forest of likely links, never all pairs of a group.
4. Documents joined by likely links meet once with their whole texts, and links are confirmed
   on the full shingle sets, again one document against those not yet reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.common import (WordHashes, consecutive_groups, map_batches, mixed, stored,
                                window_hashes, words_of)
from barline.llm.components import components

SHINGLE_WORDS = 5
COORDINATES = 64
# How often a pair just at the threshold may have too few collisions.
MISSED = 1 / 20_000
# The most frequent postings, whose counts every task gets (16 bytes each).
KNOWN_POSTINGS = 150_000
# Longest posting list, and most shingles of one group, that a single task compares.
LIST_BLOCK = 8_192
SHINGLE_BLOCK = 1_000_000

_MULTIPLIERS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_collisions(percent: int) -> int:
    """Collisions that all but a share of :data:`MISSED` of pairs with this similarity have."""
    share, below = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        below += math.comb(COORDINATES, n) * share ** n * (1 - share) ** (COORDINATES - n)
        if below > MISSED:
            return n
    return COORDINATES


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes; shorter texts give their whole word sequence as one."""
    words = hashes.of(words_of(text))
    if 0 < len(words) < SHINGLE_WORDS:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each coordinate's permutation."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at:at + 4096, None] * _MULTIPLIERS).min(0))
    return low


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingle_set(text, hashes)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                         signature(found).tobytes() if len(found) else None))
        n, key, sig = zip(*rows) if rows else ((), (), ())
        yield pd.DataFrame({"id": batch["id"], "n_shingles": np.array(n, np.int64),
                            "set_key": key, "signature": sig})


def _matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(-1, COORDINATES)


def _posting_keys(signatures: np.ndarray) -> np.ndarray:
    return (signatures ^ _MULTIPLIERS).view(np.int64)


def _all_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"posting": _posting_keys(_matrix(batch["signature"])).ravel()})


def _prefix_postings(known: np.ndarray, counts: np.ndarray, collisions: int):
    """Post each document under its rarest coordinate-value pairs."""
    length = COORDINATES - collisions + 1

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.iloc[at:at + 2048]
                values = _matrix(batch["signature"])
                keys = _posting_keys(values)
                count = np.zeros(keys.shape, np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    count = np.where(known[place] == keys, counts[place], 0)
                rank = (np.minimum(count, 2**30).astype(np.uint64) << np.uint64(33)
                        | keys.view(np.uint64) >> np.uint64(31))
                first = np.argsort(rank, axis=1)[:, :length]
                keys = np.take_along_axis(keys, first, 1).ravel()
                count = np.take_along_axis(count, first, 1).ravel()
                row = np.repeat(np.arange(len(batch)), length)
                ids = batch["id"].to_numpy()
                short = [x.tobytes() for x in mixed(values).astype(np.uint8)]
                blocks = -(-count // LIST_BLOCK)
                plain = blocks <= 1
                key, at_row = [keys[plain]], [row[plain]]
                for k in np.flatnonzero(~plain):
                    n = int(blocks[k])
                    own = int(mixed(ids[row[k]:row[k] + 1].astype(np.uint64))[0] % np.uint64(n))
                    other = np.array([x for x in range(n) if x != own], np.uint64)
                    pair = np.minimum(other, own) * np.uint64(n) + np.maximum(other, own)
                    key.append(mixed(keys[k:k + 1].view(np.uint64) + mixed(pair + np.uint64(1)))
                               .view(np.int64))
                    at_row.append(np.full(n - 1, row[k]))
                at_row = np.concatenate(at_row)
                yield pd.DataFrame({"posting": np.concatenate(key), "id": ids[at_row],
                                    "short": [short[i] for i in at_row]})

    return post


def _spread(n: int, near) -> tuple[list, list]:
    """Links of a forest over ``n`` members; ``near(i, rest)`` says which of ``rest`` i reaches."""
    left, right, rest = [], [], np.arange(n)
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            i = stack.pop()
            hit = near(i, rest)
            if hit.any():
                found = rest[hit]
                left += [i] * len(found)
                right += found.tolist()
                stack += found.tolist()
                rest = rest[~hit]
    return left, right


def _likely_links(collisions: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set = set()
        a, b = [], []
        for ids, short in consecutive_groups(batches, "posting", ["id", "short"]):
            if len(ids) < 2:
                continue
            values = np.frombuffer(b"".join(short), np.uint8).reshape(-1, COORDINATES)
            left, right = _spread(len(ids), lambda i, rest: np.count_nonzero(
                values[rest] == values[i], axis=1) >= collisions)
            for link in zip(ids[left].tolist(), ids[right].tolist()):
                if link not in seen:
                    seen.add(link)
                    a.append(link[0])
                    b.append(link[1])
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
                seen.clear()
        yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return find


def _confirmed_links(percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for ids, texts in consecutive_groups(batches, "part", ["id", "text"]):
            if len(ids) < 2:
                continue
            sets = [shingle_set(t, hashes) for t in texts]
            sizes = np.array([len(s) for s in sets])
            vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
            ends = np.cumsum(sizes)
            own = [flat[e - n:e] for e, n in zip(ends, sizes)]
            mark = np.zeros(len(vocabulary), bool)
            held = [None, None, None]

            def near(i, rest):
                # The members' shingles are laid out anew whenever a tenth of them has gone.
                if held[0] is None or len(rest) < 0.9 * len(held[0]):
                    held[0] = rest
                    held[1] = np.concatenate([own[j] for j in rest])
                    held[2] = np.cumsum(sizes[rest]) - sizes[rest]
                mark[own[i]] = True
                common = np.add.reduceat(mark[held[1]], held[2], dtype=np.int64)
                mark[own[i]] = False
                common = common[np.searchsorted(held[0], rest)]
                return 100 * common >= percent * (sizes[rest] + sizes[i] - common)

            left, right = _spread(len(ids), near)
            if left:
                yield pd.DataFrame({"a": ids[left], "b": ids[right]})

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id, kept)`` for every document id.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle sets;
    ``component_id`` is the smallest id that links reach, and ``kept`` marks that document.
    ``percent`` must be at least 70, as lower ones would post nearly all coordinates. Documents
    without words have no shingles and stay alone. Rows that repeat an id count once if their
    texts agree; rows without an id are left out. An empty table gives an empty result.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    collisions = least_collisions(percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).cast("string").alias("text")).where("id is not null")
    sketches = stored(map_batches(
        texts, _sketch, "id long, n_shingles long, set_key binary, signature binary"), "sketches")
    with_words = sketches.where("n_shingles > 0")
    classes = stored(with_words.groupBy("set_key").agg(F.min("id").alias("first_id")), "classes")
    chosen = stored(with_words.join(classes.select(F.col("first_id").alias("id")).distinct(), "id")
                    .select("id", "n_shingles", "signature"), "signatures")

    frequent = (map_batches(chosen.select("signature"), _all_postings, "posting long")
                .groupBy("posting").count().where("count > 1")
                .orderBy(F.desc("count"), "posting").limit(KNOWN_POSTINGS).toArrow()
                .to_pandas().sort_values("posting"))
    post = _prefix_postings(frequent["posting"].to_numpy(np.int64),
                            frequent["count"].to_numpy(np.int64), collisions)
    postings = map_batches(chosen.select("id", "signature"), post,
                           "posting long, id long, short binary")
    likely = map_batches(postings.repartition("posting").sortWithinPartitions("posting"),
                         _likely_links(collisions), "a long, b long")
    groups = stored(components(likely, "likely_links"), "likely_groups")

    sizes = (groups.join(chosen.select("id", "n_shingles"), "id").groupBy("component")
             .agg(F.sum("n_shingles").alias("total")))
    # A group above one task's share is cut in blocks, and every pair of blocks is one part.
    blocks = F.ceil(F.col("total") / SHINGLE_BLOCK)
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    parts = F.when(F.col("n_blocks") <= 1, F.array(F.xxhash64("component"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
                             lambda x: x != F.col("own")),
                    lambda x: F.xxhash64("component", F.least(x, F.col("own")),
                                         F.greatest(x, F.col("own")))))
    members = (groups.join(sizes, "component").withColumn("n_blocks", blocks)
               .withColumn("own", own).select("id", F.explode(parts).alias("part")))
    gathered = (texts.join(members, "id").select("part", "id", "text")
                .repartition("part").sortWithinPartitions("part", "id"))
    links = map_batches(gathered, _confirmed_links(percent), "a long, b long")
    linked = components(links, "links")

    merged = (classes.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.select("id", "n_shingles", "set_key").distinct()
            .join(merged, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, its smallest ``doc_id``.

    All columns stay. Of rows that repeat a kept ``doc_id`` and its text one stays; rows without an id
    can't be told apart and all stay.
    """
    kept = near_duplicates(docs, percent).where("kept").select(
        F.col("doc_id").alias("_kept_id")).distinct()
    return (docs.join(kept, docs["doc_id"] == kept["_kept_id"]).withColumn("_text_hash", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_kept_id", "_text_hash")
            .unionByName(docs.where("doc_id is null")))
