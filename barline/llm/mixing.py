"""Mixing documents of several sources to target weights, dealt out to shards at random.

The documents of a source stand in a random but repeatable order and repeat once when they have
ended. This stream is cut into blocks of equal word counts, and a source contributes the blocks
up to its target. How many blocks of each source a shard gets is drawn from a splitting tree: at
every node the blocks are divided between the two halves of the shards by a multivariate
hypergeometric draw, so all quotas add up exactly. A shard finds its share by following its own
path down the tree; no task sees the whole tree. Blocks are dealt by a random permutation, and
the documents of a shard are shuffled within it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.hashing import row_hash
from barline.llm.common import WORD_PATTERN, map_batches, stored

BLOCK_WORDS = 200_000
BLOCKS_PER_SHARD = 16
# Hash buckets within a source, whose word counts give every document its place in the stream.
BUCKET_WORDS = 1_000_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from one row of ``sizes(source, source_size)`` a source.

    Sources take ``weights`` in turn by code point, null last. Targets sum to ``share`` of all
    sizes; none exceeds ``most`` times its source, and what is cut off is shared again by weight.
    """
    everyone = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    by_limit = Window.orderBy("limit", F.col("source").isNull(), "source")
    all_rows = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("place", F.row_number().over(everyone) - 1)
              .withColumn("weight", weight)
              .withColumn("cap", most * F.col("source_size"))
              .withColumn("limit", F.col("cap") / F.col("weight"))
              .withColumn("wanted", share * F.sum("source_size").over(all_rows))
              .withColumn("full", F.sum("cap").over(by_limit) - F.col("cap"))
              .withColumn("open", F.sum("weight").over(all_rows)
                          - F.sum("weight").over(by_limit) + F.col("weight"))
              .withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open")))
    # Sources before the first row whose level fits under its limit are full.
    level = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(all_rows)
    return (ranked.withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap"))
                    .alias("target")))


def _split(rng: np.random.Generator, counts: np.ndarray, size: int) -> np.ndarray:
    """How many of each kind are among ``size`` items drawn from ``counts`` of each kind."""
    taken, left = np.zeros_like(counts), int(counts.sum())
    for k, n in enumerate(counts.tolist()):
        if size <= 0:
            break
        taken[k] = rng.hypergeometric(n, left - n, size) if 0 < n < left else min(n, size)
        left -= n
        size -= int(taken[k])
    return taken


def shard_quota(counts: np.ndarray, shards: int, shard: int, seed: int) -> tuple:
    """First block and number of blocks of each source that ``shard`` gets of ``counts``.

    Shards' block totals differ by at most one, and together they take every block once.
    """
    lo, hi, first = 0, shards, np.zeros_like(counts)
    total, start = int(counts.sum()), 0
    while hi - lo > 1:
        middle = (lo + hi) // 2
        cut = total * middle // shards
        left = _split(np.random.default_rng([seed, lo, hi]), counts, cut - start)
        if shard < middle:
            hi, counts = middle, left
        else:
            lo, first, counts, start = middle, first + left, counts - left, cut
    return first, counts


def _permuted(index: Column, n: Column, seed: int) -> Column:
    """A permutation of 0 to n - 1: multiply by a prime that does not divide n, and shift.

    With n below 2**31 and two primes, of which a number under their product that both divide
    does not occur, one of them always fits.
    """
    p, q = 1_000_003, 998_244_353
    factor = F.when(n % p != 0, F.lit(p)).otherwise(F.lit(q)).cast("long")
    return F.pmod(index * factor + F.lit(seed * 7919), n)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 42, whole_documents: bool = False) -> DataFrame:
    """Where each document goes in the mix: one row per document row.

    Returns ``doc_id, source, size, source_size, target`` and ``draws``, an array with one entry
    (copy, words, shard, place) each time the mix takes the document. Sizes are words. The last
    document of a source is taken up to its target's last word; with ``whole_documents`` it is
    taken whole or left out, whichever is nearer. Null and empty texts have size 0 and are never
    drawn. A null source is a source of its own. The same rows and seed give the same mix on any
    partitioning; rows that repeat a ``doc_id`` keep their own draws but may swap them.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               count_words(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
        "targets")
    table = targets.orderBy(F.col("source").isNull(), "source").toPandas()  # one row per source
    blocks = np.ceil(table["target"].to_numpy(float) / BLOCK_WORDS).astype(np.int64)
    shards = int(max(1, -(-int(blocks.sum()) // BLOCKS_PER_SHARD)))
    names = [None if pd.isna(x) else x for x in table["source"]]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, int(first) + k, int(shard))
                    for shard in batch["id"]
                    for name, first, n in zip(names, *shard_quota(blocks, shards, shard, seed))
                    for k in range(int(n))]
            yield pd.DataFrame(rows, columns=["source", "dealt", "shard"])

    dealt = map_batches(docs.sparkSession.range(shards), deal,
                        "source string, dealt long, shard long")

    known = targets.withColumn("n_blocks", F.ceil(F.col("target") / BLOCK_WORDS)).withColumn(
        "n_buckets", F.ceil(F.greatest("source_size", F.lit(1)) / BUCKET_WORDS))
    order = row_hash(seed, "mix", "doc_id")
    placed = (sized.alias("s").join(F.broadcast(known).alias("k"),
                                    F.expr("s.source <=> k.source")).drop(F.col("k.source"))
              .withColumn("order", order)
              .withColumn("bucket", F.floor(F.col("order") / F.lit(float(16 ** 15))
                                            * F.col("n_buckets"))))
    buckets = (placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
               .withColumn("before", F.sum("bucket_size").over(
                   Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (placed.withColumn("within", F.sum("size").over(in_bucket) - F.col("size")).alias("p")
              .join(buckets.alias("b"), F.expr("p.source <=> b.source and p.bucket = b.bucket"))
              .select("p.*", (F.col("before") + F.col("within")).alias("at")))

    goal = F.round("target").cast("long")
    copies = F.explode_outer(F.filter(F.transform(
        F.sequence(F.lit(0), F.lit(most - 1)),
        lambda k: F.struct(k.alias("copy"), (k * F.col("source_size") + F.col("at")).alias("from"))),
        lambda x: (F.col("size") > 0) & (x["from"] + (F.floor(F.col("size") / 2)
                                                      if whole_documents else 0) < goal)))
    words = F.col("size") if whole_documents else F.least("size", goal - F.col("draw.from"))
    block = F.least(F.floor(F.col("draw.from") / BLOCK_WORDS), F.col("n_blocks") - 1)
    drawn = (placed.withColumn("draw", copies)
             .withColumn("words", words)
             .withColumn("dealt", _permuted(block, F.col("n_blocks"), seed)).alias("d")
             .join(dealt.alias("q"), F.expr("d.source <=> q.source and d.dealt = q.dealt"), "left"))
    place = F.xxhash64(F.lit(seed), "shard", "doc_id", "draw.copy")
    draw = F.when(F.col("draw").isNotNull(),
                  F.struct(F.col("draw.copy").alias("copy"), "words", "shard",
                           place.alias("place")))
    return (drawn.select("doc_id", F.col("d.source").alias("source"), "size", "source_size",
                         "target", "order", "at", draw.alias("draw"))
            .groupBy("doc_id", "source", "size", "source_size", "target", "order", "at")
            .agg(F.array_sort(F.collect_list("draw")).alias("draws"), F.count("*").alias("rows"))
            # Rows without words that share an id fall on one place; each is a row again.
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.when(F.col("size") == 0, F.col("rows")).otherwise(1))))
            .drop("order", "at", "rows", "_row"))
