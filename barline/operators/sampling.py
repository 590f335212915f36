"""Exact, repeatable random selection inside groups, with no group gathered into one task.

Every row gets a seeded hash ``h`` of its key (:mod:`barline.functions.hashing`); "the ``k``
rows of a group with the smallest ``(h, key)``" is then a uniformly random ``k``-subset that
any rerun reproduces, whatever the partitioning.

Finding those rows must not rank a whole group in one task: one class may hold half of a table.
The hash is uniform, so its top bits split every group into ``2^bits`` equal buckets:

* one aggregate counts rows per ``(group, bucket)`` (map-side combined; the result has at
  most groups x buckets rows and is broadcast after a size check);
* running sums over that small table give each bucket's offset within its group;
* :func:`group_rank` then ranks rows inside ``(group, bucket)`` only and adds the offset, which
  is the exact rank within the group; :func:`smallest_k_cutoffs` ranks only the rows of the one
  bucket that holds the ``k``-th element, and returns that element as a cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.hashing import row_hash
from barline.operators.joins import small_side

HASH_BITS = 60
BUCKET_BITS = 12


def with_hash(df: DataFrame, seed: int, purpose: str, key: str = "row_id",
              out: str = "_h") -> DataFrame:
    return df.withColumn(out, row_hash(seed, purpose, key))


def _bucket(h: str) -> Column:
    return F.shiftright(F.col(h), HASH_BITS - BUCKET_BITS).cast("int")


def _bucket_offsets(df: DataFrame, group_cols: Sequence[str], h: str) -> DataFrame:
    g = list(group_cols)
    counts = df.groupBy(*g, _bucket(h).alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))


def group_rank(df: DataFrame, group_cols: Sequence[str], h: str = "_h", key: str = "row_id",
               out: str = "_rank") -> DataFrame:
    """Add the exact 0-based rank of ``(h, key)`` within each group, and the group size."""
    g = list(group_cols)
    offsets = _bucket_offsets(df, g, h)
    sizes = offsets.groupBy(*g).agg(F.sum("_c").alias("_group_n"))
    table = small_side(offsets.join(sizes, g).select(*g, "_b", "_off", "_group_n"))
    staged = df.withColumn("_b", _bucket(h)).join(table, g + ["_b"])
    w = Window.partitionBy(*g, "_b").orderBy(h, key)
    ranked = staged.withColumn(out, F.col("_off") + F.row_number().over(w) - 1)
    return ranked.drop("_b", "_off")


def smallest_k_cutoffs(df: DataFrame, group_cols: Sequence[str], targets: DataFrame,
                       h: str = "_h", key: str = "row_id") -> DataFrame:
    """For each ``(group, _k)`` target, the ``_k``-th smallest ``(h, key)`` (0-based).

    Returns ``(group..., _k, _cut_h, _cut_key)``; a row is among the ``_k`` smallest of its
    group exactly when ``(h, key) < (_cut_h, _cut_key)``. Targets with ``_k`` at or beyond the
    group size get no cutoff (every row qualifies). Only the rows of each target's boundary
    bucket are ranked.
    """
    g = list(group_cols)
    offsets = _bucket_offsets(df, g, h)
    boundary = (targets.join(offsets, g)
                .where((F.col("_off") <= F.col("_k")) & (F.col("_k") < F.col("_off") + F.col("_c")))
                .select(*g, "_k", "_b", (F.col("_k") - F.col("_off")).alias("_need")))
    cand = df.select(*g, h, key).withColumn("_b", _bucket(h)).join(small_side(boundary), g + ["_b"])
    w = Window.partitionBy(*g, "_k").orderBy(h, key)
    ranked = cand.withColumn("_rn", F.row_number().over(w) - 1)
    return ranked.where(F.col("_rn") == F.col("_need")).select(
        *g, "_k", F.col(h).alias("_cut_h"), F.col(key).alias("_cut_key"))


def below_cut(h: str = "_h", key: str = "row_id", cut_h: str = "_cut_h",
              cut_key: str = "_cut_key") -> Column:
    """``(h, key) < (cut_h, cut_key)``; true when there is no cutoff."""
    less = (F.col(h) < F.col(cut_h)) | ((F.col(h) == F.col(cut_h)) & (F.col(key) < F.col(cut_key)))
    return F.col(cut_h).isNull() | less


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))


def keep_smallest(df: DataFrame, group_cols: Sequence[str], quota: DataFrame, h: str = "_h",
                  key: str = "row_id") -> DataFrame:
    """Flag ``_keep`` on the ``_k`` smallest-hash rows of each group (``quota``: group, _k)."""
    g = list(group_cols)
    cuts = smallest_k_cutoffs(df, g, quota, h, key)
    table = small_side(quota.join(cuts, g + ["_k"], "left"))
    staged = df.join(table, g, "left")
    keep = F.coalesce(F.col("_k") > 0, F.lit(False)) & below_cut(h, key)
    return staged.withColumn("_keep", keep).drop("_k", "_cut_h", "_cut_key")
