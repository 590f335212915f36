"""The tree of shared conversation beginnings, computed in sorted ranges around a small skeleton.

1. Every turn becomes a digest of its role and text, and a conversation the sequence of its turns'
   digests, its *path*. Conversations with equal paths become one row, so copies cost nothing later.
2. Paths are dealt to ranges. Only nodes on the first path of a range can have members in several
   ranges. These nodes form the *skeleton*, which every task gets.
3. Each task walks its paths in order with one stack and finishes all nodes off the skeleton. For
   skeleton nodes it adds up what lies directly below them.
4. The partial sums of each skeleton node are combined, and summed up towards the root.

Texts never leave the first step; a turn needs about 20 bytes afterwards. A conversation's path has
to fit in one row, which holds for tens of millions of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.common import map_batches, stored

DIGEST = 16
# Most bytes of paths in the skeleton. Longer paths mean fewer ranges.
SKELETON_BYTES = 16_000_000
# Characters of a text that order turns with equal numbers and roles, before its digest does.
TIE_CHARS = 40
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, path, chars)`` from ``turns(conv_id, turn, role, text)``.

    ``path`` has 16 bytes per turn and ``chars`` the code points of each text. Turns are ordered by
    ``turn``, null first; equal numbers by role, then text. Null roles and texts count as empty, a
    repeated row is a turn of its own, and rows without a ``conv_id`` are left out.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"),
                    F.substring(text, 1, TIE_CHARS).alias("start"), digest.alias("digest"),
                    F.length(text).alias("chars"))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"),
                                                      turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                    F.col("turns.chars").alias("chars")))


def graft_threads(paths: DataFrame, thread: Column, heads: Column, most: int) -> DataFrame:
    """``paths`` whose first ``heads`` turns are replaced with those of the conversation ``thread``.

    A shorter thread gives all its turns and a missing one none. ``heads`` is at most ``most``.
    """
    starts = paths.select(F.col("conv_id").alias("thread"),
                          F.substring("path", 1, DIGEST * most).alias("thread_path"),
                          F.slice("chars", 1, most).alias("thread_chars"))
    own = paths.withColumn("thread", thread).withColumn("heads", heads.cast("int"))
    after = F.expr(f"substring(path, {DIGEST} * heads + 1)")
    before = F.expr(f"substring(thread_path, 1, {DIGEST} * heads)")
    none = F.array().cast("array<int>")
    return own.join(starts, "thread", "left").select(
        "conv_id", F.concat(F.coalesce(before, F.unhex(F.lit(""))), after).alias("path"),
        F.concat(F.coalesce(F.slice("thread_chars", F.lit(1), F.col("heads")), none),
                 F.slice("chars", F.col("heads") + 1, F.greatest(F.size("chars"), F.lit(1)))).alias("chars"))


def _finish_classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from pieces sorted by key and piece; ids are hashed as they pass."""
    key, row, ends = None, None, None
    done = []
    for batch in batches:
        for piece in batch.itertuples(index=False):
            if piece.key != key:
                if row is not None:
                    done.append((*row, ends.hexdigest()))
                key, ends = piece.key, hashlib.sha256(piece.ids.encode())
                row = [piece.path, piece.chars, piece.first_id, piece.n]
            else:
                ends.update(b"," + piece.ids.encode())
                row[3] += piece.n
        yield pd.DataFrame(done, columns=["path", "chars", "first_id", "n", "ends"])
        done = []
    if row is not None:
        yield pd.DataFrame([(*row, ends.hexdigest())], columns=["path", "chars", "first_id", "n", "ends"])


def equal_paths(paths: DataFrame) -> DataFrame:
    """``(path, chars, first_id, n, ends)`` per distinct path; ``ends`` digests the sorted ids.

    Ids are first joined in pieces of at most 65,536 neighbours, so no task gathers all copies of a
    path one by one.
    """
    pieces = (paths.groupBy(F.unhex(F.md5("path")).alias("key"), F.shiftright("conv_id", 16).alias("piece"))
              .agg(F.first("path").alias("path"), F.first("chars").alias("chars"),
                   F.min("conv_id").alias("first_id"), F.count("*").alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return map_batches(pieces.repartition("key").sortWithinPartitions("key", "piece"), _finish_classes,
                       "path binary, chars array<int>, first_id long, n long, ends string")


class Skeleton:
    """The nodes on given paths. Node 0 is the root, and parents come before their children."""

    def __init__(self, paths: list[tuple[bytes, list[int]]]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.chars = [-1], [0], [0]
        for path, chars in paths:
            node = 0
            for k in range(len(path) // DIGEST):
                step = node, path[DIGEST * k:DIGEST * (k + 1)]
                if step not in self.below:
                    self.below[step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(k + 1)
                    self.chars.append(int(chars[k]))
                node = self.below[step]

    def descend(self, path: bytes) -> tuple[int, int]:
        """The deepest node on a path, and its depth."""
        node, depth = 0, 0
        while (after := self.below.get((node, path[DIGEST * depth:DIGEST * (depth + 1)]))) is not None:
            node, depth = after, depth + 1
        return node, depth

    def sum_up(self, parts: pd.DataFrame) -> list[tuple]:
        """Finished rows of all nodes from what lies directly below each; their index comes first."""
        size = len(self.parent)
        first, n, children, leaves, saved = ([None] * size, *([0] * size for _ in range(4)))
        ends = [NO_ENDS] * size
        for x in parts.itertuples(index=False):
            k = int(x.skeleton)
            first[k], n[k], children[k] = int(x.conv_id), int(x.n_convs), int(x.n_children)
            leaves[k], saved[k], ends[k] = int(x.n_leaves), int(x.saved_tokens), x.ends_sha256 or NO_ENDS
        for k in range(size - 1, -1, -1):
            leaves[k] += children[k] == 0
            saved[k] += (n[k] - 1) * self.chars[k]
            up = self.parent[k]
            if up >= 0:
                first[up] = first[k] if first[up] is None else min(first[up], first[k])
                n[up] += n[k]
                children[up] += 1
                leaves[up] += leaves[k]
                saved[up] += saved[k]
        return [(k, first[k], self.depth[k], first[self.parent[k]] if k else None, n[k], children[k],
                 leaves[k], saved[k], ends[k]) for k in range(size)]


class _Open:
    """A node whose members are still coming."""

    __slots__ = ("first", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self):
        self.first, self.ends, self.waiting = None, None, []
        self.n = self.children = self.leaves = self.saved = 0

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n


def _walk(skeleton: Skeleton):
    """Finished nodes off the skeleton, and one partial row per skeleton node that a task met."""
    columns = [x.split()[0] for x in NODE.split(", ")] + ["skeleton", "partial"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial: dict[int, _Open] = {}
        opened: list[tuple[_Open, int]] = []  # with the code points of each node's last text
        done, before, base, top = [], b"", 0, 0

        def close(upto: int) -> None:
            """Close open nodes deeper than ``upto``."""
            while opened and base + len(opened) > upto:
                node, chars = opened.pop()
                node.leaves += node.children == 0
                node.saved += (node.n - 1) * chars
                done.extend((*row[:2], node.first, *row[3:], None, False) for row in node.waiting)
                row = (node.first, base + len(opened) + 1, None, node.n, node.children, node.leaves,
                       node.saved, node.ends or NO_ENDS)
                above = opened[-1][0] if opened else partial[top]
                above.add(node.first, node.n)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                if opened:
                    above.waiting.append(row)
                else:
                    done.append((*row, top, False))

        for batch in batches:
            for path, chars, first, n, ends in zip(batch["path"], batch["chars"], batch["first_id"].tolist(),
                                                   batch["n"].tolist(), batch["ends"]):
                depth = len(path) // DIGEST
                shared, most = 0, min(depth, len(before) // DIGEST)
                if path[:DIGEST * most] == before[:DIGEST * most]:
                    shared = most
                else:
                    while path[DIGEST * shared:DIGEST * (shared + 1)] == before[DIGEST * shared:DIGEST * (shared + 1)]:
                        shared += 1
                close(shared)
                if not opened:
                    top, base = skeleton.descend(path)
                    partial.setdefault(top, _Open())
                for k in range(base + len(opened), depth):
                    opened.append((_Open(), int(chars[k])))
                last = opened[-1][0] if opened else partial[top]
                last.add(first, n)
                last.ends = ends
                before = path
                if len(done) > 50_000:
                    yield pd.DataFrame(done, columns=columns)
                    done.clear()
        close(0)
        done += [(x.first, None, None, x.n, x.children, x.leaves, x.saved, x.ends, k, True)
                 for k, x in partial.items()]
        yield pd.DataFrame(done, columns=columns)

    return walk


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths(conv_id, path, chars)``.

    A node has its smallest member's ``conv_id``, its ``depth`` in turns, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (code points that need not be read again, over its subtree) and ``ends_sha256``, a
    digest of the ids that end there. Conversations without turns belong to the root, which exists
    once there is any conversation. An empty table gives an empty result.
    """
    spark = paths.sparkSession
    classes = stored(equal_paths(paths), "paths")
    longest = classes.agg(F.max(F.length("path"))).first()[0] or 1
    ranges = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, SKELETON_BYTES // max(1, longest)))
    dealt = stored(classes.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()),
                   "path_ranges")
    firsts = dealt.groupBy("range").agg(F.min_by(F.struct("path", "chars"), "path").alias("x")).select("x.*")
    skeleton = Skeleton([(bytes(r["path"]), r["chars"]) for r in firsts.collect()])
    walked = stored(map_batches(dealt.repartition("range").sortWithinPartitions("range", "path"),
                                _walk(skeleton), f"{NODE}, skeleton int, partial boolean"), "tree_nodes")
    parts = walked.where("partial").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).toPandas()
    rows = skeleton.sum_up(parts) if len(parts) else []
    nodes = spark.createDataFrame(rows, f"skeleton int, {NODE}")
    above = F.broadcast(nodes.select("skeleton", F.col("conv_id").alias("above")))  # within SKELETON_BYTES
    return (walked.where("not partial").join(above, "skeleton", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
            .select(*nodes.drop("skeleton").columns).unionByName(nodes.drop("skeleton")))
