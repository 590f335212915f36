"""Packing tokenized documents into sequences of fixed length, first-fit decreasing.

Every document is cut into full sequences and one remainder. Pieces are dealt at random into
groups of bounded size; each group is packed by itself, longest piece first, into the first
sequence with room. A tournament tree over the sequences' free room finds it in a few steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.common import consecutive_groups, map_batches, stored
from barline.llm.tokens import encoder, share_tokenizer

# Pieces that are packed together, on average.
GROUP_PIECES = 8_192
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class Tournament:
    """Free room of a row of bins; finds the first bin with enough of it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.best = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Take ``size`` from the first bin that has it: the bin and its room before."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        before = best[node]
        best[node] = before - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return found, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; equal lengths are placed in the order given."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = Tournament(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], room = tree.place(int(lengths[i]))
        offsets[i] = capacity - room
    return bins, offsets


def _cut(shared, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared).encode
        for batch in (whole.iloc[at:at + 1000] for whole in batches
                      for at in range(0, len(whole), 1000)):
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(list(batch["text"]))):
                ids += end
                total = len(ids) // 4
                rows += [(doc, at, min(capacity, total - at),
                          zlib.crc32(ids[4 * at:4 * (at + capacity)]), total)
                         for at in range(0, total, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32",
                                              "doc_tokens"])

    return cut


def _pack(capacity: int):
    columns = ["group", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, doc, start, length, crc, total in consecutive_groups(batches, "group", columns):
            bins, offsets = first_fit_decreasing(length, capacity)
            yield pd.DataFrame({"doc_id": doc, "start": start, "length": length,
                                "ids_crc32": crc, "doc_tokens": total,
                                "sequence_id": (group << 32) + bins, "offset": offsets})

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Place every token of every document in one sequence of at most ``capacity`` tokens.

    Returns a row per piece: its document, first token, length, checksum of its ids (crc32 of
    little-endian 32-bit integers), the document's tokens, the sequence and the offset in it.
    Each document ends with ``end_id``; null and empty texts are that one token. A document id
    that occurs twice is packed twice. Sequence ids are unique but not dense. An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(map_batches(texts.where("doc_id is not null"),
                                _cut(shared, capacity, end_id), PIECES, keep_held=True), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    order = ["group", "doc_id", "start"]
    return map_batches(dealt.repartition("group").sortWithinPartitions(*order), _pack(capacity),
                       PIECES + ", sequence_id long, offset long")
