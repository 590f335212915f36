"""Token ids of a corpus in compact binary blocks.

Ids are replaced by their rank in the corpus, so the commonest 256 take one byte. Each rank takes
one to four bytes, least significant first; the lengths stand apart in control bytes, two bits a
rank, four ranks a byte. A reader looks all lengths up in one table and needs no loop over ids.

``path/blocks`` holds one row per block in ascending document order: the shard (ascending too),
the tokens of the shard before the block, document ids and lengths, control bytes and data bytes.
``path/ranks`` lists the id of every rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.llm.common import map_batches, stored
from barline.llm.tokens import encoder, share_tokenizer

# Ids in one block, unless a single document has more.
BLOCK_IDS = 500_000
_LENGTHS = np.array([[(x >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for x in range(256)], np.uint8)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) < size[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`pack_ranks` wrote."""
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n].astype(np.int64)
    start = np.cumsum(size) - size
    values = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = values[start].astype(np.uint32)
    for k in (1, 2, 3):
        long = np.flatnonzero(size > k)
        out[long] |= values[start[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _encode(shared, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(shared).encode
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.iloc[at:at + 1000]
                yield pd.DataFrame({"doc_id": batch["doc_id"],
                                    "ids": [_narrow(x + end) for x in ids_of(list(batch["text"]))]})

    return encode


def _narrow(ids: bytes) -> bytes:
    """16-bit ids where all fit, marked by an odd length; else 32-bit ids."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() + b"\0" if wide.max() < 1 << 16 else ids


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids[:-1], "<u2") if len(ids) % 2 else np.frombuffer(ids, "<u4")


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        if len(batch):
            found = np.bincount(np.concatenate([_wide(x) for x in batch["ids"]]))
            counts, found = sorted((counts, found), key=len, reverse=True)
            counts[:len(found)] += found
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"id": used, "n": counts[used]})


def _blocks(rank_of: np.ndarray):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        shard, before = TaskContext.get().partitionId(), 0
        docs, held, n = [], [], 0

        def block() -> pd.DataFrame:
            lengths = np.array([len(x) for x in held], np.int64)
            control, data = pack_ranks(rank_of[np.concatenate(held)])
            return pd.DataFrame({"shard": [shard], "before": [before], "n_ids": [n],
                                 "doc_ids": [np.array(docs, "<i8").tobytes()],
                                 "lengths": [lengths.astype("<i8").tobytes()],
                                 "control": [control], "data": [data]})

        for batch in batches:
            for doc, ids in zip(batch["doc_id"], batch["ids"]):
                docs.append(doc)
                held.append(_wide(ids))
                n += len(held[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    before, docs, held, n = before + n, [], [], 0
        if n:
            yield block()

    return write


BLOCKS = ("shard int, before long, n_ids long, doc_ids binary, lengths binary, control binary, "
          "data binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode whole texts and write their ids under ``path`` in ascending ``doc_id`` order.

    Each document ends with ``end_id``; null and empty texts are that one id. Rows without a
    ``doc_id`` are left out, a repeated one is written again. The vocabulary's counts, at most one
    number per token id, pass through the driver.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = stored(map_batches(texts.where("doc_id is not null"), _encode(shared, end_id),
                                 "doc_id long, ids binary", keep_held=True), "token_ids")
    counts = (map_batches(encoded.select("ids"), _count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id")
              .toPandas())
    ids = counts["id"].to_numpy(np.int64)
    rank_of = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, _blocks(rank_of), BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(ids)), "id": ids}),
                          "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document written under ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers.
    """
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    id_of = ranks["id"].to_numpy("<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, not per block or document.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .withColumn("shard_start", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
              .select("shard", "shard_start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.frombuffer(row.lengths, "<i8")
                ids = id_of[unpack_ranks(row.control, row.data, row.n_ids)].tobytes()
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                    "start": row.shard_start + row.before + ends - lengths,
                    "n_tokens": lengths,
                    "ids": [ids[4 * (e - n):4 * e] for e, n in zip(ends, lengths)]})

    return map_batches(blocks.join(shards, "shard"), read,
                       "doc_id long, start long, n_tokens long, ids binary")
