"""Seeded, partition-independent row hashes for repeatable random choices.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a different cluster would
pick other rows. A hash of ``(seed, purpose, key)`` does not: the first 15 hex digits of
``md5("seed|purpose|key")`` read as a non-negative long, which DuckDB can reproduce as
``('0x' || substr(md5(...), 1, 15))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 16^15, the exclusive upper bound of the hash.
HASH_RANGE = float(16 ** 15)


def row_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def row_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) per row."""
    return row_hash(seed, purpose, *keys).cast("double") / F.lit(HASH_RANGE)
