"""Similar documents by parity sketches: an exact similarity join on sets of word shingles.

A *parity sketch* is a field of bits in which every element of a set flips one. Two sketches differ in
at most as many bits as their sets have elements that only one holds, so a large distance rules a pair
out. Sets of similarity ``s`` and sizes ``a`` and ``b`` differ in at most ``(a+b)(1-s)/(1+s)`` elements.

1. Sets are put in bands by size. In a band, the sketch is cut in more parts than two similar sets can
   differ in. So any such pair agrees on a part that isn't empty, and sets are posted under the hash of
   each part (the XOR of its elements' hashes). Sets that may have a larger partner are also posted in
   the next band.
2. Sets under equal parts form a list. Lists with the same members count once. Within a list, whole
   sketches are compared, and those near enough are joined into groups of possible partners.
3. Within a group, links are confirmed on the full sets. A group too large for one task is cut in blocks:
   links are sought within each block, then among the largest classes of all blocks, and at last every
   set outside its group's largest class meets all others. No pair is left out, and a large group of
   near copies needs one pass over its texts and little more.

Nothing is sampled: only pairs that can't be similar enough are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.common import WordHashes, consecutive_groups, map_batches, mixed, stored
from barline.llm.components import components
from barline.llm.near_duplicates import shingle_set

# Sizes at which bands begin: each is half again as large as the one before.
BANDS = [1, 2]
while BANDS[-1] < 2**40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 3 // 2))
BANDS = np.array(BANDS)
# Postings that a task sends off together, and that one bucket holds on average.
FLUSH = 1_000_000
BUCKET = 1_000_000
# Longest list whose sketches are compared; the members of longer ones all become possible partners.
LONG_LIST = 8_192
# Most shingles of a group that one task compares.
BLOCK_SHINGLES = 1_000_000


def most_different(size: int, percent: int) -> int:
    """Elements in which a set of this size and a similar one that isn't larger can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def band_parts(percent: int) -> np.ndarray:
    """Parts of the sketch per band: enough that more stay filled than similar sets can differ in."""
    share, load = 1.08 * 2 * (100 - percent) / (100 + percent), 8.0
    while load > 0.05 and (1 - math.exp(-load)) / load < share:
        load -= 0.05
    return np.array([math.ceil((after - 1) / load) + 4 for after in BANDS[1:]])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """About one bit per shingle; a power of two, so that a longer sketch folds onto a shorter one."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    at = (mixed(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch as if it had been made with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def part_keys(shingles: np.ndarray, percent: int, parts: np.ndarray) -> np.ndarray:
    """What a set (sorted hashes) is posted under, in its own band and those of larger partners."""
    size = len(shingles)
    largest = 100 * size // percent
    first, last = np.searchsorted(BANDS, [size, largest], "right") - 1
    keys, spread = [], mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))
    for band in range(first, last + 1):
        different = most_different(min(largest, int(BANDS[band + 1]) - 1), percent)
        if not different:
            continue  # only equal sets are similar here
        n = np.uint64(parts[band])
        part = (shingles >> np.uint64(32)) * n >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        salt = mixed(part[starts] + np.uint64((band + 1) << 40))
        keys.append(mixed(np.bitwise_xor.reduceat(spread, starts) ^ salt))
        if len(starts) <= different:  # two sets with too few filled parts meet under the band itself
            keys.append(mixed(np.array([band + 1], np.uint64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(text, hashes) for text in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"], "n": np.array([len(x) for x in sets], np.int64),
            "name": np.array([_set_name(x) for x in sets], np.uint64).view(np.int64),
            "set_key": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
            "sketch": [parity_sketch(x) if len(x) else None for x in sets]})


def _packed(keys: np.ndarray, names: np.ndarray, buckets: int) -> pd.DataFrame:
    order = np.argsort(keys)
    keys, names = keys[order], names[order]
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = [*np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(keys)]
    return pd.DataFrame({"bucket": bucket[cuts[:-1]].astype(np.int64),
                         "keys": [keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                         "names": [names[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _postings(percent: int, buckets: int):
    """Postings of every distinct set in a task, packed by bucket."""
    parts = band_parts(percent)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, keys, names, held = WordHashes(), set(), [], [], 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text, hashes)
                name = _set_name(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                keys.append(part_keys(shingles, percent, parts))
                names.append(np.full(len(keys[-1]), name, np.uint64))
                held += len(keys[-1])
                if held > FLUSH:
                    yield _packed(np.concatenate(keys), np.concatenate(names), buckets)
                    keys, names, held = [], [], 0
        if held:
            yield _packed(np.concatenate(keys), np.concatenate(names), buckets)

    return post


def _lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(list, name, hub)``: members of distinct lists; those of long lists point at a hub instead."""
    known = np.zeros(0, np.uint64)
    for keys, names in consecutive_groups(batches, "bucket", ["keys", "names"]):
        keys = np.frombuffer(b"".join(keys), np.uint64)
        names = np.frombuffer(b"".join(names), np.uint64)
        order = np.lexsort((names, keys))
        keys, names = keys[order], names[order]
        once = np.r_[True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])]
        keys, names = keys[once], names[once]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        marks = np.bitwise_xor.reduceat(mixed(names), starts) + sizes.astype(np.uint64)
        starts, sizes, marks = starts[sizes > 1], sizes[sizes > 1], marks[sizes > 1]
        marks, first = np.unique(marks, return_index=True)
        new = ~np.isin(marks, known)
        marks, starts, sizes = marks[new], starts[first][new], sizes[first][new]
        known = marks if len(known) > 4 * BUCKET else np.concatenate([known, marks])
        if len(marks):
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            long = np.repeat(sizes > LONG_LIST, sizes)
            yield pd.DataFrame({
                "list": np.repeat(marks, sizes).view(np.int64), "name": names[at].view(np.int64),
                "hub": pd.Series(np.repeat(names[starts], sizes).view(np.int64)).astype("Int64").mask(~long)})


def _spread(n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    """A forest over ``n`` members; ``near(i, rest)`` says which of ``rest`` member i reaches."""
    rest = np.arange(n)
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            i = stack.pop()
            hit = near(i, rest)
            if hit.any():
                yield i, rest[hit]
                stack += rest[hit].tolist()
                rest = rest[~hit]


def _near_sketches(percent: int):
    """Links between members of a list whose sketches are near enough."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, links = set(), []
        for ids, n, sketches in consecutive_groups(batches, "list", ["id", "n", "sketch"]):
            if len(ids) < 2:
                continue
            shortest = min(map(len, sketches))
            bits = np.stack([folded(x, shortest) for x in sketches])

            def near(i, rest):
                apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
                return apart * (100 + percent) <= (n[rest] + n[i]) * (100 - percent)

            for i, found in _spread(len(ids), near):
                for j in ids[found].tolist():
                    if (link := (int(ids[i]), j)) not in seen:
                        seen.add(link)
                        links.append(link)
            if len(links) > 50_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
                seen.clear()
        yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return find


class _Sets:
    """Shingle sets of one part, and how many elements each shares with a given one."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        words, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.own = np.split(flat, np.cumsum(self.sizes)[:-1])
        self.mark = np.zeros(len(words), bool)
        self.laid = None

    def near(self, i: int, rest: np.ndarray, percent: int) -> np.ndarray:
        # The members' shingles are laid out anew whenever a tenth of them has gone.
        if self.laid is None or len(rest) < 0.9 * len(self.laid):
            self.laid, self.flat = rest, np.concatenate([self.own[j] for j in rest])
            self.starts = np.cumsum(self.sizes[rest]) - self.sizes[rest]
        self.mark[self.own[i]] = True
        common = np.add.reduceat(self.mark[self.flat], self.starts, dtype=np.int64)
        self.mark[self.own[i]] = False
        common = common[np.searchsorted(self.laid, rest)]
        return 100 * common >= percent * (self.sizes[rest] + self.sizes[i] - common)


def _confirm(percent: int, only_open: bool):
    """Links on full sets, between all members of a part or from those with ``is_open`` to all."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, a, b = WordHashes(), [], []
        for ids, texts, is_open in consecutive_groups(batches, "part", ["id", "text", "is_open"]):
            if len(ids) < 2:
                continue
            sets = _Sets([shingle_set(t, hashes) for t in texts])
            if only_open:
                everyone = np.arange(len(ids))
                found = ((i, everyone[sets.near(i, everyone, percent)]) for i in np.flatnonzero(is_open))
            else:
                found = _spread(len(ids), lambda i, rest: sets.near(i, rest, percent))
            for i, others in found:
                a += [ids[i]] * len(others)
                b += ids[others].tolist()
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b}, dtype=np.int64)

    return find


def _confirmed(texts: DataFrame, members: DataFrame, percent: int, only_open: bool = False) -> DataFrame:
    """Links among ``members(id, part, is_open)``, part by part."""
    gathered = (texts.join(members, "id").select("part", "id", "text", "is_open")
                .repartition("part").sortWithinPartitions("part", "id"))
    return map_batches(gathered, _confirm(percent, only_open), "a long, b long")


def confirmed_links(texts: DataFrame, groups: DataFrame, percent: int,
                    block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links between similar sets within ``groups(id, component, n)``, enough to join all classes.

    ``texts(id, text)`` has the texts of all ids. ``block`` is the most shingles that meet in a task.
    """
    total = groups.groupBy("component").agg(F.sum("n").alias("total"))
    placed = stored(groups.join(total, "component").withColumn("blocks", F.ceil(F.col("total") / block))
                    .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks"))), "group_blocks")
    links = stored(_confirmed(texts, placed.select("id", F.xxhash64("component", "own").alias("part"),
                                                   F.lit(False).alias("is_open")), percent), "block_links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links

    def classes(found: DataFrame) -> DataFrame:
        ids = large.select(F.col("id").alias("a"))
        named = components(found.join(ids, "a", "left_semi"), "block_classes")
        return large.join(named.withColumnRenamed("component", "class"), "id", "left").withColumn(
            "class", F.coalesce("class", "id"))

    # The first member of every class, largest classes first, as far as one task can hold them.
    firsts = classes(links).groupBy("component", "class").agg(
        F.count("*").alias("members"), F.min_by("n", "id").alias("n"), F.min("id").alias("id"))
    order = Window.partitionBy("component").orderBy(F.desc("members"), "id")
    chosen = firsts.withColumn("before", F.sum("n").over(order)).where(F.col("before") <= block)
    links = stored(links.unionByName(_confirmed(texts, chosen.select(
        "id", F.xxhash64("component").alias("part"), F.lit(False).alias("is_open")), percent)), "block_links")

    # Every member outside its group's largest class still has to meet all the others.
    now = stored(classes(links), "block_classes")
    sizes = now.groupBy("component", "class").agg(F.sum("n").alias("size"))
    largest = sizes.groupBy("component").agg(F.max_by("class", F.struct("size", "class")).alias("largest"),
                                             (F.sum("size") - F.max("size")).alias("rest"))
    now = now.join(largest.where("rest > 0"), "component").withColumn("is_open", F.expr("class != largest"))
    now = now.withColumn("open_blocks", F.ceil(F.col("rest") / block)).withColumn(
        "own_open", F.pmod(F.xxhash64("id", F.lit(1)), F.col("open_blocks")))
    parts = lambda n, own: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), own)
    as_other = now.select("id", F.explode(parts(
        "open_blocks", lambda k: F.xxhash64("component", k, "own"))).alias("part"), F.lit(False).alias("is_open"))
    as_open = now.where("is_open").select("id", F.explode(parts(
        "blocks", lambda k: F.xxhash64("component", "own_open", k))).alias("part"), F.lit(True).alias("is_open"))
    members = as_other.unionByName(as_open).groupBy("id", "part").agg(F.max("is_open").alias("is_open"))
    return links.unionByName(_confirmed(texts, members, percent, only_open=True))


def similar_classes(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id_column, n_shingles, component_id)`` for every document id.

    Documents are linked when ``100 * intersection >= percent * union`` of their sets of five-word
    shingles; ``component_id`` is the smallest id that links reach. Shorter texts have one shingle, all
    their words. Documents without words have none and stay alone. Rows that repeat an id count once
    if their texts agree; rows without an id are left out. An empty table gives an empty result.
    ``percent`` must be at least 60, as sets would have to be posted under nearly every element below.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must lie between 60 and 100")
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).cast("string").alias("text")).where("id is not null")
    sketches = stored(map_batches(
        texts, _sketches, "id long, n long, name long, set_key binary, sketch binary"), "parity_sketches")
    filled = sketches.where("n > 0")
    classes = stored(filled.groupBy("set_key").agg(F.min_by(F.struct("id", "n", "name", "sketch"), "id").alias("x"))
                     .select("set_key", "x.*"), "equal_sets")

    elements = classes.agg(F.sum("n")).first()[0] or 0
    postings = map_batches(texts.select("text"), _postings(percent, elements // (2 * BUCKET) + 1),
                           "bucket long, keys binary, names binary")
    lists = stored(map_batches(postings.repartition("bucket").sortWithinPartitions("bucket"), _lists,
                               "list long, name long, hub long").distinct(), "equal_parts")
    members = classes.select("name", "id", "n", "sketch")
    listed = (lists.where("hub is null").join(members, "name").select("list", "id", "n", "sketch")
              .repartition("list").sortWithinPartitions("list", "id"))
    hubs = members.select(F.col("name").alias("hub"), F.col("id").alias("b"))
    possible = map_batches(listed, _near_sketches(percent), "a long, b long").unionByName(
        lists.where("hub is not null").join(members.select("name", F.col("id").alias("a")), "name")
        .join(hubs, "hub").select("a", "b"))
    groups = components(possible, "possible_links").join(classes.select("id", "n"), "id")
    linked = components(confirmed_links(texts, groups, percent), "similar_links")

    merged = (classes.select("set_key", "id").join(linked, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", "n", "set_key").distinct().join(merged, "set_key", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
