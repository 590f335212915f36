"""Ranked search, the conversation tree and the similarity join against brute force.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barline.llm import parity_join, prefix_tree, ranked_search

WORDS = ["alpha", "Beta", "gamma", "delta", "ñandú", "x1", "of", "the", "and"]


def some_texts(seed, n, longest=60):
    rng = np.random.default_rng(seed)
    chance = 1 / np.arange(1, len(WORDS) + 1)
    return [" ".join(rng.choice(WORDS[::-1], rng.integers(1, longest), p=chance / chance.sum())) for _ in range(n)]


def ranks(docs, items, top=10):
    terms = lambda x: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", x or "")]
    counts = [(i, Counter(terms(x))) for i, x in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if t in c)
            scored += [(-score, i)] if score else []
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top]))


@pytest.mark.parametrize("cells", [6_000_000, 200])
def test_ranked_search_agrees_with_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    texts = [*some_texts(1, 300), None, "", " .,;", "ALPHA-alpha", "x1 " * 5000, *some_texts(1, 20)]
    docs = list(enumerate(texts))
    items = [(1, "alpha, delta"), (2, "Ñandú ñandú x1"), (3, None), (4, "unknown"), (5, " ".join(WORDS * 2)),
             (6, " ".join([*WORDS, *(f"w{i}" for i in range(90))]))]
    frame = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, item_id string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in ranked_search.search(frame.repartition(5), asked).collect())
    assert got == sorted(ranks(docs, items))
    assert ranked_search.search(frame.limit(0), asked).count() == 0
    assert ranked_search.search(frame, asked.limit(0)).count() == 0


def tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = members[path]
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + (len(path[-1][1]) * (len(own) - 1) if path else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        yield (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]),
               leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("skeleton_bytes", [16_000_000, 1])
def test_prefix_tree_agrees_with_listing_every_beginning(spark, monkeypatch, skeleton_bytes):
    monkeypatch.setattr(prefix_tree, "SKELETON_BYTES", skeleton_bytes)
    rng = np.random.default_rng(3)
    rows = []
    for c in [*range(150), 205, 70_000, 140_000, 300]:
        turns = [(k, "user", "hi") for k in range(2)] if c % 3 == 0 else [
            (k, ["user", "bot", None][k % 3], ["yes", "no", "", None, "é"][rng.integers(5)])
            for k in range(rng.integers(1, 7))]
        rows += [(c, *t) for t in turns]
    rows += [(7, None, "user", "first"), (7, 0, "user", "again"), (7, 0, "user", "again"), (None, 0, "user", "lost"),
             *((9, k, "user", f"turn {k}") for k in range(10, 400))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    plain = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            plain[c].append(((turn is not None, turn or 0), role or "", text or ""))
    plain = {c: [x[1:] for x in sorted(turns)] for c, turns in plain.items()}
    grafted = {c: plain.get(c - c % 100, [])[:zlib.crc32(str(c).encode()) % 6] + turns[zlib.crc32(str(c).encode()) % 6:]
               for c, turns in plain.items()}
    paths = prefix_tree.digest_turns(frame)
    joined = prefix_tree.graft_threads(paths, paths.conv_id - paths.conv_id % 100,
                                       F.crc32(paths.conv_id.cast("string")) % 6, 5)
    for got, expected in ((paths, plain), (joined, grafted)):
        assert {tuple(r) for r in prefix_tree.prefix_tree(got).collect()} == set(tree(expected))
    assert prefix_tree.prefix_tree(paths.limit(0)).count() == 0


def classes(sets, percent):
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if x == b else x for x in group]
    return group


def edited_copies(seed, bases, copies, edits):
    rng = np.random.default_rng(seed)
    for _ in range(bases):
        base = [f"w{x}" for x in rng.integers(0, 5000, rng.integers(5, 120))]
        for _ in range(copies):
            copy = base.copy()
            for at in rng.integers(0, len(base), rng.integers(0, edits)):
                copy[at] = f"x{rng.integers(9)}"
            yield " ".join(copy[rng.integers(0, 3):])


def test_similarity_join_finds_the_classes_of_all_pairs(spark, monkeypatch):
    texts = [*edited_copies(1, 25, 8, 6), None, "", " \n", "one word", "one word", "A b C d", "a B c D"]
    frame = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, id long, name string").repartition(3)
    words = [re.findall(r"\S+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    for percent, long_list in ((80, 8192), (80, 2), (65, 8192)):
        monkeypatch.setattr(parity_join, "LONG_LIST", long_list)
        got = {r["doc_id"]: r for r in parity_join.similar_classes(frame, percent).collect()}
        assert [got[i]["component_id"] for i in range(len(texts))] == classes(sets, percent)
        assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert parity_join.similar_classes(frame.limit(0)).count() == 0
    assert parity_join.similar_classes(frame.union(frame)).count() == len(texts)


def test_large_groups_are_confirmed_block_by_block(spark):
    """A group of possible partners with near copies, chains and strangers, in very small blocks."""
    texts = list(edited_copies(5, 4, 40, 7))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    rows = [(i, t, 0, len(s)) for i, (t, s) in enumerate(zip(texts, sets)) if s]
    frame = spark.createDataFrame(rows, "id long, text string, component long, n long")
    links = parity_join.confirmed_links(frame.select("id", "text"), frame.select("id", "component", "n"), 80, block=900)
    group = list(range(len(texts)))
    for a, b in links.collect():
        assert 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        low, high = sorted((group[a], group[b]))
        group = [low if x == high else x for x in group]
    assert group == classes(sets, 80)


def test_sketch_distance_never_exceeds_the_difference():
    rng = np.random.default_rng(2)
    for size in (5, 60, 900):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.r_[a[size // 10:], rng.integers(0, 2**63, size // 8, dtype=np.uint64)])
        short, long = sorted((parity_join.parity_sketch(a), parity_join.parity_sketch(b)), key=len)
        apart = np.bitwise_count(parity_join.folded(short, len(short)) ^ parity_join.folded(long, len(short))).sum()
        assert apart <= len(np.setxor1d(a, b))
