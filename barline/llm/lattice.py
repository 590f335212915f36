"""Language-model scores from a subword lattice.

A word can be spelt by many sequences of vocabulary pieces. Its probability is the sum over all
of them, found by a forward recursion in log space. A text is the pieces of its words, each word
beginning with a marker, and one end, so the probabilities of all texts add up to one.

Pieces and their first weights come from an existing vocabulary and its scores. A few rounds of
expectation and maximisation then fit the weights to the training words: each round counts how often a
piece is used, on average over all spellings of every word. The vocabulary itself is not changed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.common import WordHashes, map_batches, stored, words_of

START = "▁"  # marks the first piece of a word
# Words whose values every task holds: the most frequent ones, 24 bytes each.
KNOWN_WORDS = 150_000
# Rounds in which the weights are learned, and what every piece counts besides its use.
ROUNDS, BASE_USE = 2, 0.1
# Longer words are scored in blocks side by side, and cut into such parts for learning.
BLOCK_CHARS = 512
_SEED, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_SLOT_BITS = 21


class PieceLattice:
    """Log probability of words over all their segmentations into weighted pieces."""

    def __init__(self, pieces: list[str], log_weights: np.ndarray, unknown: float):
        """``unknown`` is the log weight of a character that no piece spells."""
        keys = np.array([self._key(x) for x in pieces], np.uint64)
        self.unknown, self.longest = unknown, max(map(len, pieces), default=1)
        # Two tables of slots: a piece whose first slot is taken goes to the second.
        self.tables = []
        left = np.arange(len(pieces))
        for shift in (64 - _SLOT_BITS, 22, 1):
            slot = (keys[left] >> np.uint64(shift)).astype(np.int64) & (1 << _SLOT_BITS) - 1
            _, first = np.unique(slot, return_index=True)
            held = np.full(1 << _SLOT_BITS, -1, np.int32)
            held[slot[first]] = left[first]
            self.tables.append((np.uint64(shift), held))
            left = np.delete(left, first)
            if not len(left):
                break
        self.keys = np.append(keys, np.uint64(0))
        self.weights = np.append(log_weights, -np.inf)

    @staticmethod
    def _key(piece: str) -> int:
        value = int(_SEED)
        for x in piece:
            value = (value + ord(x)) * int(_STEP) & (1 << 64) - 1
            value ^= value >> 31
        return value

    def _pieces_of(self, keys: np.ndarray) -> np.ndarray:
        """Index of the piece with each key; the last index, of weight 0, where there is none."""
        out = np.full(len(keys), len(self.keys) - 1, np.int32)
        for shift, held in self.tables:
            at = held[(keys >> shift).astype(np.int64) & (1 << _SLOT_BITS) - 1]
            out = np.where(self.keys[at] == keys, at, out)
        return out

    def _batches(self, words: list[str]) -> Iterator[np.ndarray]:
        """Indices of words of about one length, fewer the longer they are."""
        order = np.argsort([len(x) for x in words], kind="stable")
        at = 0
        while at < len(order):
            width = len(words[order[at]]) + 2
            chosen = order[at:at + max(1, 200_000 // width)]
            chosen = chosen[[len(words[i]) <= width for i in chosen]]
            yield chosen
            at += len(chosen)

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's marginal probability; words are given without a marker."""
        out = np.zeros(len(words))
        short = np.array([len(x) <= 4 * BLOCK_CHARS for x in words], bool)
        for i in np.flatnonzero(~short):
            out[i] = self._long_word(START + words[i])
        for at in self._batches([words[i] for i in np.flatnonzero(short)]):
            chosen = np.flatnonzero(short)[at]
            texts = [START + words[i] for i in chosen]
            ahead = np.full((max(map(len, texts)) + 1, len(texts)), -np.inf)
            ahead[0] = 0.0
            self._forward(texts, ahead, 1)
            out[chosen] = ahead[[len(x) for x in texts], np.arange(len(texts))]
        return out

    def _forward(self, words: list[str], ahead: np.ndarray, first: int) -> list[tuple]:
        """Fill ``ahead`` (position, word) from position ``first`` on; returns the arcs that were used.

        An arc has its start, its length, the words that have it, their pieces and weights.
        """
        lengths = np.array([len(x) for x in words])
        width = int(lengths.max())
        text = "".join([x.ljust(width, "\0") for x in words])
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        code = code.reshape(-1, width).T.astype(np.uint64)
        arcs = []
        for i in range(width):
            keys = np.full(len(words), _SEED)
            for size in range(1, min(self.longest, width - i) + 1):
                keys = (keys + code[i + size - 1]) * _STEP
                keys ^= keys >> np.uint64(31)
                if i + size < first:
                    continue
                piece = self._pieces_of(keys)
                weight = self.weights[piece]
                if size == 1:
                    weight = np.where(np.isneginf(weight), self.unknown, weight)
                used = np.flatnonzero((weight > -np.inf) & (i + size <= lengths))
                if len(used):
                    ahead[i + size, used] = np.logaddexp(ahead[i + size, used], ahead[i, used] + weight[used])
                    arcs.append((i, size, used, piece[used], weight[used]))
        return arcs

    def _long_word(self, word: str) -> float:
        """A long word's log probability, from what each block of it does to every state before it.

        A state is the position where the next piece may start: one of the last ``longest``.
        """
        states = self.longest
        starts = range(0, len(word), BLOCK_CHARS)
        padded = "\0" * (states - 1) + word
        texts = [padded[at:at + states - 1 + BLOCK_CHARS] for at in starts for _ in range(states)]
        ahead = np.full((states + BLOCK_CHARS, len(texts)), -np.inf)
        ahead[np.tile(np.arange(states), len(starts)), np.arange(len(texts))] = 0.0
        self._forward(texts, ahead, states)
        now = np.r_[np.full(states - 1, -np.inf), 0.0]
        for k, at in enumerate(starts):
            end = min(BLOCK_CHARS, len(word) - at)
            step = ahead[end:end + states, k * states:(k + 1) * states]
            now = np.logaddexp.reduce(step + now, axis=1)
        return float(now[-1])

    def expected_uses(self, words: list[str], n: np.ndarray) -> tuple[np.ndarray, float]:
        """How often each piece is used in ``n`` copies of the words, over all spellings; the log likelihood.

        The last place counts characters that no piece spells.
        """
        uses, likelihood = np.zeros(len(self.weights)), 0.0
        parts = [(x[at:at + BLOCK_CHARS], c) for x, c in zip([START + w for w in words], n.tolist())
                 for at in range(0, len(x), BLOCK_CHARS)]
        texts, copies = [x for x, _ in parts], np.array([c for _, c in parts], float)
        for chosen in self._batches(texts):
            own, many = [texts[i] for i in chosen], copies[chosen]
            lengths, at = np.array([len(x) for x in own]), np.arange(len(own))
            ahead = np.full((lengths.max() + 1, len(own)), -np.inf)
            behind = ahead.copy()
            ahead[0], behind[lengths, at] = 0.0, 0.0
            arcs = self._forward(own, ahead, 1)
            total = ahead[lengths, at]
            likelihood += float(total @ many)
            for i, size, used, piece, weight in reversed(arcs):
                after = weight + behind[i + size, used]
                behind[i, used] = np.logaddexp(behind[i, used], after)
                uses += np.bincount(piece, many[used] * np.exp(ahead[i, used] + after - total[used]), len(uses))
        return uses, likelihood


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()

    def table() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": np.fromiter(counts.values(), np.int64)})

    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"]):
            words = words_of(text)
            if learn:
                counts.update(words)
            else:
                for word in words:
                    counts.setdefault(word, 0)
            if len(counts) > 600_000:
                yield table()
                counts.clear()
    yield table()


def vocabulary_pieces(model_path: str) -> tuple[list[str], np.ndarray]:
    """Plain pieces of a ``sentencepiece`` model with weights that fall with their rank by score."""
    from sentencepiece import SentencePieceProcessor

    with open(model_path, "rb") as file:
        vocabulary = SentencePieceProcessor(model_proto=file.read())
    plain = [i for i in range(vocabulary.get_piece_size())
             if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    scores = np.array([vocabulary.get_score(i) for i in plain])
    rank = np.empty(len(plain))
    rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(plain) + 1)
    return [vocabulary.id_to_piece(i) for i in plain], 1 / rank


def learn_lattice(counts: DataFrame, model_path: str, ends: int, rounds: int = ROUNDS) -> tuple[PieceLattice, float]:
    """A lattice whose pieces are weighted by their use in ``counts(word, n)``, and the log weight of an end.

    One number per piece of the vocabulary passes through the driver in each round.
    """
    pieces, uses = vocabulary_pieces(model_path)
    uses = np.append(uses, uses.min())  # the last one is for characters that no piece spells
    for k in range(rounds + 1):
        whole = uses.sum() + ends + BASE_USE if k else uses.sum() * 1.2  # words of about five pieces at first
        lattice = PieceLattice(pieces, np.log(uses[:-1] / whole), float(np.log(uses[-1] / whole)))
        if k == rounds:
            return lattice, math.log((ends + BASE_USE) / whole)

        def use(batches: Iterator[pd.DataFrame], lattice: PieceLattice = lattice) -> Iterator[pd.DataFrame]:
            found = np.zeros(len(lattice.weights))
            for batch in batches:
                found += lattice.expected_uses([x.decode("utf-8", "replace") for x in batch["word"]],
                                               batch["n"].to_numpy())[0]
            used = np.flatnonzero(found)
            yield pd.DataFrame({"piece": used, "uses": found[used]})

        table = (map_batches(counts.where("n > 0"), use, "piece long, uses double")
                 .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.full(len(uses), BASE_USE)
        uses[table["piece"]] += table["uses"]


def score_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Score every row of ``docs(doc_id, text, learn)``, learning from rows with ``learn``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words
    and one end per text. ``score`` is the lattice's log10 probability of the text;
    ``base_score`` that of a smoothed word model. Null and empty texts are just an end. A ``null``
    in ``learn`` counts as false. Rows that repeat a ``doc_id`` are scored as one text would be
    that holds them all. Scores are finite also when nothing was learnt.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = stored(map_batches(texts.select("text", "learn"), _count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    ends = texts.where("learn").count()
    facts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.expr("n > 0")).alias("v")).first()
    total, distinct = facts["n"] + ends, facts["v"] + (ends > 0)
    lattice, end_weight = learn_lattice(counts, model_path, ends)

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            words, n = list(batch["word"]), batch["n"].to_numpy()
            spelt = lattice.log_probability([x.decode("utf-8", "replace") for x in words])
            yield pd.DataFrame({"word_key": hashes.of(words).view(np.int64), "n": n, "log_p": spelt / math.log(10)})

    values = stored(map_batches(counts, value, "word_key long, n long, log_p double"), "word_values")
    known = values.orderBy(F.desc("n"), "word_key").limit(KNOWN_WORDS).toArrow()
    known = known.to_pandas().sort_values("word_key")
    keys, ns, logs = (known[c].to_numpy() for c in ("word_key", "n", "log_p"))
    divisor = total + 0.5 * (distinct + 1)
    end_base = math.log10((ends + 0.5) / divisor)
    end_score = end_weight / math.log(10)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        base = np.log10((ns + 0.5) / divisor)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = part["doc_id"].to_numpy()
                found = [hashes.of(words_of(x)).view(np.int64) for x in part["text"]]
                row = np.repeat(np.arange(len(ids)), [len(x) for x in found])
                flat = np.concatenate(found)
                place = np.minimum(np.searchsorted(keys, flat), max(0, len(keys) - 1))
                hit = keys[place] == flat if len(keys) else np.zeros(len(flat), bool)
                own, rare = row[hit], np.flatnonzero(~hit)
                summed = [np.bincount(own, x[place[hit]], len(ids)) for x in (ns > 0, base, logs)]
                # One row per document for its frequent words, then one per other word. The key of
                # the former is spread by document and matches no word.
                yield pd.DataFrame({
                    "doc_id": np.concatenate([ids, ids[row[rare]]]),
                    "word_key": np.concatenate([np.zeros(len(ids), np.int64), flat[rare]]),
                    "is_word": np.repeat([False, True], [len(ids), len(rare)]),
                    "n_words": np.concatenate([[len(x) for x in found], np.zeros(len(rare))]),
                    "known": np.concatenate([summed[0], np.zeros(len(rare))]),
                    "base": np.concatenate([summed[1], np.zeros(len(rare))]),
                    "log_p": np.concatenate([summed[2], np.zeros(len(rare))])})

    parts = map_batches(texts.select("doc_id", "text"), look_up,
                        "doc_id long, word_key long, is_word boolean, n_words double, known double, "
                        "base double, log_p double")
    parts = parts.withColumn("word_key", F.when(F.col("is_word"), F.col("word_key"))
                             .otherwise(F.xxhash64("doc_id")))
    joined = parts.alias("p").join(values.alias("v"), F.expr("is_word and p.word_key = v.word_key"),
                                   "left")
    return (joined.groupBy("doc_id").agg(
        (F.sum("n_words") + F.count_if(~F.col("is_word"))).cast("long").alias("n_tokens"),
        (F.sum("known") + F.count_if(F.expr("v.n > 0"))
         + F.count_if(~F.col("is_word")) * int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base") + F.sum(F.when(F.col("is_word"), F.log10((F.col("v.n") + 0.5) / divisor))
                               .otherwise(end_base))).alias("base_score"),
        (F.sum("p.log_p") + F.sum(F.when(F.col("is_word"), F.col("v.log_p"))
                                  .otherwise(end_score))).alias("score")))
