"""Token ids of whole texts from a tokenizer file, with a memory of words already encoded."""

from __future__ import annotations

import json
import os
import re
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession

from barline.llm.common import HELD

# Words in each of a worker's two memories: the current one, and the one filled before it.
MEMORY_WORDS = 600_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
# Latin letters, then perhaps one mark: byte-level tokenizers encode the two apart.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)").fullmatch


def byte_symbols() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the others for the code points from 256.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [x for x in range(256) if x not in own]
    return {x: chr(x) for x in own} | {x: chr(256 + k) for k, x in enumerate(others)}


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a ``tokenizers`` JSON file on the driver for use in tasks (a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, without special tokens.

    A byte-level tokenizer starts a new word at every space that follows a non-space, so such
    texts are cut there and each distinct word is encoded once. Words of Latin letters go straight
    to the vocabulary's model, which saves most of the time that a new word takes. Texts with
    spaces in a row, and all texts of other kinds of tokenizer, are encoded whole. All ways give
    the same ids.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
                        and before.get("use_regex", True) and not parts.get("normalizer"))
        added = [x["content"] for x in parts.get("added_tokens") or [] if not x.get("special")]
        self.by_word = self.by_word and not added
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        self.space = self.symbols[0x20]
        self.marks = dict(zip(".,;:!?", self._encode(list(".,;:!?")))) | {"": b""}
        self.memory: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_letters(self, word: str) -> bytes:
        """Ids of a space and a word of Latin letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.symbols)
        return array("I", [x.id for x in self.model.tokenize(self.space + word)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Add words, each with a space before it, to the memory."""
        memory, others = self.memory, []
        for word in words:
            plain = _PLAIN_WORD(word)
            if plain is None:
                others.append(word)
                continue
            letters, mark = plain.groups()
            ids = memory.get(letters)
            if ids is None:
                ids = memory[letters] = self._encode_letters(letters)
            if mark:
                memory[word] = ids + self.marks[mark]
        memory.update(zip(others, self._encode([" " + x for x in others])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for null or empty."""
        out: list[bytes] = []
        for at in range(0, len(texts), 256):
            out += self._encode_some([x or "" for x in texts[at:at + 256]])
        return out

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        if len(self.memory) > MEMORY_WORDS:
            self.memory, self.older = {}, self.memory
        memory, older = self.memory, self.older
        if not self.by_word:
            return self._encode(texts)
        # A text's first word has no space before it, so it is encoded apart from the others.
        split = [None if _SPACE_AFTER_SPACE.search(x) else x.split(" ") for x in texts]
        alone = self._encode([x if words is None else words[0] for x, words in zip(texts, split)])
        rest = [words[1:] if words else [] for words in split]
        new = set().union(*rest).difference(memory)
        memory.update((x, older[x]) for x in new if x in older)
        self._learn([x for x in new if x not in memory])
        ids_of = memory.__getitem__
        return [head + b"".join(map(ids_of, words)) for head, words in zip(alone, rest)]


def encoder(shared: Broadcast) -> TextEncoder:
    """The worker's encoder for a shared tokenizer, built once per Python worker."""
    key = hash(shared.value)
    if key not in HELD:
        HELD.clear()
        HELD[key] = TextEncoder(shared.value)
    return HELD[key]
