"""Byte-pair encoding of whole texts, with the work on shared beginnings of words done once.

The encoding of a word is known from two facts about each of its beginnings:
the last token of that beginning's encoding, and where this token starts.  They
depend on nothing that follows.  So the distinct words of a task go into a trie,
in sorted order and thus depth first, and a node takes its last token from the
nodes above it: it is the only vocabulary entry ending there that stays apart
from the last token before it.  Words are then read back from their end.

Texts are normalised and cut into words by the rules of the vocabulary file.  A
null or empty text has no tokens.  Repeated rows are each encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmtone.sources.tables import read_table

#: A task starts a new trie beyond so many nodes, which bounds its memory.
MAX_NODES = 600_000
_NEVER = float("inf")
#: The encodings of longer strings are not kept.
_REMEMBERED = 200


class Vocabulary:
    """Tokens of a byte-pair vocabulary, and which of them can stand side by side."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.longest = max(map(len, self.ids))
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.edge = lru_cache(None)(self._edge)
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that form at one end of ``token``, the smallest first, and when each is merged further."""
        found, until = [], _NEVER
        while True:
            found.append((token, until))
            if token not in self.halves:
                return found[::-1]
            until = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge reaches over the border of two neighbouring tokens while they form."""
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            merged = self.ranks.get((a, b), _NEVER)
            if merged < a_until and merged <= b_until and merged < _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


class PrefixTrie:
    """Beginnings of words, each with the last token of its encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.children = {}  # node << 21 | character -> node; the root is 0
        self.last, self.before = [""], array("q", [0])

    def __len__(self) -> int:
        return len(self.last)

    def _last_token(self, path: list[int], word: str, end: int, suffix: str = "") -> tuple[str, int]:
        """The last token of ``word[:end]`` and the node before it; ``path`` has the nodes of all shorter beginnings."""
        ids = self.vocabulary.ids
        for start in range(end - 1, max(0, end - self.vocabulary.longest) - 1, -1):
            token = word[start:end] + suffix
            if token in ids and (not start or self.vocabulary.stay_apart(self.last[path[start]], token)):
                return token, path[start]
        raise ValueError(f"the vocabulary cannot spell {word[:end]!r}")

    def encode(self, word: str) -> list[str]:
        """The tokens of ``word``; only beginnings that no earlier word had are computed."""
        node, path = 0, [0]
        for end, character in enumerate(map(ord, word[:-1]), 1):
            edge = node << 21 | character
            node = self.children.get(edge)
            if node is None:
                token, before = self._last_token(path, word, end)
                node = self.children[edge] = len(self.last)
                self.last.append(token)
                self.before.append(before)
            path.append(node)
        token, node = self._last_token(path, word, len(word), self.vocabulary.end)
        tokens = [token]
        while node:
            tokens.append(self.last[node])
            node = self.before[node]
        return tokens[::-1]


class TextEncoder:
    """Encodes texts; keeps what it has found out about the words of one process."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        rules = Tokenizer.from_file(path)  # only for its rules of normalising and cutting
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("(" + "|".join(map(re.escape, self.vocabulary.special)) + ")"
                                  if self.vocabulary.special else r"(?!)()")
        self._restart()

    def _restart(self) -> None:
        self.trie, self.words, self.known = PrefixTrie(self.vocabulary), {}, {}

    def _cut(self, chunk: str) -> list[str]:
        """Words and special tokens of a string without blanks."""
        if chunk.isascii() and chunk.isalpha():  # most strings; the rules keep letters together
            return [chunk.lower()]
        words = []
        for i, part in enumerate(self.special.split(chunk)):
            words += [part] if i % 2 else [word for word, _ in self.cut(self.normalize(part))] if part else []
        return words

    def _encode_word(self, word: str) -> tuple[str, str]:
        if word in self.vocabulary.special:
            return str(self.vocabulary.special[word]), word
        tokens = self.trie.encode(word)
        return " ".join([str(self.vocabulary.ids[token]) for token in tokens]), " ".join(tokens)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids and its tokens, both joined by blanks."""
        if len(self.trie) > MAX_NODES:
            self._restart()
        # No special token holds a blank, and no rule joins characters over one, so what stands
        # between blanks can be encoded by itself.
        chunks = [text.encode().split() for text in texts]
        new = {chunk: self._cut(chunk.decode()) for chunk in set().union(*chunks) if chunk not in self.known}
        words = {word: self._encode_word(word) for word in sorted(set().union(*new.values())) if word not in self.words}
        self.words |= words
        found = {chunk: self.words[parts[0]] if len(parts) == 1 else _joined([self.words[word] for word in parts])
                 for chunk, parts in new.items()}
        self.known |= found
        for text in chunks:
            yield _joined([self.known[chunk] for chunk in text])
        for held in (self.words, self.known):
            for long in [key for key in (words if held is self.words else found) if len(key) > _REMEMBERED]:
                del held[long]


def _joined(parts: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join([ids for ids, _ in parts if ids]), " ".join([tokens for _, tokens in parts if tokens])


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _scan(texts: DataFrame, path: str, columns: str, describe) -> DataFrame:
    """(doc_id, ``columns``) with what ``describe(ids, tokens)`` gives for each text."""
    names = [column.split()[0] for column in columns.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for first in range(0, len(batch), 250):
                part = batch.slice(first, 250)
                texts = [text or "" for text in part["text"].to_pylist()]
                values = zip(*(describe(ids, tokens) for ids, tokens in encoder.encode(texts)))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **dict(zip(names, values))})

    rows = texts.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(scan, f"doc_id long, {columns}")


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded) of every text, with the vocabulary file ``path``.

    ``decoded`` is what the ids stand for: their tokens, with marks at the ends of words.
    """
    found = _scan(documents, path, "ids string, decoded string", lambda ids, tokens: (ids, tokens))
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", " ").cast("array<int>"))
    return found.withColumn("ids", ids)


def encoding_digests(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encodings as SHA-256 digests, small enough to compare.

    ``ids_sha256`` covers the decimal ids joined by blanks.
    """
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _scan(documents, path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                 lambda ids, tokens: (ids.count(" ") + 1 if ids else 0, digest(ids), digest(tokens)))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The word-level vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the encoding of every text of the ``documents`` table."""
    return encoding_digests(read_table(spark, base_dir, "documents"), vocabulary_path())
