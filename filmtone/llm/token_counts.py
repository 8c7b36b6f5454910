"""Token counts by greedy longest match, without building the tokens.

A word, with one blank before it, is cut from the left into the longest pieces
of the vocabulary.  The vocabulary is a trie whose nodes also know what happens
when the next byte does not fit: how many pieces are then complete, and which
node stands for the rest.  So each byte of a word is read once, and a count is
all that is kept.

A null or empty text has no tokens.  A word that the vocabulary cannot spell
counts as one unknown token.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.packing import ranks_path
from filmtone.sources.tables import read_table

_REMEMBERED = 400_000


class PieceCounter(dict):
    """Number of pieces of a word; keeps the counts of words it has seen."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges = edges = {}  # (node << 8 | byte) -> node; the root is 0
        whole = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = node > 0
        self.rest, self.popped = [-1] * len(whole), [0] * len(whole)
        children = [[] for _ in whole]
        for edge, child in edges.items():
            children[edge >> 8].append((edge & 255, child))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if whole[node]:
                    self.rest[node], self.popped[node] = 0, 1
                else:
                    self.rest[node], self.popped[node] = self._step(self.rest[parent], byte, self.popped[parent])

    def _step(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """The node after ``byte`` and the pieces complete by then; node -1 if nothing fits."""
        while node >= 0 and (after := self.edges.get(node << 8 | byte)) is None:
            count += self.popped[node]
            node = self.rest[node]
        return (after, count) if node >= 0 else (-1, count)

    def __missing__(self, word: bytes) -> int:
        node, count = 0, 0
        for byte in b" " + word:
            node, count = self._step(node, byte, count)
        while node > 0:
            count += self.popped[node]
            node = self.rest[node]
        count = count if node == 0 else 1
        if len(self) < _REMEMBERED:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _counter(ranks_file: str) -> PieceCounter:
    with open(ranks_file, "rb") as lines:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in lines)


def count_tokens(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(ranks_file).__getitem__
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                n_tokens.append(sum(map(pieces, words)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": n_words, "n_tokens": n_tokens})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and tokens of every document of the ``documents`` table."""
    return count_tokens(read_table(spark, base_dir, "documents"), ranks_path())
