"""Packing of tokenised documents into training sequences of one fixed length.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to
partitions at random, and each partition fills sequences best fit first, the
longest piece before the others.  Nearly full sequences are final.  The others
go on as single items: fewer partitions fit them into each other again, and so
on, until one partition has seen all that is left or a round no longer joins
anything.  No task ever holds more than about ``PER_PARTITION`` items.

A null or empty text is a document of the end token alone.  Repeated rows are
packed as often as they come.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.llm.extra_columns import keeps_extra_columns
from filmtone.session import ensure_checkpoint_dir
from filmtone.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: A sequence with no more free places than this is final.
SLACK = 4
#: Items that one task packs at a time.
PER_PARTITION = 50_000
#: Ends each document.
END_ID = 0

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token reaches over a blank that a word follows, so texts can be encoded word by word.
_BEFORE_WORD = re.compile(r" (?=\S)")
_REMEMBERED = 400_000


class _WordIds(dict):
    """Ids of words as little-endian 32-bit integers; frequent words are encoded once a process."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        self.encoding, self.before = encoding, before

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(self.before + word)).tobytes()
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(ranks_file: str) -> tuple[_WordIds, _WordIds]:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _WordIds(encoding, ""), _WordIds(encoding, " ")


def encode(text: str, ranks_file: str) -> bytes:
    """Token ids of a text as little-endian 32-bit integers."""
    first, later = _word_ids(ranks_file)
    words = _BEFORE_WORD.split(text)
    return first[words[0]] + b"".join(map(later.__getitem__, words[1:]))


def encode_pieces(documents: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document; only the first piece may be short."""
    end = array("I", [END_ID]).tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, out = batch.slice(first, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encode(text or "", ranks_file) + end
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % size + 1, total, size)]
                    out += [(doc_id, i, a, b - a, ids[4 * a:4 * b])
                            for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
                columns = dict(zip(("doc_id", "piece", "start", "length", "ids"), zip(*out)))
                yield pa.RecordBatch.from_pydict(columns, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(scan, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Fill bins of ``size``: each item, the longest first, goes where it leaves the least room."""
    bins, by_room, rooms = [], {}, 0  # rooms: bit r is set if a bin with room r is open
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            one = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[one].append(item)
        else:
            room, one = size, len(bins)
            bins.append([item])
        if left := room - length:
            by_room.setdefault(left, []).append(one)
            rooms |= 1 << left
    return bins


def _pack_round(items: DataFrame, partitions: int, size: int) -> DataFrame:
    """Join items (used, rows, offsets) into larger ones of the same form."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"used": [], "rows": [], "offsets": []}), *batches])
        used, rows, offsets = held.used.astype(int).tolist(), held.rows.tolist(), held.offsets.tolist()
        out = []
        for members in best_fit(used, size):
            places = np.cumsum([0, *(used[i] for i in members)])
            out.append((int(places[-1]), np.concatenate([rows[i] for i in members]),
                        np.concatenate([offsets[i] + at for i, at in zip(members, places)])))
        yield pd.DataFrame(out, columns=["used", "rows", "offsets"])

    return items.repartition(partitions).mapInPandas(fill, "used long, rows array<long>, offsets array<long>")


@keeps_extra_columns("length", adds=("sequence_id", "offset"))
def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``size``.

    Their other columns may have any name.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    items = pieces.select(F.col("length").alias("used"), F.array("_row").alias("rows"),
                          F.array(F.lit(0).cast("long")).alias("offsets"))
    final = items.where(F.col("used") >= size - SLACK)
    items = items.where(F.col("used") < size - SLACK)
    left = items.count()
    while left:
        partitions = -(-left // PER_PARTITION)
        packed = _pack_round(items, partitions, size).checkpoint()
        items = packed.where(F.col("used") < size - SLACK)
        before, left = left, items.count()
        if partitions == 1 or left == before:
            final, left = final.union(packed), 0
        else:
            final = final.union(packed.where(F.col("used") >= size - SLACK))
    places = (final.withColumn("sequence_id", F.monotonically_increasing_id())
              .select("sequence_id", F.explode(F.arrays_zip("rows", "offsets")).alias("p"))
              .select("sequence_id", F.col("p.rows").alias("_row"), F.col("p.offsets").alias("offset")))
    return pieces.join(places, "_row").drop("_row")


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table lies, with a checksum of its ids."""
    pieces = encode_pieces(read_table(spark, base_dir, "documents"), ranks_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
