"""Byte-pair encoding against the tokenizers library, on made-up texts with odd characters."""

from __future__ import annotations

import hashlib
import random

from tokenizers import Tokenizer

from filmtone.llm import byte_pairs

PARTS = ["a", "b", "aa", "the", "in", "ing", " ", "\n", "'s", "'", "É", "é", "ß", "Σ", "İ", "ǅ", "1", "٣", "…", "!!",
         "<|endoftext|>", "<|startoftext|>", "<|", "|>", " ", "\x1c", "\x85", "́", "漢", "ᄒ", "ᅡ", "🎉", "_", "</w>"]


def expected(texts):
    library = Tokenizer.from_file(byte_pairs.vocabulary_path())
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        yield ids, library.decode(ids, skip_special_tokens=False)


def test_encodes_like_the_library(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(rng.choice("abAe") for _ in range(rng.randint(0, 60))) for _ in range(1000)]
    texts += [c * n for c in "abelo!-é.*" for n in range(1, 60)]
    monkeypatch.setattr(byte_pairs, "MAX_NODES", 2000)  # so that the trie is started anew on the way
    encoder = byte_pairs.TextEncoder(byte_pairs.vocabulary_path())
    found = [pair for i in range(0, len(texts), 400) for pair in encoder.encode(texts[i:i + 400])]
    assert found == [(" ".join(map(str, ids)), decoded) for ids, decoded in expected(texts)]


def test_documents_with_odd_rows(spark):
    texts = ["The movie isn't bad.", None, "", " \n ", "x" * 50_000, "a b", "a b", "word " * 20_000]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    wanted = {row[0]: pair for row, pair in zip(rows, expected([row[1] for row in rows]))}
    path = byte_pairs.vocabulary_path()
    assert {r.doc_id: (r.ids, r.decoded) for r in byte_pairs.encode_texts(documents, path).collect()} == wanted
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in byte_pairs.encoding_digests(documents, path).collect()} == {
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)) for doc_id, (ids, decoded) in wanted.items()}
    assert byte_pairs.encode_texts(documents.limit(0), path).count() == 0
