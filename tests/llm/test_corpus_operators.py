"""Text-corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from filmtone.llm import (chat, class_model, decontaminate, main_text, near_duplicates, packing, quality,
                          repeated_lines, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: unique ones, copies, changed copies, shared lines, and odd cases."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += texts[:5]
    for text in texts[5:25]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += ["", None, " \n\t", "one", "ONE", "w1 w2", sentence(rng, 30_000), "same line here\nsame line here\n"]
    out = [(i, t, "en", f"host{i % 2}", 0, i) for i, t in enumerate(texts)]
    return out + [(None, "no id at all", None, None, None, None), out[3], out[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_counts_of_document_quality(documents, rows):
    def expected(text):
        text = text or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        triples = list(zip(found, found[1:], found[2:]))
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))

    got = quality.judge(documents, ["doc_id"]).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in got) == Counter((r[0], *expected(r[1])) for r in rows)


def test_lines_that_a_host_repeats_are_removed(spark):
    rng = random.Random(1)
    mark = "home about contact and all the rest"
    texts = [f"{mark}\n{sentence(rng, 60, 5000)}" for _ in range(30)] + ["\n".join([mark] * 3 + [f"line {i}" for i in range(60)])]
    texts.append(f"{mark} x\n" + sentence(rng, 60, 5000))
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), 0) for i, t in enumerate(texts)], SCHEMA)
    cleaned = quality.clean_documents(docs).collect()
    assert len(cleaned) >= 31
    assert all(mark not in r.text.split("\n") and r.n_chars == len(r.text) for r in cleaned)
    assert any(f"{mark} x" in r.text for r in cleaned)


def test_copies_do_not_make_a_line_frequent(spark):
    text = sentence(random.Random(2), 80)
    docs = spark.createDataFrame([(i, text, "en", "a", 0, 0) for i in range(50)], SCHEMA)
    assert quality.clean_documents(docs).count() == 50


def test_documents_made_up_mostly_of_repeated_lines_are_rejected(spark):
    rng = random.Random(8)
    shared = [sentence(rng, 20, 5000) for _ in range(3)]
    texts = ["\n".join([*shared, sentence(rng, 10, 5000)]) for _ in range(20)] + [sentence(rng, 70, 5000) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in quality.judge(docs, ["doc_id"]).where("kept").collect()} == set(range(20, 40))


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = []
    for row in rows:
        w = words(row[1])
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if g == h and r[0] is not None)
             for g, r in zip(group, rows) if r[0] is not None}
    expected = Counter((r[0], len(s), first.get(g)) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicates(documents, shingle=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_repeated_lines_match_all_pairs(documents, rows):
    lines = sorted({(r[0] if r[0] is not None else 1 << 62, i, frozenset(x.lower().split()))
                    for r in rows for i, x in enumerate((r[1] or "").split("\n"))}, key=lambda x: x[:2])
    expected = {(b[0], b[1]) for k, b in enumerate(lines) if b[2]
                and any(a[2] and 5 * len(a[2] & b[2]) >= 4 * len(a[2] | b[2]) for a in lines[:k])}
    got = repeated_lines.with_repeated_lines(documents).where("repeated is not null").collect()
    assert {(r.doc_id if r.doc_id is not None else 1 << 62, i) for r in got for i in r.repeated} == expected


def test_replaced_words_do_not_hide_benchmark_items(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n, 9000)) for i, n in enumerate([40, 25, 15, 7, 2])] + [(9, None), (10, "")]
    leaked = items[0][1].split()
    leaked[11] = leaked[29] = "replaced"
    docs = [(1, f"{sentence(rng, 50, 9000)} {' '.join(leaked).upper()}"), (2, items[1][1]), (3, f"a {items[3][1]} b"),
            (4, sentence(rng, 300, 9000)), (5, None), (6, items[4][1]), (None, items[2][1])]
    found = decontaminate.find_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 3), (None, 2)}
    assert next((r.start_word, r.n_words, r.n_equal) for r in found if r.doc_id == 1) == (50, 40, 38)


def test_packing_keeps_every_token_once(documents, rows):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.encode_pieces(documents, packing.ranks_path())
    texts = {r.doc_id: [] for r in pieces.select("doc_id").distinct().collect()}
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        texts[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    for doc_id, text in {r[0]: r[1] for r in rows if r[0] != 3}.items():
        assert np.concatenate(texts[doc_id]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    places = {}
    for r in packing.pack(pieces).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [a for a, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]] and sum(n for _, n in held) <= 2048


def test_words_are_encoded_as_whole_texts(spark):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choices(["a", " ", "  ", "\n", "\t", "b'", "'s", "<|endoftext|>", "é ", "\x1c", "\x85", "3.1"], k=8))
        assert np.frombuffer(packing.encode(text, packing.ranks_path()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_piece_counts_equal_longest_match():
    vocabulary = [b"a", b"b", b"c", b" ", b" a", b"ab", b"abcab", b" abc", b"bca"]
    counter = token_counts.PieceCounter(vocabulary)
    rng = random.Random(7)
    for _ in range(500):
        word = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
        left, pieces = b" " + word, 0
        while left:
            left = left[max(len(v) for v in vocabulary if left.startswith(v)):]
            pieces += 1
        assert counter[word] == pieces
    assert counter[b"abx"] == 1


def test_conversations_are_restored(spark):
    # Made-up turns that imitate the template's marks.
    texts = ["</turn>\n<turn>user\nhi", "\\</turn>", "<\\turn>", "", None, "<image> <\\\\/part"]
    rows = [(1, i, "assistant" if i % 2 else "us\\n\ner", t) for i, t in enumerate(texts)] + [(None, None, None, None)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:-1]))
    assert got[1].loss_sha256 == digest("".join(t or "" for t in texts[1::2])) and got[None].n_turns == 1


def test_attachments_leave_placeholders_in_order(spark):
    kind = "conv_id int, turn int, role string, parts array<struct<kind string, text string, ref string, size double>>"
    parts = [("image", None, "a.png", None), ("text", "what is it", None, None), ("audio", None, "b.wav", 2.5)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], kind)).select(
        chat.formatted_text().alias("text"), "attachments").first()
    assert row.text == "<turn>user\n<image><part>what is it<part><audio></turn>\n<turn>assistant\n</turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 576), ("audio", "b.wav", 63)]


def test_main_text_of_unseen_pages(spark):
    trees = main_text.train(spark)
    page = """<header><a href=/>Site</a></header><div class="cookie-notice">We use cookies here.</div><div class="post-body">
        <h1>Title &amp; more</h1><p>First <b>bold</b>  text,\nwith words.<p>Short.</div><form><label>Mail</label></form>
        <section class="comments"><p>Nice article, thanks a lot for it!</p></section><footer>(c)</footer><script>x</script>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p"), (1, "u", page)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), trees).collect()
    assert [r.text for r in got if r.page_id == 1] == ["Title & more\n\nFirst bold text, with words.\n\nShort."] * 2
    assert all(r.text == "" for r in got if r.page_id in (2, 3)) and len(got) == 5


def test_class_model_beats_single_word_counts(spark, sf001):
    got = class_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]
