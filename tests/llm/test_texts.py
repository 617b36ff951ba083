"""Text operators against brute-force versions and public tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changehouse.llm import byte_bpe, chat_format, fingerprints, language_id, main_text, repeated_passages, shingle_join, word_tokens

# Made up for the tests: odd spacing, control characters, long runs and several scripts.
ODD = [None, "", " ", "  a", "a  b", " \n x", "x" * 900, "=" * 401, "don't I'LL 12 １ ²", "\x1c a\x1d", "a\tb  c ", "\U0001f642 ok", "\x85q"]


def _texts(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_and_decode(_texts(spark, ODD), byte_bpe.ByteBpe(spark, path)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_byte_bpe_merges_a_new_word_as_one_row():
    ranks = {bytes([b]): b for b in range(256)}
    for token in (b"ab", b"cd", b"abcd", b"dc", b"bab"):
        ranks[token] = len(ranks)
    codec = byte_bpe._Codec(ranks, byte_bpe.SPLIT_PATTERN)
    draw = random.Random(3)
    words = list({"".join(draw.choices("abcd", k=14)) for _ in range(300)})
    ids = codec.encode(words)
    assert codec.db.execute("select count(*) from pieces").fetchall()[0][0] == len(words)
    for word, packed in zip(words, ids, strict=True):
        parts = [bytes([b]) for b in word.encode()]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert np.frombuffer(packed, "<u4").tolist() == [ranks[p] for p in parts]
    assert codec.decode(ids) == [w.encode() for w in words]
    with pytest.raises(IndexError):
        codec.decode([(len(ranks) + 5).to_bytes(4, "little")])


def test_alike_sets_share_one_of_few_signatures():
    draw = np.random.default_rng(11)
    for size in [5, 9, 14, 28, 29, 30, 36, 37, 75, 400, 1500]:
        allocation = shingle_join.Allocation(size)
        for _ in range(40):
            # As many shingles of the first set replaced, or left out, as the likeness allows.
            one = np.unique(draw.integers(0, 2**64, size, np.uint64))
            kept = draw.permutation(one)[: size - size // 9]
            other = np.unique(np.concatenate([kept, draw.integers(0, 2**64, size // 9, np.uint64)]))
            fewer = np.sort(draw.permutation(one)[: -(-size * 4 // 5)])
            signature, owner = allocation.signatures([one, other, fewer])
            found = [set(signature[owner == k].tolist()) for k in range(3)]
            assert found[0] & found[1] and found[0] & found[2]
            assert size < 75 or len(found[0]) < 1.2 * size


def test_word_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    tokens = word_tokens.WordTokens(spark, path)
    for row in _texts(spark, ODD).withColumn("ids", tokens.encode("text")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_language(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = language_id.identify_language(_texts(spark, [None, "", "12 ²"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    empty = language_id.fit_languages(docs.limit(0))
    assert language_id.identify_language(_texts(spark, ["some words"]), empty).first().lang_pred == "und"


def test_chat_text_reads_back(spark):
    # Made up: turns full of what looks like markers.
    rows = [(1, 0, "user", "<|end|>\\<|text|>"), (1, 1, "assistant", "\\"), (2, 0, "assistant", "a"), (2, 0, None, None), (None, 5, "x", "<")]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = done.withColumn("turns", chat_format.read_back(F.col("formatted"))).withColumn("loss", chat_format.trained_text(F.col("segments")))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss, r.in_order) for r in got.collect()}
    assert found[1] == ([("user", "<|end|>\\<|text|>"), ("assistant", "\\")], "\\", True)
    assert found[2] == ([("", ""), ("assistant", "a")], "a", False)
    assert found[None] == ([("x", "<")], "", False)


def test_fingerprints_locate_edits(spark):
    words = [f"word{i}" for i in range(400)]
    base, edited = " ".join(words), " ".join([*words[:200], "new", *words[200:]])
    pairs = spark.createDataFrame([(base, edited, base), (None, "", "x")], "text string, edited string, following string")
    one, none = fingerprints.compare_versions(pairs).orderBy(F.length("text").desc()).collect()
    assert one.near_next == 1.0 and 0.8 < one.near_edited < 1.0 and one.fingerprint != one.edited_fingerprint
    assert none.near_edited == 1.0 and none.near_next == 0.0


def test_main_text_leaves_out_the_surroundings():
    # A made-up page.
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies to make this site better for all of its many readers.</div>
    <article><header><h1>Title &amp; more</h1></header><p>A first
    paragraph with <b>bold</b> words.<p>Yes.</p><script>var t = "</p>";</script>
    <div class="comments"><p>A reader says that this article is very good and worth reading twice.</p></div></article>
    <aside>Other stories you may like to read</aside><footer>&copy; us</footer></body></html>"""
    assert main_text.page_text(page) == "Title & more\nA first paragraph with bold words.\nYes."
    assert main_text.page_text(None) == main_text.page_text("") == main_text.page_text("<nav>x</nav>") == ""


def test_main_text_inside_marked_wrappers():
    # Made-up pages.
    text = "The bridge over the river was opened to the public after nine years of work, and the first to cross it on foot were the people who built it."
    parts = "<nav><a href=x>Menu</a></nav>%s<div class=sidebar>Other stories that you may like to read</div><footer>A long legal note on who owns what here</footer>"
    comments = "<div class=comments><article><p>A reader says that this bridge is a good one.</p></article></div>"
    for body in (f"<article><p>{text}</p>{comments}</article>", f"<article><p>{text}</p></article>{comments}", f"<main><p>{text}</p></main>", f"<div><p>{text}</p></div>"):
        for wrapper in ("<div class='content has-sidebar'>%s</div>", "<form action=x>%s</form>", "<form><div class=has-sidebar>%s</div></form>", "%s"):
            assert main_text.page_text(wrapper % (parts % body)) == text
    assert main_text.page_text(f"<div class=cookie-notice><p>{text}</p></div>") == ""


def test_main_text_of_pages_without_an_article_element():
    # Made-up pages.
    parts = "<nav><a href=x>Menu</a></nav><div>%s</div><ul><li><a href=a>News</a><li><a href=b>Shop</a></ul><footer>A long legal note on who owns what here</footer>"
    short = ["It rained.", "Nobody came.", "The band played on.", "Then the lights went out.", "We went home.", "The end."]
    assert main_text.page_text(parts % "".join(f"<p>{s}</p>" for s in short)) == "\n".join(short)
    cells = [["City", "People"], ["Oslo", "700000"], ["Bergen", "290000"]]
    table = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells)
    assert main_text.page_text(parts % f"<table>{table}</table>") == "\n".join(c for row in cells for c in row)
    long = "The bridge over the river was opened to the public after nine years of work. " * 5
    assert main_text.page_text(parts % f"<p>{long}</p><ul><li>one</li><li>two</li></ul>") == f"{long.strip()}\none\ntwo"


def test_very_long_pages_take_time_in_proportion():
    page = "".join(f"<p>Paragraph {i} of a very long page.</p><div class=ad>Buy {i}</div>" for i in range(40_000))
    started = time.process_time()
    assert main_text.page_text(f"<article>{page}</article>").count("\n") == 39_999
    assert time.process_time() - started < 60


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(30):
        costs = [(rng.randrange(9), rng.randrange(9)) for _ in range(7)]
        ties = [(i, j, rng.randrange(5)) for i in range(7) for j in range(i) if rng.random() < 0.5]

        def price(keep):
            return sum(d if k else c for k, (c, d) in zip(keep, costs, strict=True)) + sum(w for a, b, w in ties if keep[a] != keep[b])

        best = min(price([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert price(main_text.minimum_cut(costs, ties)) == pytest.approx(best)


def _near_copies(rng, n):
    texts = [None, "", "one", "One", "a b c d"]
    while len(texts) < n:
        words = (rng.choice(texts[-20:]) or "x").split() if rng.random() < 0.6 else [rng.choice("abcdef") * rng.randrange(1, 4) for _ in range(rng.choice([6, 9, 20, 80]))]
        for _ in range(rng.randrange(1 + len(words) // 30 + 1)):
            words[rng.randrange(len(words) + 1) :][:1] = [rng.choice("xyz")]
            words.insert(rng.randrange(len(words) + 1), rng.choice("xyz"))
        texts.append(" ".join(words))
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = _near_copies(random.Random(2), 250)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(_texts(spark, texts)).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_link_through_rows_without_an_id_of_their_own(spark):
    words = [f"w{i}" for i in range(200)]
    # Made up: each text differs from the next in a few words, so only neighbours are alike.
    one, two, three = (" ".join([*words[: 200 - n], *(f"x{i}" for i in range(n))]) for n in (0, 16, 32))
    for middle in (None, 9):
        rows = [(5, one), (middle, two), (7, three), (9, "another text that is like none of the others")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = [r.component_id for r in shingle_join.near_duplicates(docs.union(docs)).orderBy("doc_id", "component_id").collect()]
        assert found == [5, 5, 5, 5, 5, 5, 9, 9]
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_a_group_of_near_copies_gives_fewer_links_than_members():
    rng = np.random.default_rng(3)
    base, rows = rng.integers(0, 2**63, 100, np.uint64), []
    for node in range(60):
        # Every two of the first 40 sets are alike; the others are alike to none.
        own = rng.integers(0, 2**63, 5 if node < 40 else 30, np.uint64)
        shingles = np.sort(np.concatenate([base[len(own) :], own]))
        rows += [(cell, node, node, shingle_join._packed(shingles)) for cell in (1, 2)]
    links = shingle_join._joining(pd.DataFrame(rows, columns=["cell", "node", "label", "shingles"]), (80, 100))
    assert len(links) == 39
    assert {node for link in links for node in link} == set(range(40))


def test_repeated_passages_equal_brute_force(spark):
    rng, texts = random.Random(4), [None, "", "ab" * 90]
    while len(texts) < 120:
        parts = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts) or ""
            at = rng.randrange(len(source) + 1)
            parts.append(source[at : at + rng.choice([49, 50, 70])] if rng.random() < 0.6 else "".join(rng.choices("abé ", k=60)))
        texts.append("".join(parts))
    ids = [rng.randrange(100) for _ in texts]
    raw = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, text in zip(ids, raw, strict=True):
        for p in range(len(text) - 49):
            first[text[p : p + 50]] = min(i, first.get(text[p : p + 50], i))
    want = []
    for i, text in zip(ids, raw, strict=True):
        gone = {b for p in range(len(text) - 49) if first[text[p : p + 50]] < i for b in range(p, p + 50)}
        want.append((i, hashlib.sha256(bytes(c for b, c in enumerate(text) if b not in gone)).hexdigest(), len(gone)))
    got = repeated_passages.find_repeats(_texts(spark, texts, ids).withColumn("kept", F.lit(1))).collect()
    assert sorted(want) == sorted((r.doc_id, hashlib.sha256(r.kept).hexdigest(), sum(s.stop - s.start for s in r.spans)) for r in got)


def test_passages_of_long_texts_are_hashed_in_little_memory():
    text = np.random.default_rng(3).integers(97, 123, 1_500_000, np.uint8).tobytes().decode()
    chunk = repeated_passages._Chunk(pa.table({"doc_id": [1], "text": [text]}), repeated_passages.LENGTH)
    tracemalloc.start()
    try:
        runs = chunk.runs(buckets=5)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (runs.last - runs.first + 1).sum() == len(text) - repeated_passages.LENGTH + 1
    assert most < 16_000_000


def test_passages_of_which_only_hashes_look_alike_stay(spark):
    # Made up: both end alike, and half the hash of one is half the hash of the other.
    texts = ["iiqftfawfuieeeieycmawotccdvaojoibqzxthooxobukdivyz", "zufdlixjemypelfpcisvghnojlvaojoibqzxthooxobukdivyz"]
    found = repeated_passages.find_repeats(_texts(spark, [*texts, texts[1]])).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {0: texts[0], 1: texts[1], 2: ""}
