"""Packing of whole documents and the clean-up stages, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from changehouse.llm import jobs, packing

KIND = "doc_id long, text string, lang string, source string, n_chars long, component_id int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), 1) for i, t, lang in rows], KIND).repartition(3)


@pytest.mark.parametrize(
    "counts, most",
    [(Counter(np.random.default_rng(1).integers(1500, 2597, 60_000).tolist()), 30_057), (Counter(np.random.default_rng(2).integers(1200, 1500, 3000).tolist()), 1040)],
)
def test_plans_need_no_more_sequences_than_best_fit(counts, most):
    slots = packing.plan(counts, 4096)
    assert (slots["sequence"] + slots["count"] // slots["copies"]).max() <= most
    assert slots.groupby("length")["count"].sum().to_dict() == dict(counts)


def test_packed_documents_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    texts = {1: "word " * 300, 2: None, 3: "", 4: "Ça va? " * 20, 5: "ΣΑΣ и 漢字", 6: "one two"}
    got = jobs.pack_documents(_docs(spark, [(i, t, "en") for i, t in texts.items()]), capacity=64).toPandas()
    want = {}
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece in range(-(-len(ids) // 64)):
            part = np.array(ids[piece * 64 : piece * 64 + 64], "<u4")
            want[i, piece] = (piece * 64, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got.itertuples()} == want
    got = got.sort_values(["sequence_id", "offset"])
    ends = got["offset"] + got["length"]
    assert ends.max() <= 64 and (ends.groupby(got["sequence_id"]).shift(fill_value=0) == got["offset"]).all()
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 64) + 1
    assert jobs.pack_documents(_docs(spark, [(1, "x", None)]).limit(0)).count() == 0


def test_documents_of_a_known_language_stay(spark):
    english, german = "the house is on the hill and we see it", "das haus ist auf dem berg und wir sehen es"
    rows = [(i, f"{t} {w}", lang) for i, (t, w, lang) in enumerate([(english, "now", "en"), (german, "jetzt", "de"), (english, "then", "en"), (german, "dann", "de")])]
    rows += [(7, None, "en"), (8, "123 ?", "de"), (9, english, None), (9, english, "de"), (None, german, None)]
    got = jobs.keep_identified(_docs(spark, rows))
    assert got.columns == [c.split()[0] for c in KIND.split(", ")]
    assert sorted((str(r.doc_id), r.lang) for r in got.collect()) == [("0", "en"), ("1", "de"), ("2", "en"), ("3", "de"), ("9", "en"), ("9", "en"), ("None", "de")]
    assert jobs.keep_identified(_docs(spark, rows).limit(0)).count() == 0
    assert {r.doc_id for r in jobs.keep_identified(_docs(spark, [(1, "word", None), (2, "!", None)])).collect()} == {1}


def test_one_of_each_group_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words[:99], "other"])
    rows = [(5, " ".join(words), "a"), (3, near, "b"), (3, near, "c"), (9, " ".join(words).upper(), "d"), (4, "quite another text of its own", "e"), (6, None, "f"), (7, "", "g"), (None, near, "h")]
    got = jobs.keep_one_of_each(_docs(spark, rows)).collect()
    assert sorted(str(r.doc_id) for r in got) == ["3", "4", "6", "7", "None"]
    assert jobs.keep_one_of_each(_docs(spark, rows).limit(0)).count() == 0


def test_passages_of_earlier_documents_go(spark):
    passage = "This passage of well over fifty bytes stands in é several documents. "
    rows = [(2, "Before. " + passage + "After.", "a"), (1, passage, "b"), (3, passage, "c"), (4, None, "d"), (5, "short", "e")]
    got = {r.doc_id: (r.text, r.n_chars, r.lang) for r in jobs.keep_new_text(_docs(spark, rows)).collect()}
    assert got == {1: (passage, len(passage), "b"), 2: ("Before. After.", 14, "a"), 5: ("short", 5, "e")}
    assert jobs.keep_new_text(_docs(spark, rows).limit(0)).count() == 0


def test_stages_read_each_text_once(spark, capsys):
    rows = [(1, "the house is on the hill", "en"), (2, "das haus ist auf dem berg", "de")]
    for stage in (jobs.keep_identified, jobs.keep_new_text):
        capsys.readouterr()
        stage(_docs(spark, rows)).explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
