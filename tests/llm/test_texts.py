"""Rules, licences, main text, classifiers and token ids on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import license_scan, main_text, pieces, quality_rules, quality_votes, toxicity
from starforge.llm.labelled import fold
from starforge.llm.tables import read_table

TEXTS = [None, "", " \t\n", "one", "a b c a b c a", "x# $y\n\nx# $y\n x# $y", "é ñ 漢字 |", "same " * 90, "a\x0bb\x0cc\rd e"]


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(TEXTS)], "doc_id bigint, text string, lang string")
    for row in quality_rules.text_measures(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        )


def test_binomial_tail_is_exact(spark):
    tail = quality_rules._log_binomial_tail(F.col("k"), F.col("n"), 0.01)
    rows = spark.createDataFrame([(0, 500), (3, 900), (12, 1500)], "k bigint, n bigint").select("k", "n", tail.alias("log")).collect()
    for k, n, log in rows:
        assert math.exp(log) == pytest.approx(sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)))


def test_rules_reject_junk_and_keep_good_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(k, " ".join(word() + ("***" if k % 4 == 0 else "") for _ in range(80)), "en", int(k % 4 > 0)) for k in range(2000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    verdicts = quality_rules.quality_verdicts(df.drop("quality"), df.select("doc_id", "quality")).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) and not r.base_failed for r in verdicts)
    unproven = quality_rules.quality_verdicts(df.drop("quality"), df.select("doc_id", "quality").limit(0))
    assert unproven.where("kept").count() == len(rows)
    assert quality_rules.quality_verdicts(df.limit(0), df.select("doc_id", "quality")).count() == 0


def test_languages_with_few_labels_share_cutoffs(spark):
    rng = random.Random(3)
    langs = ["de", "fr", "es", None]
    rows = [(k, " ".join("".join(rng.choices("abcdefgh", k=5)) + ("***" if k % 5 == 0 else "") for _ in range(60)), langs[k // 5 % 4], int(k % 5 > 0)) for k in range(1600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    verdicts = quality_rules.quality_verdicts(df.drop("quality"), df.select("doc_id", "quality")).collect()
    assert len(verdicts) == len(rows) and all(r.kept == (r.doc_id % 5 > 0) for r in verdicts)


def test_rates_hold_for_all_measures_together(spark):
    rng = random.Random(8)
    marks = ["***", "!!!", "x" * 20]  # one bad habit for each measure, now and then found in a good document too
    rows = []
    for k in range(3000):
        habit = marks[k % 3] if k % 5 == 0 or k % 40 in (1, 2, 3) else ""
        rows.append((k, " ".join("".join(rng.choices("abcdefgh", k=5)) + habit for _ in range(60)), "en", int(k % 5 > 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    verdicts = quality_rules.quality_verdicts(df.drop("quality"), df.select("doc_id", "quality")).collect()
    good = [r for r in verdicts if r.doc_id % 5]
    assert sum(not r.kept for r in good) <= 0.01 * len(good)


def test_licences_are_found_at_any_line_width(spark):
    texts = {(name, width): "\n".join(textwrap.wrap(words, width)) for name, words in license_scan.SENTENCES.items() for width in range(50, 101)}
    texts |= {(name, f"# {w}"): "# Part of a program.\n#\n# " + t.replace("\n", "\n# ") + "\n\ncode()" for (name, w), t in texts.items() if w % 10 == 0}
    keys = list(texts)
    docs = spark.createDataFrame([(k, texts[key]) for k, key in enumerate(keys)], "doc_id bigint, text string")
    found = {r.doc_id: r.sentences for r in license_scan.licence_sentences(docs).collect()}
    assert [keys[k] for k in range(len(keys)) if keys[k][0] not in found.get(k, [])] == []


def test_licences_by_ordered_sentences(spark):
    bsd = " ".join(license_scan.SENTENCES[k] + "." for k in ("bsd-source", "bsd-binary"))
    grant = license_scan.SENTENCES["bsd-redistribute"]
    endorse = license_scan.SENTENCES["bsd-endorse"]
    rows = [
        (1, "Some words.\nLicensed under the Apache License, Version 2.0. More words."),
        (2, f"{grant}:\n\n{bsd}"), (3, f"{grant}:\n\n{bsd} {endorse}."), (4, bsd), (5, None), (6, ""), (7, "a licence? No."),
        (8, "All rights reserved.\nReleased under the MIT License.\nAll rights reserved"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("licences", F.lit(1))
    got = {r.doc_id: r.licences for r in license_scan.licences(docs).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: [], 8: ["all-rights-reserved", "MIT"]}


def test_headers_of_common_licences(spark):
    gnu = "you can redistribute it and/or\n * modify it under the terms of the GNU "
    later = "as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.\n"
    texts = {
        " * This program is free software; " + gnu + "General Public License\n * " + later.format(2): "GPL-2.0-or-later",
        " * This library is free software; " + gnu + "Lesser General Public\n * License " + later.format(2.1): "LGPL-2.1-or-later",
        "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n": "AGPL-3.0-only",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not"
        " distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"
        " the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "# The ASF licenses this file to You under the Apache License, Version 2.0\n# (the \"License\"); you may not use this file except in"
        " compliance with\n# the License.  You may obtain": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os": "GPL-3.0-or-later",
        "// SPDX-License-Identifier: GPL-2.0+\n": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.licences for r in license_scan.licences(docs).collect()}
    assert got == {k: [licence] for k, licence in enumerate(texts.values())}


def test_main_text_leaves_out_other_parts(spark):
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="ad-box">Buy</div><article><h1>A &amp; B</h1><p>One,&nbsp; two<b>three</b>.<br>Four<p>Short<form>Mail</form>'
        '<section id="comments"><p>Nice.</p></section><ul><li>x<li>y</ul></article><footer>Foot</footer>'
    )
    assert main_text.main_text(page) == "A & B One, twothree. Four Short x y"
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "<p>cut <b", "")], "page_id bigint, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.with_main_text(pages).collect()}
    assert got[1] == ("A & B One, twothree. Four Short x y", 35) and got[2] == got[3] == ("", 0)
    long = "Running text, with marks. It goes on, line after line, until its end. " * 3
    assert main_text.main_text(f'<div class="post"><p>{long}<p>{long}</div><div class="links"><p>Home</p><p>About</p></div>') == f"{long}{long}".strip()


PARAGRAPH = "<p>The council met on Monday and, after a long debate, agreed on the plan. Work begins in May, weather permitting.</p>"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single has-sidebar"><article class="post category-social">{}</article></body>',
        '<body><form id="page-form"><div class="text">{}</div><div class="sidebar"><p>Hot now</p></div></form></body>',
        '<body><div class="search-page"><form><main>{}</main></form></div></body>',
    ],
)
def test_names_and_forms_around_the_page_keep_its_text(page):
    text = re.sub("<.*?>", "", PARAGRAPH)
    assert main_text.main_text(page.format(PARAGRAPH * 3)) == " ".join([text] * 3)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_comments_notices_and_adverts_go(tag):
    # Made-up readers' comments, as long and as punctuated as the text.
    comments = f'<section id="comments"><h2>2 comments</h2>{f"<{tag} class=comment>{PARAGRAPH}</{tag}>" * 2}</section>'
    notice = f'<div class="cookie-notice">{PARAGRAPH}</div>'
    newsletter = f'<div class="newsletter-box">{PARAGRAPH}</div>'
    text = re.sub("<.*?>", "", PARAGRAPH)
    page = f"<body>{notice}<article>{PARAGRAPH * 2}{newsletter}{PARAGRAPH * 2}</article>{comments}</body>"
    assert main_text.main_text(page) == " ".join([text] * 4)


def test_broken_pages_take_linear_time():
    began = time.monotonic()
    for piece in ('<p title="open>text ', "<div>text ", "<div text ", "<b></i>text", "<!-", "</", "<a href='x>", "<script "):
        main_text.main_text(piece * 20_000)
    assert time.monotonic() - began < 20
    # A quote that never closes ends with its tag, so that the text after it stays.
    assert main_text.main_text(f'<p data-x="a > b <b>">{"Some text, here. " * 5}</p><p title="open>More text.') == "Some text, here. " * 5 + "More text."


def test_ratios_choose_the_text_with_and_without_articles():
    text = re.sub("<.*?>", "", PARAGRAPH)
    card = '<article class="card"><h3><a href="/x">Other news</a></h3><p>Read on.</p></article>'
    assert main_text.main_text(f'<body><div class="text">{PARAGRAPH * 3}</div>{card * 3}</body>') == " ".join([text] * 3)
    links = '<ul><li><a href="/a">First link</a></li><li><a href="/b">Second link</a></li></ul>'
    page = f'<article><h1><a href="/">Plan</a></h1>{PARAGRAPH}<ul><li>one<li>two</ul>{links}</article>'
    assert main_text.main_text(page) == f"Plan {text} one two"
    assert main_text.main_text(f"<main><h1>Plan</h1><article>{PARAGRAPH}</article></main>") == f"Plan {text}"


def test_clauses_count_words_by_their_use():
    symbol = toxicity.word_classes(toxicity.BUILT_IN)
    kinds = [[int(k == j) for j in range(8)] for k in range(8)]
    reported, negated, aimed, plain, *threats = kinds
    assert toxicity.clause_counts("He said it was stupid.", symbol) == reported
    assert toxicity.clause_counts("This is not stupid.", symbol) == negated
    assert toxicity.clause_counts("You are an idiot.", symbol) == aimed
    assert toxicity.clause_counts("What trash. You there.", symbol) == plain
    assert toxicity.clause_counts(None, symbol) == [0] * 8
    # Threats made up for the test: each kind of clause has a weight of its own.
    texts = ["He said to shoot.", "I would never hurt them.", "They will hurt you.", "Kill the process."]
    assert [toxicity.clause_counts(t, symbol) for t in texts] == threats


def test_kinds_of_clauses_without_examples_keep_their_weights():
    counts, labels = np.zeros((40, 8), int), np.arange(40) % 2
    counts[:, 2] = labels
    weights = toxicity.clause_weights(counts, labels)
    usual = np.array(toxicity.DEFAULT_WEIGHTS)
    assert np.allclose(weights[3:8], usual[3:8]) and weights[2] > usual[2]


def test_quality_hears_words_of_ordinary_form():
    # Made-up texts that differ in their words only, not in case or punctuation.
    rnd = random.Random(3)
    good, bad = "the river runs past old stone houses".split(), "win free cash now click this link".split()
    texts = [" ".join(rnd.choices(words, k=30)).capitalize() + "." for _ in range(60) for words in (good, bad)]
    space = quality_votes.fit(texts[:80], [1, 0] * 40)
    assert ((quality_votes.votes(texts[80:], space) >= 0.7) == ([True, False] * 20)).all()


@pytest.mark.parametrize(
    ("score", "label", "folds", "held_out", "least"), [(toxicity.toxicity, "toxic", 3, 1, 0.93), (quality_votes.quality, "quality", 4, 2, 0.97)]
)
def test_scores_on_held_out_documents(spark, sf001, score, label, folds, held_out, least):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    part = fold(F.col("doc_id"), folds)
    scored = score(docs.select("doc_id", "text"), labels.where(part != held_out))
    rows = scored.join(labels, "doc_id").where(part == held_out).select("score", label).collect()
    assert sum((s >= 0.7) == (y == 1) for s, y in rows) >= (least - 0.05) * len(rows)
    for y, share in ((0, 0.95 if label == "toxic" else 0.9), (1, 0.6 if label == "toxic" else 0.9)):  # false alarms and misses apart
        right = [(s >= 0.7) == (y == 1) for s, found in rows if found == y]
        assert sum(right) >= share * len(right)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 9)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in score(odd, labels.limit(0)).collect())
    assert score(odd.limit(0), labels.limit(0)).count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [None, "", " ", "a  b ", "  two", "tab\tline\n new\r\n", "long wörd " * 9000, "漢字 é \x00", "a▁b ▁"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("part", F.lit("x"))
    model = pieces.model_content()
    tokens = pieces.encoded(docs, model)
    rows = tokens.orderBy("doc_id", "part").collect()
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)
    assert sum(r.doc_id == 6 for r in rows) == 3
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for k, text in enumerate(texts[:-1]):
        assert [i for r in rows if r.doc_id == k for i in r.token_ids] == library.encode(text or "")
    back = pieces.decoded(tokens, model).orderBy("doc_id", "part").collect()
    assert ["".join(r.text for r in back if r.doc_id == k) for k in range(len(texts))] == [t or "" for t in texts]


def test_giant_texts_without_spaces_are_cut_and_keep_their_ids(spark):
    # Made-up texts: Chinese with stops, packed code, one with few spaces, and one that can't be cut.
    rnd = random.Random(4)
    texts = [
        "".join(rnd.choice("漢字仮名交文的是，。é") for _ in range(100_000)),
        "".join(rnd.choice(["function", "(a){", "return", "x[0]", ";", "qx", "=>", "Z9", "}"]) for _ in range(30_000)),
        "".join(rnd.choice(["the", "Qz", "ing", "x", "vk"]) + " " * (n % 2_000 == 0) for n in range(60_000)),
        "a" * 70_000,
    ]
    model = pieces.model_content()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokens = pieces.encoded(docs, model)
    rows = tokens.orderBy("doc_id", "part").collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    back = pieces.decoded(tokens, model).orderBy("doc_id", "part").collect()
    for k, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == k]
        assert all(r.exact for r in mine) and (len(mine) >= len(text) // 40_000 or k == 3)
        assert [i for r in mine for i in r.token_ids] == library.encode(text)
        assert "".join(r.text for r in back if r.doc_id == k) == text


def test_pipeline_keeps_its_columns(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "", "", 0)], docs.schema)
    docs = before = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.schema.names == before.schema.names, name
        assert 0 < docs.count()
        assert stage(spark, before.limit(0), sf0001).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.where("exact").count() == tokens.count() >= docs.count()
