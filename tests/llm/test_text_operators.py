"""Page text, licence scan, token counts, personal data and BPE on small rows that hold odd cases."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikeguard.llm import bpe, html_text, license_scan, personal_data, token_counts


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_article_without_its_surroundings():
    # A made-up page with tags left open.
    page = """<body class="with-sidebar"><header>Site</header><div id="cookie-notice">We use cookies</div>
    <nav>Home</nav><div class="story"><h1>A title</h1><div><p>First long paragraph of the
    story &amp; more of it, as stories go.<p>Second <b>bold</b> and long paragraph of it, <br>which goes on.</div></div>
    <div class="comments"><p>A reader says something long here, longer than most of the other texts on the page.</p></div>
    <script>var x = "</p>";</script><form>Search</form><footer>(c)</footer></body>"""
    assert html_text.blocks(page) == [
        "A title",
        "First long paragraph of the story & more of it, as stories go.",
        "Second bold and long paragraph of it, which goes on.",
    ]


@pytest.mark.parametrize("page, want", [(None, []), ("", []), ("<p>", []), ("plain", ["plain"]), ("<article></article>", [])])
def test_pages_without_article(page, want):
    assert html_text.blocks(page) == want


# Made-up texts.
STORY = "<p>The first long paragraph of a story, as stories go.</p><p>The second one, which is about as long as that.</p>"
STORY_TEXT = ["The first long paragraph of a story, as stories go.", "The second one, which is about as long as that."]
READERS = "<p>A reader says something that is longer than all of the story, and says it again and again and again.</p>" * 4


@pytest.mark.parametrize("page, want", [
    (f'<div class="post no-comments"><article>{STORY}</article></div>', STORY_TEXT),
    (f'<article class="has-social-links">{STORY}</article>', STORY_TEXT),
    (f'<article><div class="text share-ready">{STORY}</div></article>', STORY_TEXT),
    (f'<div class="content with-sidebar">{STORY}</div>', STORY_TEXT),
    (f'<div class="ad-free"><p>{STORY_TEXT[0]}</p></div>', STORY_TEXT[:1]),
    (f'<div class="post"><div class="post-header"><h1>A title</h1></div><div>{STORY}</div></div>', ["A title", *STORY_TEXT]),
    (f'<div class="has-comments"><div>{STORY}</div><div class="comments">{READERS}</div></div>', STORY_TEXT),
    (f'<article>{STORY}</article><ol class="comments"><li><article class="comment">{READERS}</article></ol>', STORY_TEXT),
])
def test_class_names_never_cut_off_the_article(page, want):
    assert html_text.blocks(f'<body><div id="header">Site</div>{page}<div class="related">More</div></body>') == want


@pytest.mark.parametrize("page, want", [
    (f'<form action="x"><nav>menu</nav><div>{STORY}</div></form>', STORY_TEXT),
    (f"<main><h1>A title</h1><article>{STORY}</article></main>", ["A title", *STORY_TEXT]),
    (f"<h1>Site</h1><article><h1>A title</h1>{STORY}</article><form>Search</form>", ["A title", *STORY_TEXT]),
    (f"<article><p title=don't>one</p><p class=lead\">two</p>{STORY}</article>", ["one", "two", *STORY_TEXT]),
    ("<div class='ads'>" * 30 + STORY, STORY_TEXT),
])
def test_articles_in_unusual_pages(page, want):
    assert html_text.blocks(f"<body>{page}</body>") == want


@pytest.mark.parametrize("page", ["<a " * 350_000, "<!--" * 250_000, '<a x="' * 150_000, "<b>" * 50_000 + "</i>" * 50_000])
def test_broken_long_pages_are_read_in_one_pass(page):
    start = time.monotonic()
    assert html_text.blocks(page) == [] and time.monotonic() - start < 10


def test_extract_text_replaces_a_clashing_column(spark):
    pages = spark.createDataFrame([("<p>one<p>two", "old"), (None, "old")], "html string, text string")
    assert sorted(r["text"] for r in html_text.extract_text(pages).collect()) == ["", "one\n\ntwo"]


def _licence_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_licence_places_match_brute_force(spark):
    texts = [None, "", "...", "CC BY cc-by CC.BY; cc by", "mit license GNU General Public License MIT-License", "xcc by cc byx",
             "Licensed under the Apache License, Version 2.0. É", "cc by nc sa 4.0", "mit license " * 300, "mit license é " * 3_000 + "cc by"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_scan.scan_licences(rows).collect():
        words = _licence_words(texts[row["doc_id"]])
        starts = [i for phrase in license_scan.BASE_PHRASES for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(starts))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))


def test_weaker_licence_inside_stronger_one_is_suppressed(spark):
    rows = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0, or CC BY-NC 4.0")], "doc_id long, text string")
    row = license_scan.scan_licences(rows).first()
    assert [(m["label"], m["first"], m["last"]) for m in row["mentions"]] == [("apache", 0, 7), ("cc-by-nc", 9, 13)]
    assert row["labels"] == "apache,cc-by,cc-by-nc" and 0 < row["score"] <= 1


def test_identifiers_and_licence_texts_are_labelled(spark):
    want = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache,mit", "Apache-2.0": "apache",
        "BSD-3-Clause": "bsd", "MPL-2.0": "mpl", '"license": "ISC"': "isc", "the X11 License": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Apache 2.0.52 at MIT or ISC, EPL: 2-0": "",
    }
    rows = spark.createDataFrame([(t,) for t in want], "doc_id string").withColumn("text", F.col("doc_id"))
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan_licences(rows).collect()} == want


def _example(parts, rng):
    """A text that a parsed pattern matches, optional parts and alternatives taken at random."""
    text = ""
    for kind, value in parts:
        kind = str(kind)
        if kind == "LITERAL":
            text += chr(value)
        elif kind == "IN":
            text += chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])
        elif kind == "MAX_REPEAT":
            text += "".join(_example(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 2))))
        elif kind == "BRANCH":
            text += _example(rng.choice(value[1]), rng)
        elif kind == "SUBPATTERN":
            text += _example(value[3], rng)
        else:
            assert kind == "ASSERT_NOT"
    return text


def test_keywords_occur_in_all_that_a_licence_rule_matches():
    rng = random.Random(5)
    for _, _, _, keywords, pattern in license_scan.rules():
        parsed = re._parser.parse(pattern)
        for _ in range(20):
            words = f" {_example(parsed, rng)} "
            # The SPDX tag may stand apart from the identifier.
            assert all(k in words for k in keywords.split("|") if k != "spdx"), (keywords, words)
            assert len(words.split()) <= license_scan.MAX_WORDS
            assert "spdx" in keywords or any(k in words for k in license_scan.TEXT_KEYWORDS), words


def test_section_tokens_add_up_and_boundaries_follow_the_rule(spark):
    rows = [(1, None, "x"), (2, "a\n\n\nb", "é😀\n"), (3, " " * 5000, "a" * 5000), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, title string, text string")
    got = token_counts.count_tokens(docs, _file("byte_bpe_50k.tiktoken"), ["title", "text"]).collect()
    for row in got:
        assert sum(s["n_tokens"] for s in row["sections"]) == row["n_tokens"]
    # Tokens end at 1, 4 and 6; the second crosses the boundary at 3 and has more before it.
    assert token_counts.attribute(np.array([1, 4, 6]), np.array([3, 6])).tolist() == [2, 1]
    assert token_counts.attribute(np.array([1, 3, 6]), np.array([2, 6])).tolist() == [2, 1]


def test_long_white_space_is_cut_without_changing_tokens(spark):
    with open(_file("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        encoding, _ = token_counts.load_encoding(f.read(), token_counts.SPLIT_PATTERN)
    for row in (" " * 4_096, " " * 4_097, "\n" + " " * 9_000, "\t" * 8_192 + "\n" * 8_193, " \n" * 5_000):
        text = f"ab{row}word x"
        parts = list(token_counts.parts(text))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)
    rows = spark.createDataFrame([(1, " " * 1_000_000), (2, " \n" * 500_000)], "doc_id long, text string")
    assert token_counts.count_tokens(rows, _file("byte_bpe_50k.tiktoken")).where("n_tokens > 0").count() == 2


def _plain_spans(text):
    """The same patterns, searched in the plainest way."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = [True, kind != 1 or all(int(p) <= 255 for p in m[0].split(".")),
                  16 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 8 <= len(digits) <= 15][kind]
            if ok:
                found.append((kind, *m.span()))
    return found


def test_personal_data_patterns_match_plain_search():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.-1 23+()@..4Z%_é") for _ in range(rng.randint(0, 40)))
        assert personal_data.pattern_spans(text) == _plain_spans(text)
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_skip_edges_label_a_bare_repetition():
    # Made-up numbers and addresses.
    texts = [f"call +1 ({100 + i}) 555-7{i}3 or write to a{i}@b{i}.example.com, order {i}1234567 of 12 items" for i in range(10, 60)]
    field = personal_data.fit_field(texts)
    text = "call +1 (017) 555-7713 now. Again: 555-7713, not 555-1234"
    assert (3, 35, 43) in personal_data.added_spans([text], field)[0]
    assert not any(a >= 49 for _, a, _ in personal_data.added_spans([text], field)[0])
    assert personal_data.added_spans(["", "no numbers"], field) == [[], []]


def test_numbers_that_end_alike_are_joined():
    # Made-up numbers.
    for text, edges in (("+1-555-123-4567 or 555-123-4567", 1), ("+44 20 7946 0018 then later: 020 7946 0018", 3), ("5551234567 or 5559994567", 0)):
        assert len(personal_data.build_graph([text]).skip) == edges
    start = time.monotonic()
    personal_data.build_graph(["12 " * 20_000, "a@" + "b" * 200_000])
    assert time.monotonic() - start < 10


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "q"), (1, "a@b.c", "q"), (None, "", "q")], "doc_id long, text string, spans string")
    assert sorted(r["n_email"] for r in personal_data.find_personal_data(docs).collect()) == [0, 0, 1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, small_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        own = bpe.WordBpe(f.read())
    texts = ["", "  ", "<|endoftext|>a<|startoftext|>", "aaaaaaa aaa", "ΑΣ ΣΑΣ", "ée", "İstanbul", "it's I'LL don't",
             "1234 x9", "a\x1cb \x85", "😀 👨‍👩‍👧", "aaaabaaaab" * 50]
    texts += [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    for ids, want in zip(own.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert own.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_bpe_job_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, "")], "doc_id long, text string")
    got = bpe.encode_documents(docs, _file("word_bpe_49k.json")).collect()
    assert sorted(r["n_tokens"] for r in got) == [0, 0, 2]
    assert bpe.encode_documents(docs.limit(0), _file("word_bpe_49k.json")).count() == 0
