"""Operators on single texts.  All personal data, credentials and chat turns
here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm import chat, credentials, decontaminate, language, licenses, packing, pages, pii


def docs(spark, texts, extra=""):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_personal_data_spans(spark):
    texts = [
        "write to a.b@mail.example.com, or c@d.example.",
        "é 4111 1111 1111 1111 and 4111 1111 1111 1112",
        "host 10.0.0.255 not 10.0.0.256 call +1 (736) 555-2678",
        "IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00",
        "ssn 078-05-1120", "part 078-05-1120", None, "", "a" * 200_000 + "@", "x@y.example " * 300,
    ]
    found = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.kind) for s in r.pii] for r in pii.find_pii(docs(spark, texts), ["doc_id"]).collect()}
    assert found[0] == [("a.b@mail.example.com", "email"), ("c@d.example", "email")]
    assert found[1] == [("4111 1111 1111 1111", "card")]
    assert found[2] == [("10.0.0.255", "ip"), ("+1 (736) 555-2678", "phone")]
    assert found[3] == [("DE89 3704 0044 0532 0130 00", "iban")]
    assert found[4] == [("078-05-1120", "ssn")]
    assert found[5] == found[6] == found[7] == found[8] == []
    assert found[9] == [("x@y.example", "email")] * 300


def test_context_reaches_over_earlier_matches(spark):
    texts = ["é ssn 078-05-1120, 219-09-9999", "ssn 078-05-1120 " + "x" * 30 + " 219-09-9999", "part 078-05-1120, 219-09-9999"]
    found = pii.find_pii(docs(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.pii] for r in found] == [[(6, 17), (19, 30)], [(4, 15)], []]


def test_personal_data_needs_no_python(spark):
    plan = pii.find_pii(docs(spark, ["a"]), ["doc_id"])._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="\\#<>/turn: \nab", max_size=40), st.text(alphabet="\\#: a", max_size=8))
def test_formatted_turn_reads_back(text, role):
    head = f"### {chat._ROLE_MARKS.sub(r'\\\g<0>', role)}: "
    body = chat._TEXT_MARKS.sub(r"\\\g<0>", text)
    assert "### " not in body and "</turn>" not in re.sub(r"\\.", "", body)
    assert chat.read_turn(head + body + chat.END) == (role, text)


def test_every_assistant_turn_is_an_example(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "assistant", "A"), (1, 0, "user", "a"), (1, 3, "assistant", "B </turn>"), (2, 0, None, None)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    examples = chat.example_texts(formatted).orderBy("position").collect()
    first = "### user: a</turn>\n### assistant: "
    assert [(e.conv_id, e.position, e.reply) for e in examples] == [(1, 1, "A"), (1, 3, "B \\</turn>")]
    assert examples[0].context == first
    assert examples[1].context == first + "A</turn>\n### user: b</turn>\n### assistant: "
    digest = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"AB </turn>").hexdigest()
    assert (digest[2].n_turns, digest[2].loss_chars) == (1, 0)
    assert digest[2].loss_sha256 == hashlib.sha256().hexdigest()


def test_digests_read_the_written_examples(spark, monkeypatch):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "A"), (None, 0, "assistant", "B")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    written = chat.example_texts
    monkeypatch.setattr(chat, "example_texts", lambda turns: written(turns).where("reply <> 'A'"))
    assert {r.conv_id: r.loss_chars for r in chat.conversation_digests(formatted).collect()} == {1: 0, None: 1}


def brute_force_hits(words, items, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for a in range(len(own) - size + 1):
            for b in range(len(words) - size + 1):
                if size and words[b : b + size] == own[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(item)
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        draw = lambda n: [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(n))]
        items = [(str(i), draw(9)) for i in range(4)]
        words = draw(30)
        spans, found = decontaminate.Automaton([x for x in items if x[1]], 4).hits(words)
        covered = {i for start, end in spans for i in range(start, end)}
        assert (covered, found) == brute_force_hits(words, items, 4)


def test_passages_over_blocks_of_items(spark, monkeypatch):
    items = spark.createDataFrame([(1, "one two three"), (2, "FOUR five"), (3, None), (4, "...")], "item_id long, text string")
    table = docs(spark, ["x One, two three four five", "four. Five é", None, "", "é"])
    whole = decontaminate.find_passages(table, items, ["doc_id"]).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 3)
    assert decontaminate.find_passages(table, items, ["doc_id"]).orderBy("doc_id").collect() == whole
    assert [(r.n_words, r.n_hit, r["items"]) for r in whole] == [(6, 5, ["1", "2"]), (3, 2, ["2"]), (0, 0, []), (0, 0, []), (1, 0, [])]


def test_passages_are_cut_by_coverage_or_length(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    table = docs(spark, ["é, One - two three! end", "one two three " + "x " * 97, "clean", None, ""])
    found = decontaminate.find_passages(table, items, ["doc_id", "text"])
    cut = lambda **limits: [r.text for r in decontaminate.cut_passages(found, **limits).orderBy("doc_id").collect()]
    assert cut() == ["é, ! end", "one two three " + "x " * 97, "clean", None, ""]
    assert cut(longest=2)[1] == " " + "x " * 97


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "ver"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    known = spark.createDataFrame([(text(x), x) for x in parts for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string")
    profiles = language.learn_profiles(known, "text", "lang")
    texts = [text("xx"), text("yy"), None, "", "12 !?"]
    got = language.identify(docs(spark, texts), profiles, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert language.identify(docs(spark, texts[:1]), {}, ["doc_id"]).first().lang_pred == "und"


def test_secret_spans_and_redaction(spark):
    rng = random.Random(1)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=64))
    plain = "/usr/share/documentation/packages/configuration_of_everything"
    texts = ['é Token = "abcdefgh1"', "token=secret:abcdefgh1", f"see {key} or {plain}", "AKIA" + "A" * 12, "f" * 32, None, "", plain]
    found = credentials.scan_secrets(docs(spark, texts), ["doc_id", "text"])
    spans = {r.doc_id: [(credentials.KINDS[s.kind], r.text[s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert spans[0] == [("assign", 'Token = "abcdefgh1')]
    assert spans[1] == []
    assert spans[2] == [("random", key)]
    assert spans[3] == [("access", texts[3])] and spans[4] == [("hex", texts[4])]
    assert spans[5] == spans[6] == spans[7] == []
    clean = {r.doc_id: r.text for r in credentials.redact(found).collect()}
    assert clean[0] == 'é [secret]"' and clean[2] == f"see [secret] or {plain}" and clean[5] is None and clean[7] == plain


def test_random_values_are_found_behind_their_names(spark):
    # Made-up keys, drawn for this test.
    rng = random.Random(7)
    draw = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=n))
    names = ["private_key=", "AWS_SECRET_ACCESS_KEY=", "export SIGNING=", "a=b&signature_of_request="]
    keys = [draw(64), draw(40), draw(62) + "==", draw(43) + "="]
    table = docs(spark, [f"{name}{key} end" for name, key in zip(names, keys)])
    clean = credentials.redact(credentials.scan_secrets(table, ["doc_id", "text"])).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [f"{name}[secret] end" for name in names]


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>one</a><li><a href=/b>two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to improve it for everybody who reads it.</div>
<article><h1>A &amp; B</h1><p>First  <b>bold</b>
text<p>Yes.<aside>Read also this and that</aside><p>Last &eacute;<div id=comments><p>I liked it a lot, thanks for it</div></article>
<footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>" + "word " * 60 + "<p>" + "more " * 50), (5, "u", "<" * 500)]
    got = {r.page_id: r for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "A & B\nFirst bold text\nYes.\nLast é"
    assert got[2].text == got[3].text == "" and got[3].n_chars == 0
    assert got[4].text == " ".join(["word"] * 60) + "\n" + " ".join(["more"] * 50)
    assert len(got) == 5


def test_paragraphs_before_links_are_main_text_without_an_article():
    tree, linked = pages.default_tree(), "<a href=/x>one two</a>"
    lists = f"<ul><li>{linked}<li>{linked}</ul>"
    for words in (12, 20, 34, 38, 120, 400):
        for after in (f"<p>{linked} " + "more " * 18, lists):
            got = pages.main_text(f"<div><p>{'word ' * words}{after}</div>", tree).split("\n")
            assert got[0] == " ".join(["word"] * words), (words, after)
    short = pages.main_text(f"<p>{'word ' * 60}<p>It does.<p>{linked} {'more ' * 50}<p>So be it.{lists}", tree).split("\n")
    assert short[1] == "It does." and short[3:] == ["So be it."]


@pytest.mark.parametrize("around", [
    "<div class='page with-sidebar'>{}</div>", "<article class='post comments-open'>{}</article>", "<form id=whole>{}</form>",
    "<form><article>{}</article></form>", "<div class=widget><main>{}</main></div>", "<div id=sidebar><div><article>{}</article></div></div>",
])
def test_wrappers_do_not_hide_the_main_text(around):
    text = "\n".join((" ".join(["word"] * 40), " ".join(["more"] * 30)))
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    aside = "<div class='site-footer'><p>" + "about us " * 20 + "</div>"
    assert pages.main_text(f"<body>{around.format(body)}{aside}</body>", pages.default_tree()) == text


def test_articles_in_surroundings_are_no_main_text_beside_another():
    reply = "<div id=comments><article><p>" + "thanks " * 40 + "</article></div>"
    for page in (f"<article><p>The text.</article>{reply}", f"<main><p>The text.{reply}</main>"):
        assert pages.main_text(page, pages.default_tree()) == "The text."


def test_licences_and_their_folders(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/b/COPYING", "GNU General Public License, version 3"),
        (4, "a/b/c/y.py", "text\nLicensed under the Apache License, Version 2.0.\n"), (5, "a/b/c/z.py", None), (6, "q/z.py", ""),
        (7, None, "a driver's license"), (8, "ab/x", "x"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    got = {r.id: (r.license, r.inherited_from) for r in found.collect()}
    assert got == {
        1: ("MIT", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("Apache-2.0", None), 5: ("GPL-3.0", "a/b"),
        6: (None, None), 7: (None, None), 8: (None, None),
    }


def test_licence_file_in_the_top_folder(spark):
    rows = [(1, "LICENSE", "Released under the MIT License."), (2, "setup.py", "code"), (3, "src/a/b.py", "code"), (4, None, "code"),
            (5, "lib/COPYING", "Released under the ISC License"), (6, "lib/x/c.py", None), (7, "", "code")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.id: (r.license, r.inherited_from) for r in found.collect()} == {
        1: ("MIT", None), 2: ("MIT", ""), 3: ("MIT", ""), 4: (None, None), 5: ("ISC", None), 6: ("ISC", "lib"), 7: (None, None),
    }


def test_gnu_licences_by_name_and_version(spark):
    head = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# See the GNU {}General Public License for more details."""
    lesser = """modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""
    texts = {
        head.format("", 2, ""): "GPL-2.0", head.format("", 3, ""): "GPL-3.0", head.format("Lesser ", 3, "Lesser "): "LGPL-3.0",
        head.format("Library ", 2, "Library "): "LGPL-2.0", head.format("Affero ", 3, "Affero "): "AGPL-3.0", lesser: "LGPL-2.1",
        head.format("", 2, "").replace("\n# ", " "): "GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991": "GPL-2.0",
        "under the terms of version 2 of the GNU General Public\nLicense as published by the Free Software Foundation": "GPL-2.0",
    }
    rows = [(i, None, text) for i, text in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.id: r.license for r in found.collect()} == dict(enumerate(texts.values()))


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_equals_the_tokenizer(tokenizer_path):
    from tokenizers import Tokenizer

    whole, own = Tokenizer.from_file(tokenizer_path), packing._Encoder(tokenizer_path, limit=20)
    for text in ["Ünïcode WORDS, don't we'll. ΣΑΣ. \x1c x\x1cy １２ ½ 가 \t\r\n", "a<|endoftext|>b", "", " \n", "Å ﬁ ẞ İstanbul,", "x." * 50]:
        assert own.text(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_is_whole_and_without_gaps(spark, tokenizer_path):
    rng = random.Random(2)
    texts = ["word " * rng.randrange(40) for _ in range(300)] + [None, "", "long " * 1000]
    rows = packing.pack(docs(spark, texts), tokenizer_path, capacity=64, open_sequences=8).collect()
    sequences, lengths = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths[r.id] = lengths.get(r.id, 0) + r.length
        assert len(r.ids) == 4 * r.length
    assert lengths == {i: 1 + len((t or "").split()) for i, t in enumerate(texts)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.1 * sum(lengths.values()) / 64 + 8


@pytest.mark.parametrize("outer", [
    "<form><p>{}<input name=mail></form>", "<div class=ad-slot>{}</div>", "<div class=google-ad><p>{}</div>",
    "<div class=alert>{}</div>", "<div>Copyright 2024 {}</div>", "<div>&copy; {}</div>", "<p>{}. All rights reserved.</p>",
])
def test_surroundings_go_without_an_article(outer):
    text = "\n".join((" ".join(["word"] * 60), " ".join(["more"] * 50)))
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    assert pages.main_text(f"<body><div>{body}</div>{outer.format('some words ' * 12)}</body>", pages.default_tree()) == text


def test_many_unclosed_tags_take_time_in_proportion():
    began = time.process_time()
    assert pages.main_text("<p>" + "<span>word</i> " * 20_000, pages.default_tree()).count("word") == 20_000
    assert time.process_time() - began < 2


def test_letters_have_vectors_of_their_own():
    profiler = language.Profiler(512)
    letters = "abcdefghijklmnopqrstuvwxyzабвгдежзиклмнопрстуфхцчшщъыьэюя"
    vectors = np.array([profiler.vector(x) for x in letters])
    assert (np.abs(vectors @ vectors.T - 512 * np.eye(len(letters))) < 200).all()
    assert (language.Profiler(512).vector("Za!") == language.Profiler(512).vector(" zA")).all()
    assert profiler.vector("12 !") is None


def test_long_texts_are_profiled_in_pieces(monkeypatch):
    text = "some words,  and - more é"
    whole = language.Profiler(64).vector(text)
    for size in range(1, 30):
        monkeypatch.setattr(language, "PIECE", size)
        assert (language.Profiler(64).vector(text) == whole).all(), size


def plain_spans(text):
    """Addresses, hosts and phone numbers by a plain scan of one text."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }
            if valid[kind]:
                yield m.start(), m.end(), kind


def test_personal_data_equals_a_plain_scan(spark):
    # Made-up texts of fragments that meet in odd ways.
    rng = random.Random(9)
    parts = ["a.b@c.de", "@", ".", " ", "-", "+1 ", "10.0.0.7", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "(555) 010 9999", "é", "x", "7", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)]
    for r in pii.find_pii(docs(spark, texts), ["doc_id"]).collect():
        got = sorted((s.start, s.end, s.kind) for s in r.pii if s.rank < 4)
        assert got == sorted(plain_spans(texts[r.doc_id])), texts[r.doc_id]


def test_many_matches_in_one_text(spark):
    text = "ip " + " ".join(f"10.{i % 256}.{i // 256}.7" for i in range(30_000))
    found = pii.find_pii(docs(spark, [text]), ["doc_id"]).first().pii
    assert [text[s.start : s.end] for s in found] == text.split(" ")[1:]
    assert [s.score > 0.6 for s in found[:4]] == [True] * 4 and found[9].score == 0.6


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers.
    text = "IBAN BE68 5390 0754 7034 BIC ABCD, DE89370400440532013000 X"
    found = pii.find_pii(docs(spark, [text]), ["doc_id"]).first().pii
    assert [text[s.start : s.end] for s in found] == ["BE68 5390 0754 7034", "DE89370400440532013000"]
