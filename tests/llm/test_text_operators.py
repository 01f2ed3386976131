"""Operators on single texts and pages, against plain versions on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwright.llm import fingerprints, language, packing, page_text, quality_model, shingles, toxicity
from panelwright.llm.quality_rules import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "a b c d", "a b c d e", "x " * 3000, "é ß 漢字\n\n# * |", "one two\none two\nthree",
             "the cat sat on the mat and the cat sat on the mat again today", "\U0001f642" * 50]
# Made up for the test: texts that spell the vocabulary's added token, or nearly so.
MARKED = ["<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|> <|endoftext|", "<|ENDOFTEXT|>"]


def invented(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_version(spark):
    texts = ODD_TEXTS + [invented(i, 60, "ab") for i in range(20)]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_words string, kept bigint")
    for row in quality_rules(docs).collect():
        want = plain_counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])
    assert quality_rules(docs.limit(0)).count() == 0


def test_long_texts_need_their_share_of_stop_words(spark):
    texts = [invented(1, 990) + " the" * n for n in (1, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["broken_rule"] for r in quality_rules(docs).collect()} == {0: "stop_words", 1: None}


def test_shingles_equal_exactly_when_words_do():
    texts = ODD_TEXTS + [invented(i, 30, "ab") for i in range(30)]
    seen = {}
    for text, found in zip(texts, shingles.shingle_sets(texts)):
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        want = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert len(found) == len(want)
        seen.setdefault(frozenset(want), set()).add(found.tobytes())
    assert all(len(hashes) == 1 for hashes in seen.values())
    assert len({next(iter(h)) for h in seen.values()}) == len(seen)


def test_fingerprints_tell_edited_from_unrelated_texts():
    texts = [invented(i, 300) for i in range(20)]
    for a, b in zip(texts, texts[1:]):
        edited = a[:len(a) // 2] + b[:len(a) // 2]
        marks = [fingerprints.fingerprint(t) for t in (a, edited, b)]
        assert fingerprints.likeness(marks[0], marks[1]) > fingerprints.likeness(marks[0], marks[2])
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    assert fingerprints.likeness(marks[0], marks[0]) == 1.0


def test_tokens_equal_those_of_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    for text in [t or "" for t in ODD_TEXTS] + [" " * 5000, "don't I'LL\r\n\x1c  x", *MARKED]:
        assert packing.encoder(path).encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_best_two_fit_places_everything_tightly():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    bins, offsets = packing.best_two_fit(lengths)
    for b in range(bins.max() + 1):
        inside = np.flatnonzero(bins == b)
        inside = inside[np.argsort(offsets[inside])]
        assert offsets[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1].tolist()]
        assert lengths[inside].sum() <= 2048
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_packed_pieces_restore_every_document(spark):
    texts = ODD_TEXTS + MARKED + [invented(3, 4000), invented(3, 4000), " " * 1_000_000 + "x"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(packing.cut_documents(docs)).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        assert own[0]["start"] == 0 and sum(p["length"] for p in own) == len(ids)
        assert all(p["length"] == 2048 for p in own[1:])
        for p in own:
            part = np.array(ids[p["start"]:p["start"] + p["length"]], dtype="<u4")
            assert p["ids_crc32"] == zlib.crc32(part.tobytes())
    assert packing.pack(packing.cut_documents(docs.limit(0))).count() == 0


def test_pages_lose_furniture_and_template_parts(spark):
    # Page texts are made up for the test.
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='strip'>Same on every page</div><div><h1>Title {0}</h1><p><b>First&nbsp;&amp; {0}.<br>next<p>"
            "Second<i>ly</i> {0}</div><div class='ad big'>Buy</div><section id=comments><p>I like {0}</section>"
            "<form><button>Go</button></form><footer>Foot</footer><script>var a='<p>no</p>'</script></body></html>")
    rows = [(i, "http://Example.org/a", page.format(i)) for i in range(40)]
    rows += [(40, "http://small.example/", page.format(40)), (41, None, None), (42, "x", ""), (43, "x", "<p>a<")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(got[i] == f"Title {i} First & {i}. next Secondly {i}" for i in range(40))
    assert got[40] == "Same on every page Title 40 First & 40. next Secondly 40"
    assert (got[41], got[42], got[43]) == ("", "", "a<")


def test_articles_stay_whatever_their_frame_is_called():
    # Page texts are made up for the test.
    article, ad = "<h1>Title</h1><p>All of the article's text</p>", "<div class=ad>Buy</div>"
    for page in (f"<body class='has-sidebar'>{ad}{article}", f"<body class='comments-open has-header'>{article}{ad}",
                 f"<body><article class='post social'>{article}{ad}</article>", f"<main id=widget>{article}</main>{ad}",
                 f"<body><div class='page with-sidebar'>{article}{ad}</div>",
                 f"<body><div class='no-sidebar'><article><div class='entry share'>{article}</div></article></div>",
                 f"<article>{article}</article><div id=comments><p>{'I like it. ' * 20}</div>"):
        assert page_text.main_text(page) == "Title All of the article's text"


def test_pages_lose_notices_among_their_paragraphs(spark):
    # Page texts are made up for the test.
    page = ("<body><article>Members only<h1>Title {0}</h1><p>First {0}<p>Write to us<p>Last {0}<ul><li>Print<li>Item {0}"
            "</ul></article></body>")
    rows = [(i, "http://example.org/a", page.format(i)) for i in range(40)]
    # Many copies of one page do not make its text a template.
    rows += [(100 + i, "http://example.org/b", page.format("copy")) for i in range(80)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all(got[i] == "Title {0} First {0} Last {0} Item {0}".format(i if i < 100 else "copy") for i in got)


def test_two_pages_show_a_template_but_not_two_versions_of_an_article(spark):
    # Page texts are made up for the test.
    rows = [(i, "http://two.example/", f"<div class=strip>Same on both</div><article><p>Write to us<p>{invented(i, 30)}")
            for i in range(2)]
    rows += [(2 + i, "http://versions.example/", f"<article><p>{invented(7, 30)}<p>Changed {i}") for i in range(2)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: invented(0, 30), 1: invented(1, 30),
                   2: f"{invented(7, 30)} Changed 0", 3: f"{invented(7, 30)} Changed 1"}


@pytest.mark.parametrize("page, text", [
    ("<p>Aid rose <span hidden>x</span> by a third.", "Aid rose by a third."),
    ("<p>Aid rose <span class=share>on <span>all</span> channels</span> by a third.</p><p>More", "Aid rose by a third. More"),
    ('<article data-title="The hidden cost of aid"><p>Text</article>', "Text"),
    ("<p data-a=it's>Hello, I don't know</p>", "Hello, I don't know"),
    ("<a title='a > b' href=x>A link</a> and <a class=ad href=y>Buy</a>text", "A link and text"),
    ("<div><h1>Title</h1><p>Short post</div><div id=comments>" + "<p>I like it. " * 20 + "</div>", "Title Short post"),
    ("<form id=page><nav>Menu</nav><div><h1>Title</h1><p>Text</div></form>", "Title Text"),
    ("<p>One<b class=ad>Buy<p>Two", "One Two"), ("<div class=widget><p>All there is</div>", "All there is")])
def test_markup_costs_no_text_but_furniture(page, text):
    # Page texts are made up for the test.
    assert page_text.main_text(page) == text


def test_template_covers_menus_without_their_names(spark):
    # Page texts are made up for the test.
    rows = [("h", f"<body><nav><a>Home</a></nav><article><p>{invented(i, 20)}</article><footer>Imprint</footer>") for i in range(20)]
    found = page_text.template_nodes(spark.createDataFrame(rows, "host string, html string")).first()
    template = set(found["template"])
    outside = [text for around, text, _ in page_text.blocks(rows[3][1]) if not any(e.path in template for e in around)]
    assert outside == [invented(3, 20)]


def test_language_of_held_out_texts_and_rejection(spark):
    # Two invented languages that use letters differently.
    rows = [(i, invented(i, 80, "aeioklmn" if i % 2 else "aeuyrstz"), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 150"))
    other = spark.createDataFrame([(900, None, None), (901, "123 !?", None), (902, "qwxqwjvx" * 40, None)], docs.schema)
    got = {r["doc_id"]: r["p"] for r in docs.where("doc_id >= 150").union(other)
           .select("doc_id", language.language_of(model, "text").alias("p")).collect()}
    assert all(got[i]["lang"] == "ab"[i % 2] and not got[i]["rejected"] for i in range(150, 200))
    assert got[900] == got[901] == ("und", 0.0, True)
    assert got[902]["rejected"]
    nothing = language.fit_languages(docs.limit(0))
    assert set(language.predict(nothing, [rows[0][1], None])["lang"]) == {"und"}


def test_letters_beyond_the_first_plane_count():
    assert np.count_nonzero(language.characters("\U00020000\U00020001a")) == 3


def test_language_model_grows_with_the_number_of_languages(spark):
    # Invented languages with letters of their own.
    rows = [(i, invented(i, 40, [chr(0x4E00 + 20 * (i % 200) + k) for k in range(8)]), f"x{i % 200:03}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")

    def size(model):
        return sum(a.nbytes for table in model.tables for level in table for a in level)
    few, many = (language.fit_languages(docs.where(F.col("lang") < top)) for top in ("x020", "y"))
    assert len(few.languages) == 20 and len(many.languages) == 200
    assert size(many) < 12 * size(few)


def test_rare_languages_are_learned_however_many_there_are(spark):
    # 230 invented languages, each with letters of its own; the last has the fewest texts.
    rows = [(i, invented(i, 30, [chr(0x4E00 + 8 * (i % 230) + k) for k in range(8)]), f"x{i % 230:03}") for i in range(689)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == [f"x{i:03}" for i in range(230)]
    assert language.predict(model, [rows[229][1]])["lang"].tolist() == ["x229"]


def test_one_junk_text_does_not_widen_its_language(spark):
    # An invented language and one text of junk that is labelled as it.
    rows = [(0, "qwxqwjvx" * 40, "a")] + [(i, invented(i, 80, "aeioklmn"), "a") for i in range(1, 150)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    got = language.predict(model, ["zyvzcybd" * 40, invented(200, 80, "aeioklmn")])
    assert got["rejected"].tolist() == [True, False]


def test_toxicity_grades_held_out_texts():
    # "vile..." stands for insults in this made-up language.
    def text(i):
        return invented(i, 60) + (" vilex" + " vileness vilest" * (i % 3) if i % 4 == 0 else "")
    texts = [text(i) for i in range(600)]
    labels = np.array([int(i % 4 == 0) for i in range(600)])
    model = toxicity.fit(texts[:400], labels[:400])
    got = toxicity.predict(model, texts[400:] + [None, ""])
    assert (got["toxic"].to_numpy()[:200] == (labels[400:] == 1)).mean() > 0.98
    assert not got["toxic"].iloc[-1] and got["severity"].between(0, 3).all()
    assert not toxicity.predict(toxicity.fit([], np.array([])), ["vilex"])["toxic"].any()


def test_network_learns_junk_anywhere_in_a_text(monkeypatch):
    monkeypatch.setattr(quality_model, "STEPS", 150)
    texts = [invented(i, 150) for i in range(240)]
    labels = np.array([i % 2 for i in range(240)], dtype=np.float32)
    texts = [t if y else t[:500] + " ###$$$ %%% ***" * 10 + t[500:] for t, y in zip(texts, labels)]
    model = quality_model.fit(texts[:200], labels[:200])
    scores = np.array([quality_model.predict(model, t) for t in texts[200:]])
    assert ((scores >= 0.5) == (labels[200:] == 1)).mean() > 0.9
    assert all(0 <= quality_model.predict(model, t) <= 1 for t in ODD_TEXTS)
