"""Pseudonyms, languages, quality, page texts and the corpus pipeline."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest

from dinewise.llm import boosted_quality, language_profiles, page_wrappers, pseudonyms

# All personal data and credentials here are made up for the tests.
PRIVATE = (
    "mail a.b@mail.example.com card 4539578763621486 again 4539 5787 6362 1486 phone +1 (377) 555-0271 at 10.20.30.40. "
    'born 1984-02-29 or 31.12.2001; token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"!'
)
PLAIN = "card 4539578763621487, 999.1.1.1, 1984-02-30, v1.2.3.4.5, 12345678901234567890 and é\x00\n"


def test_pseudonyms_keep_formats_and_links(spark):
    docs = spark.createDataFrame([(1, PRIVATE, 1), (2, PLAIN, 2), (3, None, 3), (4, "", 4), (4, PRIVATE, 5)], "doc_id long, text string, hits int")
    made = pseudonyms.pseudonymised(docs, "key")
    rows = sorted(made.collect(), key=lambda r: r.hits)
    assert [r.n_replaced for r in rows] == [8, 0, 0, 0, 8]
    assert [r.text for r in rows[1:4]] == [PLAIN, None, ""] and rows[0].text == rows[4].text
    assert re.sub(r"\d", "0", rows[0].text[rows[0].text.index("card") : rows[0].text.index(" at ")]) == re.sub(
        r"\d", "0", PRIVATE[PRIVATE.index("card") : PRIVATE.index(" at ")]
    )
    assert not any(value in rows[0].text for value in re.findall(r"[\w.@]*\d[\w.-]{6,}", PRIVATE))
    cards = re.findall(r"\d{16}|\d{4} \d{4} \d{4} \d{4}", rows[0].text)
    assert cards[0] == cards[1].replace(" ", "")
    back = pseudonyms.pseudonymised(made, "key", count="undone", undo=True).where("hits = 1").first()
    assert "4539 5787 6362 1486 phone +1 (377) 555-0271 at 10.20.30.40. born 1984-02-29 or 31.12.2001" in back.text


@pytest.mark.parametrize("digits", [2, 3])
def test_digits_are_permuted(spark, digits):
    rows = spark.range(10**digits).selectExpr(f"lpad(id, {digits}, '0') AS d")
    made = rows.selectExpr("d", f"{pseudonyms.permuted_digits('d', 'k')} AS p")
    found = made.selectExpr("d", "p", f"{pseudonyms.permuted_digits('p', 'k', undo=True)} AS back").collect()
    assert {r.p for r in found} == {r.d for r in found} and all(r.back == r.d for r in found)


def test_languages_of_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    rows = language_profiles.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, None, "en"), (3, "12 !?", None), (4, "der Hund und die Katze", "de"), (5, "und", None), (5, "x" * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 AS score", "'q' AS lang_pred")
    kept = language_profiles.in_known_language(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 5]
    found = {r.doc_id: r.lang_pred for r in language_profiles.predicted_languages(docs.where("lang IS NULL")).collect()}
    assert found == {3: "und", 5: "und"}
    assert language_profiles.predicted_languages(docs.where("false")).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_where_no_language_is_known(spark, label):
    rows = [(1, "the cat", label), (2, None, label), (3, "12 !?", label), (4, "Ελλάδα 7", label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language_profiles.in_known_language(docs).collect()) == [1, 4]


def test_quality_of_held_out_documents(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows = boosted_quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "x" * 50_000)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, None), (9, 0)]):
        rows = boosted_quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)


def test_trees_learn_a_step():
    rows = np.random.default_rng(0).random((2000, len(boosted_quality.FEATURES)))
    labels = ((rows[:, 3] > 0.5) ^ (rows[:, 5] > 0.3)).astype(float)
    scores = boosted_quality.fit(rows[:1500], labels[:1500]).scores(rows[1500:])
    assert ((scores > 0.5) == labels[1500:]).mean() > 0.95


def _page(title, *texts, extra=""):
    blocks = "".join(f"<p>{text}</p>" for text in texts)
    return (
        f"<html><head><title>{title}</title><script>var x = '<p>';</script></head><body><nav><ul><li>Home</li><li>News</li></ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><div class='post'><h1>{title}</h1>{blocks}</div>{extra}<footer>&copy; Us</footer></body></html>"
    )


def test_wrapper_has_slots_repeated_and_optional_groups():
    pages = [_page("One", "first text", "more <b>bold</b> text", extra="<div>Ours</div>"),
             _page("Two", "other", extra="<div>Ours</div><div class=teaser>a</div><div class=teaser>b</div>")]
    wrapper = page_wrappers.aligned(*(page_wrappers.items(page) for page in pages))
    assert page_wrappers.expression(wrapper) == "</body:1/div.post:1>* </body:1/div:1>= </body:1/div.teaser:1>*?+"
    assert page_wrappers.content_element(wrapper) == "/body:1/div.post:1"


def test_two_layouts_of_one_host(spark):
    side = "<div class='box'><p>Most read: something else entirely</p></div>"
    rows, expected = [], {}
    for i in range(20):
        text = f"Story {i} " + "with its own words " * (i % 5 + 4) + str(i)
        if i % 2:
            # The second layout has articles too, but as teasers beside the story.
            page = f"<body><div class='story'><p>{text}</p></div><div class='more'><article>Teaser {i}</article><article>Next {i}</article></div></body>"
        else:
            page = f"<body><article><header class='entry-header'><h1>Head {i}</h1></header><p>{text}</p></article>{side}</body>"
            text = f"Head {i} {text}"
        rows.append((i, "https://two.example/x", page))
        expected[i] = text
    got = page_wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert {r.page_id: r.text for r in got} == expected


def test_what_belongs_to_an_article():
    page = """<body><article><header class="entry-header"><h1>Head</h1></header><p>One<span class="advert">Buy <span>now</span> this</span> two</p>
        <section class="related-work"><p>Earlier studies</p></section><div class="related-posts">Read also</div><div class="share">Share</div>
        <div id="comments"><p>First!</p></div><div class="post-comments">Second!</div><p>End &amp; out</p></article><div class="site-header">Menu</div></body>"""
    assert page_wrappers.main_text(page, "/body:1/article:1") == "Head One two Earlier studies End & out"


def test_long_irregular_pages():
    draw = np.random.default_rng(1)
    pages, expected = [], []
    for _ in range(2):
        words = [f"w{n}" for n in draw.integers(0, 10**6, 40_000)]
        tags = draw.choice(["p", "h2", "li", "blockquote", "div class=figure", "b"], len(words))
        blocks = (f"<{tag}>{word}</{tag.split()[0]}> " for tag, word in zip(tags, words, strict=True))
        pages.append(f"<body><article>{''.join(blocks)}</article><div class=other>side</div></body>")
        expected.append(" ".join(words))
    wrapper = page_wrappers.content_element(page_wrappers.aligned(*(page_wrappers.items(page) for page in pages)))
    assert [page_wrappers.main_text(page, wrapper) for page in pages] == expected


def test_main_texts(spark):
    rows = [(i, f"http://h.example/{i}", _page(f"T{i}", f"a &amp; b\n {i}", "x<br>y <i>z</i>!")) for i in range(5)]
    rows += [(7, None, None), (8, "http://h.example/8", ""), (None, "odd", "no <b>mark</b>up &am"), (9, "http://h.example/9", "<p>cut <a hre"), (9, "x", "<" * 5000)]
    got = page_wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host")).collect()
    texts = {(r.page_id, r.url): r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert [texts[i, f"http://h.example/{i}"] for i in range(5)] == [f"T{i} a & b {i} x y z!" for i in range(5)]
    assert page_wrappers.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert texts[7, None] == "" and texts[None, "odd"] == "no markup &am" and texts[9, "http://h.example/9"] == "cut"


def test_pipeline_stages(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").selectExpr("*", "'x' AS component_id", "1 AS n_replaced")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{root}/odd").checkpoint()
        assert kept.columns == docs.columns and kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 800
    assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{root}/odd").select("doc_id").distinct().count() == counts[-1]
    assert corpus_pipeline.STAGES[0][1](spark, docs.where("false"), f"{root}/odd").isEmpty()


def test_ngrams_equal_a_plain_count(monkeypatch):
    texts = ["Äh, two words! and two  more-words 12", "", "123 ...", "a", "ab ba " * 40]
    for at_once in (1, 2, 7, 1 << 18):
        monkeypatch.setattr(language_profiles, "COUNTED_AT_ONCE", at_once)
        for text in texts:
            words = re.findall(r"[^\W\d_]+", text)
            spaced = f" {' '.join(words)} " if words else ""
            pieces = [spaced[i : i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1)]
            expected = Counter(p for p in pieces if p != " " and p[1:-1] != " ")
            found, counts = language_profiles.grams(text)
            # A gap is a zero, so an n-gram with a leading gap has the number of the shorter one.
            numbers = Counter()
            for piece, n in expected.items():
                value = 0
                for character in piece:
                    value = value << 21 | (ord(character) if character != " " else 0)
                numbers[value] += n
            assert dict(zip(found.tolist(), counts.tolist(), strict=True)) == dict(numbers)
