"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

import hashlib

from dinewise.llm.infilling import infilled, restored, text_of

TEXTS = ["Some text to rearrange. " * 3, "short", "ä😀<P", "<S", "S><M", "has <S> inside", "", None, "line\n\r\tbreaks  ", "long 語 " * 300_000]


def _expected(doc_id, text):
    """(form, prefix length, middle length, output) of a document, straight from the definition."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_equal_sliced_strings(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS form", "text AS output")
    got = {r.doc_id: r for r in infilled(docs.repartition(4)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r, (form, prefix, middle, output) = got[doc_id], _expected(doc_id, text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.n) == (form, prefix, middle, len(text or ""))
        assert r.output == output and r.output_sha256 == _sha(output)
        assert r.restored_sha256 == _sha(text or "") and text_of(restored(r.output, r.form)) == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "no id"), (None, None)], "doc_id long, text string")
    rows = infilled(docs, with_output=False).collect()
    assert sorted(r.n for r in rows) == [0, 5, 8, 8]
    assert all(r.restored_sha256 == _sha({0: "", 5: "no id", 8: "one text"}[r.n]) for r in rows)
    assert infilled(docs.where("false")).count() == 0
