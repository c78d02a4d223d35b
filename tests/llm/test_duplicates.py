"""Exact and near duplicates against brute force on small invented rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dinewise.llm import exact_dedup, lsh_forest, projection_passes
from dinewise.llm.shingles import shingle_sets

WORDS = [f"w{i}" for i in range(400)]


def _smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _documents():
    """Texts with copies, near copies of all degrees, and odd rows."""
    draw = random.Random(5)
    rows = [None, "", "  \n ", "one", "ONE", "one two", "a\x00b é", "x" * 30_000, " ".join(WORDS * 40)]
    for size in (12, 60, 200):
        base = [draw.choice(WORDS) for _ in range(size)]
        for changes in [0, 0, 1, 2, 3, 5, 8, 12, 20] * 3:
            copy = list(base)
            for _ in range(min(changes, size // 4)):
                copy[draw.randrange(size)] = draw.choice(WORDS)
            rows.append((" \t\n"[changes % 3]).join(copy))
    return list(enumerate(rows, 10))


def test_exact_duplicates(spark):
    docs = _documents() + [(500, "a  b."), (501, "a\x0b\r\nb."), (502, "a b. "), (None, "a b."), (None, "alone"), (500, "a b.")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(got) == len(docs)
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = ((str(i), min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    assert sorted(((str(r.doc_id), r.keep_id, r.group_size) for r in got), key=str) == sorted(expected, key=str)
    assert sum(r.kept for r in got) == len(groups)


def test_drop_duplicates_keeps_other_columns(spark):
    rows = [(1, "a b", "x", 1), (2, "a\nb", "y", 2), (None, "c", None, 3), (None, "c", None, 4), (5, "c d", None, 5), (5, "c d", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string, kept int")
    out = exact_dedup.drop_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, "c"), (1, "a b"), (5, "c d")]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(spark, size):
    docs = _documents()
    sets = {}
    for doc_id, text in docs:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = _smallest_reachable(sets, links)
    got = lsh_forest.near_duplicates(spark.createDataFrame([*docs, (None, "one")], "doc_id long, text string"), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }
    assert all(r.kept == (r.doc_id is None or r.doc_id == expected[r.doc_id]) for r in got)


def test_large_components_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "LARGE", 3)
    monkeypatch.setattr(lsh_forest, "BLOCK", 4)
    test_near_duplicates_match_brute_force(spark, 2)


def test_crowded_regions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "REGION_COMPARISONS", 0)
    monkeypatch.setattr(lsh_forest, "REGION_BLOCK", 7)
    test_near_duplicates_match_brute_force(spark, 2)


def test_deeper_trees_part_documents_with_a_template(spark, monkeypatch):
    def compared_in_full(*_):
        raise AssertionError("a region stayed crowded")

    monkeypatch.setattr(lsh_forest, "_crowd_links", compared_in_full)
    monkeypatch.setattr(lsh_forest, "REGION_COMPARISONS", 20_000)
    rows = []
    for pair in range(1000):
        # 60 of about 100 word pairs are shared by all documents, 85 within a pair.
        own = [f"{pair}.{i}" for i in range(40)]
        changed = [f"{word}x" if i >= 32 else word for i, word in enumerate(own)]
        rows += [(2 * pair + i, " ".join(WORDS[:61] + words)) for i, words in enumerate((own, changed))]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_links_among_documents_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "REGION_COMPARISONS", 0)
    rows = []
    for pair in range(1500):
        # 85 of 105 word pairs are shared within a pair, 76 of them with all documents.
        own = [f"{pair}.{i}" for i in range(19)]
        changed = [f"{word}x" if i % 4 == 1 else word for i, word in enumerate(own)]
        rows += [(2 * pair + i, " ".join(WORDS[:77] + words)) for i, words in enumerate((own, changed))]
    found = lsh_forest.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_common_members():
    draw = np.random.default_rng(1)
    left, right = ([np.unique(draw.integers(0, 90, n)) for n in (5, 40, 70)] for _ in range(2))
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert lsh_forest.common_members(left, right, width=7).tolist() == expected


def test_shingles_of_short_texts():
    import pyarrow as pa

    sets = shingle_sets(pa.array(["a", "A", "a b", None, "", "b a", "a b a b"]), 3)
    assert [len(s) for s in sets] == [1, 1, 1, 0, 0, 1, 2]
    assert sets[0] == sets[1] and sets[2] != sets[5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert lsh_forest.near_duplicates(docs).count() == 0
    assert projection_passes.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((30, 16))
    near = np.concatenate([base + draw.standard_normal(base.shape) * spread for spread in (0, 0, 0.2, 0.35, 0.5)])
    rows = [[float(x) for x in row] for row in near.astype(np.float32)]
    rows += [[0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], None, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(rows, 100)), "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in projection_passes.near_duplicate_vectors(table).collect()}

    def cosine(a, b):
        a, b = (np.array(x if x else [0], float) for x in (a, b))
        with np.errstate(all="ignore"):
            return len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    links = [(i + 100, j + 100) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and cosine(a, b)]
    roots = _smallest_reachable(got, links)
    assert got == {i: (sum(i in link for link in links), roots[i]) for i in got}


def test_passes_through_the_mean_of_a_crowd(spark, monkeypatch):
    # Small blocks make the passes worth while for few vectors.
    monkeypatch.setattr(projection_passes, "BLOCK", 64)
    compared, centred = [], []
    in_full, passes = projection_passes._crowd_edges, projection_passes._centred_edges
    monkeypatch.setattr(projection_passes, "_centred_edges", lambda crowd, t: centred.append((crowd.count(), passes(crowd, t))) or centred[-1][1])
    monkeypatch.setattr(projection_passes, "_crowd_edges", lambda crowd, t: compared.append(crowd.count()) or in_full(crowd, t))
    test_vector_links_in_a_crowd(spark, shared=0.6, near=0.76)
    assert centred[0][0] > 6000 and centred[0][1] is not None and sum(compared) < 600


def test_vector_links_in_a_crowd(spark, shared=0.8, near=0.55):
    draw = np.random.default_rng(4)

    def directions(count):
        rows = draw.standard_normal((count, 64))
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # Vectors with a mean cosine of ``shared``, the first 500 of them with a partner at about 0.91.
    own = directions(12_000)
    partners = near * own[:500] + np.sqrt(1 - near**2) * directions(500)
    rows = np.sqrt(shared) * directions(1) + np.sqrt(1 - shared) * np.concatenate([own, partners])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    unit = unit.astype(np.float32)
    exact = unit.astype(np.float64) / np.linalg.norm(unit.astype(np.float64), axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(exact @ exact.T >= 0.9, 1))]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(unit)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.component_id for r in projection_passes.near_duplicate_vectors(table).collect()}
    expected = _smallest_reachable(got, links)
    assert sum(got[i] != expected[i] for i in got) <= 2 * projection_passes.MISS * len(links)
