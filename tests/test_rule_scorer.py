"""The rule-based scorer against sums worked out by hand."""

from __future__ import annotations

from math import sqrt

import pyarrow as pa
import pytest

from dinewise import jobs
from dinewise.operators.rule_scorer import Lists, compound_scores, scored_reviews

LISTS = Lists(
    {"good": 2.0, "bad": -2.5, "tasty": 1.5, ":)": 1.8, "no": -1.2},
    {"very": 0.3, "slightly": -0.2}, frozenset({"not", "never", "no"}),
    {"never again": -2.7, "too good to be true": -1.0, "good grief": -1.6},
)
# Made-up texts with the total before it is scaled.
CASES = [
    ("the food was good", 2.0), (None, 0), ("", 0), ("a b c", 0), ("nothing known here", 0),
    # Degree words, nearer ones more; they count towards the word's own sign.
    ("very good", 2.3), ("very fine good", 2 + 0.3 * 0.95), ("very fine red good", 2 + 0.3 * 0.9), ("very fine red big good", 2.0),
    ("slightly good", 1.8), ("very bad", -2.8), ("very slightly good", 2 - 0.2 + 0.3 * 0.95),
    # Capitals, in texts that are not all in capitals.
    ("the food was GOOD", 2.733), ("THE FOOD WAS GOOD", 2.0), ("it was BAD", -3.233), ("it was VERY good", 2 + 0.3 + 0.733),
    # Negation; listed words before a word don't change it.
    ("not good", -0.74 * 2), ("isn't good", -0.74 * 2), ("not very good", -0.74 * 2.3), ("very not good", -0.74 * 2 - 0.3 * 0.95),
    ("no good", -1.2 + 2), ("not one of these good", 2.0), ("never so good", 1.5 * 2), ("never fine so good", 1.25 * 2),
    ("the least good", -0.74 * 2), ("at least good", 2.0), ("very least good", 2 + 0.3 * 0.95),
    # The contrastive word.
    ("good but bad", 0.5 * 2 - 1.5 * 2.5), ("good food but bad place but tasty", 1 - 3.75 + 2.25),
    # Marks.
    ("good!!", 2 + 2 * 0.292), ("bad!!!!!!", -2.5 - 4 * 0.292), ("good?", 2.0), ("good??", 2.36), ("good?????", 2.96), ("what!!!", 0),
    # Idioms are one word; the longest wins.
    ("I go never again", -2.7), ("not too good to be true", -1.0), ("Good grief, good", -1.6 + 2), ("good, grief but bad", -0.8 - 3.75),
    # Punctuation goes, emoticons stay; what cancels out is neutral.
    ('"good", (tasty).', 3.5), ("fine :)", 1.8), ("good bad tasty fine bad tasty", 0),
    # A repeated word is judged where it first occurs.
    ("not good one two three four good", -0.74 * 4), ("good one two three four not good", 4.0),
]


def test_sums_worked_out_by_hand():
    found = compound_scores(pa.array([text for text, _ in CASES], pa.string()), LISTS)
    expected = [round(total / sqrt(total * total + 15), 4) for _, total in CASES]
    assert [(text, got) for (text, _), got in zip(CASES, found.tolist(), strict=True)] == [
        (text, pytest.approx(value, abs=1.01e-4)) for (text, _), value in zip(CASES, expected, strict=True)
    ]
    assert [got == 0 for got in found] == [value == 0 for value in expected]


def test_one_label_for_each_review(spark, root):
    path = f"{root}/odd"
    rows = jobs.rule_scored_reviews(spark, path).collect()
    ids = [r.review_id for r in spark.read.parquet(f"{path}/reviews.parquet").select("review_id").collect()]
    assert sorted(r.review_id for r in rows) == sorted(ids)
    assert {r.response for r in rows} == {"Positive", "Negative", "Neutral"}
    assert all((r.compound > 0) == (r.response == "Positive") and (r.compound < 0) == (r.response == "Negative") for r in rows)


def test_empty_table(spark):
    reviews = spark.createDataFrame([], "review_id string, business_id string, text string")
    lexicon, terms = (spark.createDataFrame([], s) for s in ("token string, valence double", "term string, role string, weight double"))
    assert scored_reviews(reviews, lexicon, terms).count() == 0
