"""The optional intensity rules of the sentiment scorer."""

from __future__ import annotations

import pytest

from dinewise.operators import sentiment as S
from dinewise.sources.tables import SCHEMAS

# Made-up texts, one per rule.
CASES = {
    "plain": ("the food was good", 1.9),
    "boost": ("the food was very good", 1.9 + 0.293),
    "boost2": ("very tasty good", 1.9 + 0.293 * 0.95),
    "down": ("the food was slightly good", 1.9 - 0.293),
    "boostneg": ("the food was very bad", -2.5 - 0.293),
    "caps": ("the food was GOOD", 1.9 + 0.733),
    "allcaps": ("THE FOOD WAS GOOD", 1.9),
    "bang": ("the food was good!!", 1.9 + 2 * 0.292),
    "bangcap": ("good!!!!!!!", 1.9 + 4 * 0.292),
    "but": ("good but bad", 1.9 * 0.5 - 2.5 * 1.5),
    "neg": ("not good", -0.74 * 1.9),
    "negboost": ("not very good", -0.74 * (1.9 + 0.293)),
    "none": (None, 0.0),
    "empty": ("", 0.0),
}


@pytest.fixture
def scored(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], SCHEMAS["sentiment_lexicon"])
    df = spark.createDataFrame(
        [(k, "u", "b", 1.0, None, t, 0, 0, 0) for k, (t, _) in CASES.items()], SCHEMAS["reviews"]
    )
    with_rules = {r.review_id: r.s for r in S.score_sums(df, lex, keep=["review_id"], intensity=S.IntensityRules()).collect()}
    without = {r.review_id: r.s for r in S.score_sums(df, lex, keep=["review_id"]).collect()}
    return with_rules, without


def test_each_rule_moves_the_sum_as_specified(scored):
    with_rules, _ = scored
    for key, (_, expected) in CASES.items():
        assert with_rules[key] == pytest.approx(expected, abs=1e-12), key


def test_rules_off_keeps_the_plain_scorer(scored):
    _, without = scored
    assert without["boost"] == without["plain"] == without["caps"] == without["bang"] == 1.9


def test_tokens_are_scored_without_copies_of_them(spark):
    texts = spark.createDataFrame([(1, "not a good day"), (2, "bad, bad"), (3, "a day"), (4, ""), (5, None)], "id int, text string")
    lexicon = spark.createDataFrame([("good", 1.5), ("bad", -2.0)], "token string, valence double")
    sums = S.score_sums(texts, lexicon, keep=["id"], key="id")
    factor = S.rules.NEGATION_FACTOR
    assert {r.id: r.s for r in sums.collect()} == {1: pytest.approx(1.5 * factor), 2: -4.0, 3: 0.0, 4: 0.0, 5: 0.0}
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_zip" in plan and "as array<struct" not in plan
