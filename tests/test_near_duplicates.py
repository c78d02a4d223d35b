"""Near-duplicate grouping against exact shingle Jaccard similarity."""

from __future__ import annotations

import random
import re

from dinewise import jobs

WORDS = ("tasty fresh soup noodle crisp bland salty waiter table lunch dinner sauce spicy sweet "
         "bread coffee dessert friendly slow rude clean dirty cozy loud quiet price cheap pricey "
         "portion big small warm cold grill pasta pizza salad steak fish rice tea").split()


def _shingles(text, n=3):
    toks = re.findall(r"[a-z']+", text.lower())
    if len(toks) <= n:
        return {" ".join(toks)}
    return {" ".join(toks[i:i + n]) for i in range(len(toks) - n + 1)}


def _jaccard(a, b):
    sa, sb = _shingles(a), _shingles(b)
    return len(sa & sb) / len(sa | sb)


def test_groups_on_review_table_are_similar(spark, root):
    path = f"{root}/sf0.01"
    groups = jobs.near_duplicate_reviews(spark, path).collect()
    texts = {r.review_id: r.text for r in spark.read.parquet(f"{path}/reviews.parquet").select(
        "review_id", "text").collect()}
    for r in groups:
        assert r.group_size >= 2
        assert _jaccard(texts[r.review_id], texts[r.group_id]) >= 0.5
