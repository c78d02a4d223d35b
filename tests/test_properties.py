"""Properties on generated tables: totals, scorer laws and partition independence."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dinewise.operators import classify, clean, marts, reports, sentiment
from dinewise.sources.tables import SCHEMAS

from .oracle import rows_of_spark

# The strategies below generate made-up businesses, reviews and users.
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

WORDS = ["good", "bad", "not", "never", "no", "don't", "great", "awful", "food", "the", "Café",
         "crème", "OK", "meh", "wasn't", "soup"]
SEPARATORS = [" ", "  ", "\n", "!! ", ", ", "; ", " 🙂 ", "\t", '"']
CATEGORIES = ["Restaurants", "Pizza", "Thai", "Bars", "bars", "Shopping", "Food Trucks", "Health",
              "Mexican", "Pet Stores", ""]

texts = st.one_of(
    st.none(),
    st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=12).map(
        lambda parts: "".join(w + s for w, s in parts)
    ),
)
business_rows = st.lists(
    st.tuples(
        st.sampled_from(["b1", "b2", "b3", "b4", "b5"]),
        st.one_of(st.none(), st.lists(st.sampled_from(CATEGORIES), max_size=3).map(";".join)),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, 4.0, 5.0])),
    ),
    min_size=1, max_size=6, unique_by=lambda r: r[0],
)
review_rows = st.lists(
    st.tuples(
        st.sampled_from(["r1", "r2", "r3", "r4", "r5", "r6"]),
        st.sampled_from(["u1", "u2", "u3"]),
        st.one_of(st.none(), st.sampled_from(["b1", "b2", "b3", "b9"])),
        st.one_of(st.none(), st.sampled_from([1.0, 3.0, 5.0])),
        st.sampled_from([None, "", "2015-02-03", "2016-07-01 10:00:00", "2016-02-30", "n/a"]),
        texts,
    ),
    max_size=14,
)


def _business(spark, rows):
    full = [(b, f"name {b}", None, "addr", "City", "AZ", "1", 33.0, -111.0, stars, 5, 1, cats)
            for b, cats, stars in rows]
    return spark.createDataFrame(full, SCHEMAS["business"])


def _reviews(spark, rows):
    full = [(r, u, b, s, d, t, 0, 0, 0) for r, u, b, s, d, t in rows]
    return spark.createDataFrame(full, SCHEMAS["reviews"])


def _lexicon(spark):
    rows = [("good", 1.9), ("bad", -2.5), ("great", 3.1), ("awful", -2.0), ("meh", -0.3), ("ok", 0.9),
            ("crème", 0.0), ("café", 0.3), ("tiny", 0.1), ("small", 0.2), ("lesser", -0.3)]
    return spark.createDataFrame(rows, SCHEMAS["sentiment_lexicon"])


@SETTINGS
@given(rows=business_rows)
def test_sector_totals_sum_to_businesses(spark, rows):
    cleaned = clean.clean_business(_business(spark, rows))
    totals = reports.businesses_per_sector(classify.business_sectors(cleaned)).collect()
    assert sum(r.total_businesses for r in totals) == len(rows)


@SETTINGS
@given(b=business_rows, r=review_rows)
def test_yearly_counts_sum_to_restaurant_reviews(spark, b, r):
    rest = classify.restaurants(clean.clean_business(_business(spark, b)))
    rr = marts.restaurant_reviews(rest, _reviews(spark, r))
    counts = reports.reviews_per_year(rr).collect()
    assert sum(c.total_count for c in counts) == rr.count()


@SETTINGS
@given(r=review_rows, elites=st.lists(st.sampled_from([None, "", "None", "2012,2013"]), min_size=3, max_size=3))
def test_elite_split_counts_rows_with_known_status(spark, r, elites):
    users = spark.createDataFrame(
        [(f"u{i + 1}", "n", 1, "2010-01-01", 0, 0, 0, e, None, 0, 3.0, *([0] * 11)) for i, e in enumerate(elites)],
        SCHEMAS["user_accounts"],
    )
    reviewers = clean.clean_users(users).join(_reviews(spark, r).select("user_id"), "user_id")
    split = reports.elite_split(reviewers).first()
    assert split.elite_member + split.non_elite_member == reviewers.where("elite IS NOT NULL").count()


@SETTINGS
@given(r=review_rows)
def test_scores_ignore_case_and_separators_and_partitioning(spark, r):
    reviews = _reviews(spark, r)
    lex = _lexicon(spark)
    base = Counter(rows_of_spark(sentiment.sentiment_scores(reviews, lex)))
    shouted = reviews.selectExpr("review_id", "user_id", "business_id", "stars", "date",
                                 "upper(regexp_replace(text, '[ ]+', ' \\n '))", "useful", "funny", "cool")
    assert Counter(rows_of_spark(sentiment.sentiment_scores(shouted.toDF(*reviews.columns), lex))) == base
    spread = reviews.repartition(5)
    assert Counter(rows_of_spark(sentiment.sentiment_scores(spread, lex))) == base
    for row in sentiment.sentiment_scores(reviews, lex).collect():
        assert -1.0 < row.compound < 1.0


def test_negation_flips_and_opposites_cancel(spark):
    # Made-up texts for the scorer's rules.
    rows = [("a", "good"), ("b", "not good"), ("c", "not very much good"), ("c4", "not very very much good"),
            ("d", "good bad"),
            ("e", "tiny small lesser"), ("f", "I don't think it was good"), ("g", None), ("h", "")]
    df = spark.createDataFrame([(k, "u", "b", 1.0, None, t, 0, 0, 0) for k, t in rows], SCHEMAS["reviews"])
    got = {r.review_id: r.compound for r in sentiment.sentiment_scores(df, _lexicon(spark)).collect()}
    assert got["a"] > 0 and got["b"] < 0
    assert got["c"] < 0  # the negator is three tokens back
    assert got["c4"] > 0  # four tokens back is out of reach
    assert got["d"] < 0
    assert got["e"] == 0.0  # 0.1 + 0.2 - 0.3 is exactly zero (not so in binary floating point)
    assert got["f"] > 0  # "don't" is four tokens before "good"
    assert got["g"] == 0.0 and got["h"] == 0.0
