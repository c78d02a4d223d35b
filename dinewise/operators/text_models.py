"""Models learned from review texts with Spark ML: star regression and a
positive/negative classifier.

Features are hashed term frequencies of word unigrams and bigrams (bigrams
keep short negations such as "not good"), weighted by inverse document
frequency.  Tokenizing, hashing, IDF and the L-BFGS optimizers all run as
distributed Spark jobs; nothing is collected except model coefficients.
Equal texts get equal features and therefore equal predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinewise.functions.text import TOKEN_PATTERN

HELD_OUT_PATTERN = "[A-H]$"
#: Reviews whose features one task keeps, some 30 MB.
ROWS_PER_TASK = 50_000


def is_held_out(review_id: Column | str = "review_id") -> Column:
    """Held-out rows: review ids ending in a capital letter A to H."""
    c = F.col(review_id) if isinstance(review_id, str) else review_id
    return c.rlike(HELD_OUT_PATTERN)


def _featurizer(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
    ]


def in_parts(reviews: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``reviews`` to tasks of about ``rows`` each, if there are fewer tasks than that.

    The optimizers keep the features of each task's reviews and read them all
    in every pass; they take far more room than the texts they come from.
    """
    parts = -(-reviews.count() // rows)
    return reviews.repartition(parts) if parts > reviews.rdd.getNumPartitions() else reviews


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))


def star_prediction(
    reviews: DataFrame, num_features: int = 1 << 18, reg: float = 0.3, iterations: int = 100
) -> DataFrame:
    """Predicted stars (clipped to 1..5) for every held-out review row.

    Trained on the other rows with non-null stars and text.
    """
    reviews = in_parts(reviews.select("review_id", "stars", "text"))
    train = _with_text(reviews.where(~is_held_out() & F.col("stars").isNotNull() & F.col("text").isNotNull()))
    model = Pipeline(stages=_featurizer(num_features) + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                         elasticNetParam=0.0, maxIter=iterations),
    ]).fit(train.withColumn("label", F.col("stars").cast("double")))
    held = _with_text(reviews.where(is_held_out()))
    scored = model.transform(held)
    return scored.select(
        "review_id", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted_stars")
    )


def sentiment_label(stars: Column) -> Column:
    """1 for four or more stars, 0 for two or fewer, null otherwise."""
    return F.when(stars >= 4, F.lit(1)).when(stars <= 2, F.lit(0))


def sentiment_classifier(
    reviews: DataFrame, num_features: int = 1 << 18, reg: float = 0.01, iterations: int = 100
) -> DataFrame:
    """``review_id, label, predicted`` for held-out labelled reviews.

    Labels come from stars; rows with 3 stars, null stars or null/empty text
    are left out.  Trained on the other labelled rows.
    """
    labelled = _with_text(in_parts(reviews.select("review_id", "stars", "text"))).withColumn("label", sentiment_label(F.col("stars"))).where(
        F.col("label").isNotNull() & (F.col("_text") != "")
    )
    model = Pipeline(stages=_featurizer(num_features) + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
    ]).fit(labelled.where(~is_held_out()).withColumn("label", F.col("label").cast("double")))
    held = labelled.where(is_held_out())
    return model.transform(held).select(
        "review_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("predicted")
    )
