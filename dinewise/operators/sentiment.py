"""Lexicon-and-rule sentiment scoring of review and tip texts, as a Spark job.

Scoring, per text:

* the text is lower-cased and cut into tokens (maximal runs of letters of any
  script and apostrophes);
* a token found in the lexicon scores its valence, multiplied by the negation
  factor when one of the three tokens before it is a negator (``not``, ``no``,
  ``never`` or a word ending in ``n't``);
* the scores are summed exactly (as integer units of 1e-8), so opposite
  valences cancel to exactly zero, and the sum ``s`` is scaled into (-1, 1) by
  ``s / sqrt(s*s + alpha)``: the compound score.

Plan: each token is zipped with the tokens before it inside the row's token
array (no window, no shuffle), the array is exploded, the lexicon is
joined by broadcast hash join after a bounded size check, and the scores are
summed per row with a partial aggregate on the row key.  All tokens of a row
sit in one partition, so the partial aggregate emits one narrow row per text
and only that row crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinewise import rules
from dinewise.functions import sqlexpr
from dinewise.functions.text import TOKEN_PATTERN, tokens
from dinewise.plans.grouping import aggregate_by
from dinewise.plans.sizing import bounded_broadcast
from dinewise.sources.tables import ROW_KEY, with_row_key

# Valences are summed as integers in units of 1e-8 (times 100 for the
# negation factor), which is exact for valences with up to eight decimals and
# keeps the aggregation on primitive longs.
VALENCE_SCALE = 10 ** 8
FACTOR_SCALE = 100
# Largest lexicon that is shipped to every task as a broadcast table.
MAX_BROADCAST_LEXICON_ROWS = 2_000_000


def prepare_lexicon(lexicon: DataFrame, max_rows: int = MAX_BROADCAST_LEXICON_ROWS) -> DataFrame:
    """``_lex_token, _lex_units``: valences as exact integer units, broadcast when small."""
    lex = lexicon.select(
        F.col("token").alias("_lex_token"),
        F.round(F.col("valence") * F.lit(float(VALENCE_SCALE))).cast("long").alias("_lex_units"),
    )
    return bounded_broadcast(lex, max_rows)


def _negator_sql(tok: str) -> str:
    words = ", ".join(sqlexpr.lit(w) for w in rules.NEGATION_WORDS)
    return f"({tok} IN ({words}) OR endswith({tok}, {sqlexpr.lit(rules.NEGATION_SUFFIX)}))"


def _with_context(df: DataFrame, keep: list[str], toks: str) -> DataFrame:
    """One row per token: the ``keep`` columns, its place ``_i`` and ``_t``, a struct(tok, p1, .., pW) of it and the W before.

    The neighbours come from copies of the token array shifted right by 1..W
    and cut to the same length, zipped element by element, so every later
    step is a plain per-row expression.  The zipped structs take their names from
    the fields of ``_arrays``; a cast that renames them would copy every token.
    """
    shifted = {
        f"p{k}": F.expr(f"slice(concat(array_repeat(CAST(NULL AS STRING), {k}), {toks}), 1, size({toks}))")
        for k in range(1, rules.NEGATION_WINDOW + 1)
    }
    arrays = F.struct(F.col(toks).alias("tok"), *(array.alias(name) for name, array in shifted.items()))
    zipped = F.arrays_zip("_arrays.tok", *(f"_arrays.{name}" for name in shifted))
    return df.select(*keep, arrays.alias("_arrays")).select(*keep, F.posexplode_outer(zipped).alias("_i", "_t"))


def _negated_sql() -> str:
    return "(" + " OR ".join(
        f"coalesce({_negator_sql(f'_t.p{k}')}, false)" for k in range(1, rules.NEGATION_WINDOW + 1)
    ) + ")"


def _negated() -> Column:
    return F.expr(_negated_sql())


def compound_from_sum(s: Column, alpha: float = rules.COMPOUND_ALPHA) -> Column:
    """Scale a score sum into (-1, 1), keeping its sign; 0 stays 0."""
    d = s.cast("double")
    return d / F.sqrt(d * d + F.lit(float(alpha)))


@dataclass(frozen=True)
class IntensityRules:
    """Weights of the optional intensity rules.

    * a degree word up to three tokens before a sentiment word moves its
      valence away from zero (``boosters_up``) or towards it
      (``boosters_down``) by ``booster`` times the decay for its distance;
    * a sentiment word written in capitals, in a text that is not all
      capitals, moves ``caps`` away from zero;
    * words before a contrastive "but" are multiplied by ``before_but`` and
      words after it by ``after_but``;
    * each exclamation mark, up to ``max_exclamations``, adds ``exclamation``
      to the sum in the direction of its sign.

    Negation applies as without these rules.
    """

    booster: float = rules.BOOSTER_WEIGHT
    booster_decay: tuple = rules.BOOSTER_DECAY
    caps: float = rules.CAPS_WEIGHT
    exclamation: float = rules.EXCLAMATION_WEIGHT
    max_exclamations: int = rules.MAX_EXCLAMATIONS
    before_but: float = rules.BEFORE_BUT
    after_but: float = rules.AFTER_BUT
    boosters_up: tuple = tuple(rules.BOOSTERS_UP)
    boosters_down: tuple = tuple(rules.BOOSTERS_DOWN)


def _row_key(df: DataFrame, keep: list[str], key: str | None) -> tuple[DataFrame, list[str]]:
    """The column that identifies each input row for the per-row sums.

    Preference: an explicit ``key``; the stable file-and-position key carried
    from the scan (see :func:`dinewise.sources.tables.with_row_key`), added
    here when the input still resolves its file metadata; otherwise, for
    inputs not read from files, a generated id.
    """
    if key is None:
        if ROW_KEY not in df.columns:
            try:
                df = with_row_key(df)
            except AnalysisException:
                df = df.withColumn(ROW_KEY, F.monotonically_increasing_id())
        key = ROW_KEY
    return df, [key] + [c for c in keep if c != key]


def score_sums(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    key: str | None = None,
    intensity: IntensityRules | None = None,
) -> DataFrame:
    """Score sum ``s`` of each row's text (exact, returned as the nearest double).

    Returns one row per input row with the ``keep`` columns and ``s``.  ``key``
    names a column that is unique per input row; without it a row key is
    generated next to the scan.  ``intensity`` switches on the optional
    intensity rules.
    """
    keep = list(keep)
    if intensity is not None:
        return _intense_sums(df, lexicon, text_col, keep, key, intensity)
    df, group_cols = _row_key(df, keep, key)
    # The token array is its own column so the shifted copies read it instead
    # of re-running the tokenizer.
    tokenized = df.select(*group_cols, tokens(F.col(text_col)).alias("_toks"))
    exploded = _with_context(tokenized, group_cols, "_toks")
    lex = prepare_lexicon(lexicon)
    # Of tokens without a valence only the first of a text goes on, so that each text keeps a row.
    hits = exploded.join(lex, exploded["_t.tok"] == lex["_lex_token"], "left").where(
        "_lex_units IS NOT NULL OR coalesce(_i, 0) = 0"
    )
    factor = F.when(_negated(), F.lit(int(round(rules.NEGATION_FACTOR * FACTOR_SCALE)))).otherwise(
        F.lit(FACTOR_SCALE)
    )
    scored = aggregate_by(
        hits, group_cols,
        F.coalesce(F.sum(F.col("_lex_units") * factor), F.lit(0).cast("long")).alias("_units"),
    )
    s = F.col("_units").cast("double") / F.lit(float(VALENCE_SCALE * FACTOR_SCALE))
    return scored.select(*keep, s.alias("s"))


def _intense_sums(
    df: DataFrame, lexicon: DataFrame, text_col: str, keep: list[str], key: str | None,
    r: IntensityRules,
) -> DataFrame:
    """Score sums with the intensity rules, in exact integer units.

    A token's adjusted valence is in units of 1e-8; the negation and "but"
    factors are in hundredths, so per-token scores are in units of 1e-12.
    """
    df, group_cols = _row_key(df, keep, key)
    c = sqlexpr.ident(text_col)
    w = rules.NEGATION_WINDOW
    rows = df.selectExpr(
        *[sqlexpr.ident(g) for g in group_cols],
        f"regexp_extract_all({c}, {sqlexpr.lit(TOKEN_PATTERN)}, 0) AS _orig",
        f"least(length({c}) - length(replace({c}, '!', '')), {int(r.max_exclamations)}) AS _bang",
    ).selectExpr(
        *[sqlexpr.ident(g) for g in group_cols], "_orig", "coalesce(_bang, 0) AS _bang",
        "transform(_orig, x -> lower(x)) AS _toks",
        "exists(_orig, x -> upper(x) <> x) AS _mixed",
    ).selectExpr(
        *[sqlexpr.ident(g) for g in group_cols], "_bang", "_mixed", "_orig",
        "coalesce(array_position(_toks, 'but'), 0) AS _but",
        "_toks",
    )
    shifted = [
        f"slice(concat(array_repeat(CAST(NULL AS STRING), {k}), _toks), 1, size(_toks))" for k in range(1, w + 1)
    ]
    idx = "CASE WHEN size(_toks) > 0 THEN sequence(1, size(_toks)) ELSE array() END"
    fields = ["tok", "orig"] + [f"p{k}" for k in range(1, w + 1)] + ["i"]
    types = ", ".join(f"{f}: {'int' if f == 'i' else 'string'}" for f in fields)
    zipped = F.expr(f"arrays_zip(_toks, _orig, {', '.join(shifted)}, {idx})").cast(f"array<struct<{types}>>")
    exploded = rows.select(*group_cols, "_bang", "_mixed", "_but", F.explode_outer(zipped).alias("_t"))
    lex = prepare_lexicon(lexicon)
    hits = exploded.join(lex, exploded["_t.tok"] == lex["_lex_token"], "left")

    up = ", ".join(sqlexpr.lit(b) for b in r.boosters_up) or "NULL"
    down = ", ".join(sqlexpr.lit(b) for b in r.boosters_down) or "NULL"
    boost = " + ".join(
        f"(CASE WHEN _t.p{k} IN ({up}) THEN {round(r.booster * d * VALENCE_SCALE)} "
        f"WHEN _t.p{k} IN ({down}) THEN {-round(r.booster * d * VALENCE_SCALE)} ELSE 0 END)"
        for k, d in zip(range(1, w + 1), r.booster_decay)
    )
    caps = (
        f"(CASE WHEN _mixed AND _t.orig = upper(_t.orig) AND _t.orig <> lower(_t.orig) "
        f"THEN {round(r.caps * VALENCE_SCALE)} ELSE 0 END)"
    )
    adjusted = f"(_lex_units + sign(_lex_units) * ({boost} + {caps}))"
    negation = _negated_sql()
    neg = f"(CASE WHEN {negation} THEN {int(round(rules.NEGATION_FACTOR * FACTOR_SCALE))} ELSE {FACTOR_SCALE} END)"
    but = (
        f"(CASE WHEN _but = 0 OR _t.i = _but THEN {FACTOR_SCALE} "
        f"WHEN _t.i < _but THEN {int(round(r.before_but * FACTOR_SCALE))} "
        f"ELSE {int(round(r.after_but * FACTOR_SCALE))} END)"
    )
    token_units = F.expr(f"CAST({adjusted} AS BIGINT) * {neg} * {but}")
    scored = aggregate_by(
        hits, [*group_cols, "_bang"], F.coalesce(F.sum(token_units), F.lit(0).cast("long")).alias("_units")
    )
    scale = VALENCE_SCALE * FACTOR_SCALE * FACTOR_SCALE
    bang = round(r.exclamation * scale)
    total = F.expr(f"_units + CAST(sign(_units) AS BIGINT) * _bang * {bang}")
    return scored.select(*keep, (total.cast("double") / F.lit(float(scale))).alias("s"))


def label(compound: Column) -> Column:
    """Positive above 0, Negative below 0, Neutral at exactly 0 (and for null)."""
    return (
        F.when(compound > 0, F.lit("Positive"))
        .when(compound < 0, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def sentiment_scores(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id, compound`` for every review row."""
    sums = score_sums(reviews, lexicon, keep=["review_id"])
    return sums.select("review_id", compound_from_sum(F.col("s")).alias("compound"))


def sentiment_labels(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id, compound, response`` for every review row."""
    scores = sentiment_scores(reviews, lexicon)
    return scores.select("review_id", "compound", label(F.col("compound")).alias("response"))


def scored_rows(
    df: DataFrame, lexicon: DataFrame, keep: Sequence[str], text_col: str = "text",
    key: str | None = None, intensity: IntensityRules | None = None,
) -> DataFrame:
    """``keep`` columns plus ``compound`` and ``response`` for each row."""
    sums = score_sums(df, lexicon, text_col=text_col, keep=keep, key=key, intensity=intensity)
    compound = compound_from_sum(F.col("s"))
    return sums.select(*keep, compound.alias("compound"), label(compound).alias("response"))


def review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The labelling job: ``review_id, business_id, response`` per review row."""
    return scored_rows(reviews, lexicon, keep=["review_id", "business_id"]).select(
        "review_id", "business_id", "response"
    )


def feed_order(df: DataFrame) -> list[Column]:
    """Review feed order: review_id (byte order), then date, then text, nulls first."""
    return [F.col("review_id").asc_nulls_first(), F.col("date").asc_nulls_first(),
            F.col("text").asc_nulls_first()]


def _positions(reviews: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Row key, ``keep`` and feed position of each review, and the reviews with that key.

    Texts only break ties in the sort; they are not stored with the positions.
    """
    from dinewise.plans.ordering import with_positions

    keyed, _ = _row_key(reviews, [], None)
    sortable = keyed.select(ROW_KEY, "review_id", "date", "text")
    return with_positions(sortable, feed_order(sortable), "position", keep=[ROW_KEY, *keep]), keyed


def sentiment_spot_check(
    reviews: DataFrame,
    lexicon: DataFrame,
    starts: Sequence[int] = rules.SPOT_CHECK_STARTS,
    rows: int = rules.SPOT_CHECK_ROWS,
) -> DataFrame:
    """Text and label of ``rows`` reviews from each start position in feed order.

    Positions are assigned with a distributed sort that keeps only row keys;
    the selected rows, at most ``rows`` for each start, then fetch their texts
    and are scored.
    """
    positioned, keyed = _positions(reviews, keep=[])
    in_range = None
    start_of = None
    for p in sorted(starts):
        hit = F.col("position").between(p, p + rows - 1)
        in_range = hit if in_range is None else in_range | hit
        start_of = F.when(hit, F.lit(p)) if start_of is None else start_of.when(hit, F.lit(p))
    picked = positioned.where(in_range).withColumn("start", start_of.cast("int"))
    shown = keyed.select(ROW_KEY, "review_id", "text").join(F.broadcast(picked), ROW_KEY)
    labelled = scored_rows(
        shown, lexicon, keep=["start", "position", "review_id", "text"], key="position"
    )
    return labelled.select("start", "position", "review_id", "text", "response")


def sentiment_carry_forward(
    reviews: DataFrame, lexicon: DataFrame, bucket_rows: int = 1 << 20
) -> DataFrame:
    """Labels where a zero score repeats the previous non-zero label in feed order.

    Positions come from a distributed sort; the narrow scored rows are
    checkpointed once and read by the three steps below.  The fill runs within buckets of
    ``bucket_rows`` consecutive positions (a window per bucket); the last label
    of each bucket is then carried across buckets on a table with one row per
    bucket and joined back, so no step sees all rows at once.
    """
    positioned, keyed = _positions(reviews, keep=["review_id"])
    signed = positioned.join(score_sums(keyed, lexicon, keep=[ROW_KEY]), ROW_KEY).select(
        "position",
        "review_id",
        F.when(F.col("s") > 0, F.lit("Positive")).when(F.col("s") < 0, F.lit("Negative")).alias("own"),
        (F.col("position") / F.lit(bucket_rows)).cast("long").alias("_bucket"),
    ).checkpoint(eager=True)
    upto = Window.partitionBy("_bucket").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = signed.withColumn("_local", F.last("own", ignorenulls=True).over(upto))
    tails = signed.where(F.col("own").isNotNull()).groupBy("_bucket").agg(
        F.max_by("own", "position").alias("_tail")
    )
    # The carry into bucket b is the last label of any bucket before b; this
    # table has one row per bucket.
    buckets = signed.select("_bucket").distinct()
    carry_full = (
        buckets.join(tails.select("_bucket", "_tail"), "_bucket", "left")
        .withColumn(
            "_carry",
            F.last("_tail", ignorenulls=True).over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("_bucket", "_carry")
    )
    # One row per bucket of bucket_rows positions; adaptive execution
    # broadcasts it when its measured size allows.
    return filled.join(carry_full, "_bucket", "left").select(
        "position",
        "review_id",
        F.coalesce(F.col("_local"), F.col("_carry")).alias("response"),
    )
