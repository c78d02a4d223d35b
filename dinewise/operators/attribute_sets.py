"""Attributes that restaurants offer together more often than chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise import rules
from dinewise.functions.sqlexpr import ident, lit

#: A set counts if one row in so many has it, and at least ``LEAST_ROWS`` rows.
ONE_IN, LEAST_ROWS = 20, 10


def attribute_items(attributes: DataFrame) -> DataFrame:
    """``items``: what each row offers, as ``name=value`` texts.

    A value in single quotes, with or without a ``u`` before them, counts
    without both.  Null, empty and False values give no item.
    """
    items = []
    for name in rules.KEPT_ATTRIBUTES:
        value = f"regexp_replace({ident(name)}, {lit('^u?' + chr(39) + '(.*)' + chr(39) + '$')}, '$1')"
        items.append(f"CASE WHEN {value} NOT IN ('', 'False') THEN concat({lit(name + '=')}, {value}) END")
    return attributes.selectExpr(f"array_compact(array({', '.join(items)})) AS items")


def attribute_combinations(attributes: DataFrame) -> DataFrame:
    """``items, restaurants, share, lift`` for every set of two or more items that enough rows have together.

    ``lift`` says how much more often they occur together than if each were
    offered independently of the others.
    """
    rows = attribute_items(attributes)
    n = rows.count()
    least = max(LEAST_ROWS, -(-n // ONE_IN))
    # Half a row less, so that rounding can't raise the limit.
    found = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(rows).freqItemsets
    found = found.where(F.col("freq") >= least)
    singles = found.where("size(items) = 1").selectExpr("items[0] AS item", "freq").collect()  # at most ONE_IN for each attribute
    shares = F.create_map(*[F.lit(x) for row in singles for x in (row.item, row.freq / n)]) if singles else F.lit(None).cast("map<string,double>")
    share = F.col("freq") / F.lit(max(n, 1))
    chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * shares[item])
    return found.where("size(items) > 1").select(
        F.array_sort("items").alias("items"), F.col("freq").alias("restaurants"), share.alias("share"), (share / chance).alias("lift")
    )
