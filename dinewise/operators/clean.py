"""Table cleaners: one narrow projection per raw table, no shuffle.

Each cleaner keeps every input row (repeated rows included) and rewrites
values with built-in column expressions, so it fuses into the scan's
whole-stage code and filters of later steps still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinewise import rules
from dinewise.functions import sqlexpr
from dinewise.sources.tables import carried_key

CLEAN_BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open", "categories",
]
CLEAN_USER_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "useful", "funny", "cool",
    "elite", "average_stars", "fans",
]
TIP_COLUMNS = ["text", "date", "likes", "business_id", "user_id"]


def _fill(column: str, value, dtype: str) -> str:
    fill = sqlexpr.lit(value) if isinstance(value, str) else f"CAST({value!r} AS {dtype})"
    return f"coalesce({sqlexpr.ident(column)}, {fill})"


def recode_state_sql(expr: str, pairs=rules.STATE_RECODES) -> str:
    """Substring recodes of state codes, in order (``36`` gives ``NOESTE``)."""
    return sqlexpr.replace_all(expr, pairs)


def label_open_flag_sql(expr: str, pairs=rules.OPEN_FLAG_RECODES) -> str:
    """0/1 open flag as text: ``close`` / ``open``; null stays null."""
    return sqlexpr.replace_all(f"CAST({expr} AS STRING)", pairs)


def strip_quotes_sql(expr: str) -> str:
    """Remove every double-quote character."""
    return f"translate({expr}, '\"', '')"


def clean_business(
    business: DataFrame,
    fills: dict | None = None,
    state_recodes=rules.STATE_RECODES,
) -> DataFrame:
    """Drop ``neighborhood``, fill missing location fields, recode state,
    label the open flag and strip double quotes from name and address."""
    fills = dict(rules.BUSINESS_FILLS if fills is None else fills)
    types = {f.name: f.dataType.simpleString() for f in business.schema.fields}

    def filled(name: str) -> str:
        if name in fills:
            return _fill(name, fills[name], types[name])
        return sqlexpr.ident(name)

    out = {
        "business_id": "business_id",
        "name": strip_quotes_sql("name"),
        "address": strip_quotes_sql("address"),
        "city": filled("city"),
        "state": recode_state_sql(filled("state"), state_recodes),
        "postal_code": filled("postal_code"),
        "latitude": filled("latitude"),
        "longitude": filled("longitude"),
        "stars": "stars",
        "review_count": "review_count",
        "is_open": label_open_flag_sql("is_open"),
        "categories": "categories",
    }
    return business.selectExpr(*[f"{expr} AS {name}" for name, expr in out.items()])


def clean_tips(tips: DataFrame) -> DataFrame:
    """Missing tip text becomes ''; everything else passes through."""
    return tips.selectExpr(
        "coalesce(text, '') AS text", "date", "likes", "business_id", "user_id", *carried_key(tips)
    )


def clean_hours(hours: DataFrame, placeholder=rules.HOURS_PLACEHOLDER) -> DataFrame:
    """Blank the closed-day placeholder ``None`` in the seven day columns."""
    return hours.selectExpr(
        "business_id",
        *[f"{sqlexpr.replace_all(d, [placeholder])} AS {d}" for d in rules.DAY_COLUMNS],
    )


def split_hours(clean: DataFrame) -> DataFrame:
    """Split each cleaned day into opening and closing texts (14 columns).

    The closing text is null when the day has no ``-`` (a closed day gives
    opening '' and closing null), and a null day gives two nulls.
    """
    cols = ["business_id"]
    for day, prefix in zip(rules.DAY_COLUMNS, rules.DAY_PREFIXES):
        cols.append(f"get(split({day}, '-', -1), 0) AS {prefix}_opening")
        cols.append(f"get(split({day}, '-', -1), 1) AS {prefix}_closing")
    return clean.selectExpr(*cols)


def clean_users(users: DataFrame) -> DataFrame:
    """Default missing names, blank the ``None`` elite placeholder, cut the join
    date to its date part and keep ten columns."""
    name = sqlexpr.replace_all(
        f"coalesce(name, {sqlexpr.lit(rules.USER_NAME_MISSING)})", [rules.USER_NAME_PLACEHOLDER]
    )
    return users.selectExpr(
        "user_id",
        f"{name} AS name",
        "review_count",
        "substring_index(CAST(member_since AS STRING), ' ', 1) AS member_since",
        "useful",
        "funny",
        "cool",
        f"{sqlexpr.replace_all('elite', [rules.ELITE_PLACEHOLDER])} AS elite",
        "average_stars",
        "fans",
    )


def clean_attributes(
    attributes: DataFrame,
    keep=rules.KEPT_ATTRIBUTES,
    placeholder=rules.ATTRIBUTE_PLACEHOLDER,
) -> DataFrame:
    """Keep the restaurant-relevant attributes and turn ``Na`` into ``False``."""
    return attributes.selectExpr(
        "business_id",
        *[f"{sqlexpr.replace_all(sqlexpr.ident(a), [placeholder])} AS {sqlexpr.ident(a)}" for a in keep],
    )
