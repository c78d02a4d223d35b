"""Column functions over free text: tokens, normalised keys, literal replacements.

Functions that take a column name build one SQL expression (see
:mod:`dinewise.functions.sqlexpr`), so long rule lists cost one parse.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinewise.functions import sqlexpr

# A token is a maximal run of letters of any script and apostrophes.  The commonest letters are named, since
# finding a character in a list takes much less time than asking for its Unicode category.
TOKEN_PATTERN = rf"[{ascii_lowercase}'\p{{L}}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens of a text, in text order; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), F.lit(0))


def text_key(c: Column | str) -> Column:
    """Lower-cased text with each run of white space turned into one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))


def replace_all(column: str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal substring replacements to a column, in order; null stays null."""
    return F.expr(sqlexpr.replace_all(sqlexpr.ident(column), pairs))


def contains_any(column: str, words: Iterable[str]) -> Column:
    """True when the column contains any of ``words`` (case-sensitive); null gives null."""
    return F.expr(sqlexpr.contains_any(sqlexpr.ident(column), words))


def first_match(column: str, rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Label of the first (substring, label) rule found in the column, else ``default``.

    A null text matches no rule and gets ``default``.
    """
    return F.expr(sqlexpr.first_match(sqlexpr.ident(column), rules, default))
