"""Build wide column expressions as one Spark SQL expression string.

A rule list (42 keywords, 22 sectors, 37 attribute rewrites) would otherwise
become hundreds of small Python-to-JVM calls per query.  Writing the whole
expression as text and parsing it once on the JVM side gives the same plan
with a constant, small planning cost.
"""

from __future__ import annotations

from collections.abc import Iterable


def lit(text: str) -> str:
    """Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """Quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def replace_all(expr: str, pairs: Iterable[tuple[str, str]]) -> str:
    out = expr
    for old, new in pairs:
        out = f"replace({out}, {lit(old)}, {lit(new)})"
    return out


def contains_any(expr: str, words: Iterable[str]) -> str:
    words = list(words)
    if not words:
        return "false"
    return "(" + " OR ".join(f"contains({expr}, {lit(w)})" for w in words) + ")"


def first_match(expr: str, rules: Iterable[tuple[str, str]], default: str) -> str:
    whens = " ".join(f"WHEN contains({expr}, {lit(p)}) THEN {lit(label)}" for p, label in rules)
    if not whens:
        return lit(default)
    return f"CASE {whens} ELSE {lit(default)} END"
