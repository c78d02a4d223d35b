"""Pseudonyms for personal data in texts: keyed permutations that keep each value's format.

Card numbers, phone numbers, IP addresses and dates are found by pattern,
validated (Luhn check digit, octet range, real calendar date) and replaced by
another valid value of the same format.  The replacement is a Feistel
permutation under a secret key, so equal values get equal pseudonyms in every
document, different values never share one, and the holder of the key can undo
it.  E-mail addresses and credentials have no number to permute; they get a
keyed digest in the same form.

Everything is built from SQL expressions and runs row by row in the JVM: no
shuffle, no Python.  The key appears in the query plan, so keep plans and
event logs as private as the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.columns import unused_name

ROUNDS = 8
#: Dates from 1900-01-01 to 2099-12-31 are permuted: 73,049 = 17 * 4,297 days.
_FIRST_DAY, _DAY_SIDES = "1900-01-01", (17, 4297)

#: What to look for in a text. Every value holds a digit or an @.
PATTERNS = (
    r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",  # e-mail address
    r"(?<=[\"'=: ])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",  # credential
    r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d)",  # card number
    r"(?<![\w.(+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)",  # phone number
    r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)",  # IP address
    r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)",  # date
)
#: Date formats by what separates their parts.
_DATE_FORMATS = (("____-__-__", "yyyy-MM-dd"), ("__.__.____", "dd.MM.yyyy"), ("__/__/____", "MM/dd/yyyy"))


def literal(text: str) -> str:
    """``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(value: str, key: str) -> str:
    """SQL: 64 hexadecimal digits that depend on the key and a string expression."""
    return f"sha2(concat({literal(key + '|')}, {value}), 256)"


def _with(name: str, value: str, result: str) -> str:
    """SQL for ``result`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def feistel(left: str, right: str, left_size: str, right_size: str, key: str, undo: bool = False) -> str:
    """SQL for a keyed permutation of the pairs of numbers below (left_size, right_size).

    The arguments are SQL expressions; the result is a struct whose fields
    ``a`` and ``b`` hold the new pair.  Each round adds a keyed digest of one
    half to the other, modulo its size, and swaps them; ``undo`` runs the
    rounds backwards.
    """
    known, other, sign = ("s.a", "s.b", "-") if undo else ("s.b", "s.a", "+")
    size = "IF(r % 2 = 1, s.m, s.n)"
    digest = _digest(f"concat_ws('|', r, s.m, s.n, {known})", key)
    moved = f"pmod({other} {sign} CAST(conv(left({digest}, 15), 16, 10) AS bigint) % {size}, {size})"
    first, second = (moved, "s.a") if undo else ("s.b", moved)
    start = ", ".join(
        f"'{name}', CAST({value} AS bigint)"
        for name, value in zip("abmn", (left, right, left_size, right_size), strict=True)
    )
    rounds = f"sequence({ROUNDS}, 1, -1)" if undo else f"sequence(1, {ROUNDS})"
    return f"aggregate({rounds}, named_struct({start}), (s, r) -> named_struct('a', {first}, 'b', {second}, 'm', s.m, 'n', s.n))"


def permuted_digits(digits: str, key: str, undo: bool = False) -> str:
    """SQL for a keyed permutation of the digit strings of one length, from 2 to 36 digits."""
    half = f"(length({digits}) div 2)"
    rest = f"(length({digits}) - {half})"
    pair = feistel(
        f"left({digits}, {half})", f"right({digits}, {rest})", f"pow(10, {half})", f"pow(10, {rest})", key, undo
    )
    return _with("halves", pair, f"concat(lpad(halves.a, {half}, '0'), lpad(halves.b, {rest}, '0'))")


def luhn_digit(digits: str) -> str:
    """SQL for the check digit that completes a string of digits."""
    doubled = f"(CAST(substring({digits}, -j, 1) AS int) * IF(j % 2 = 1, 2, 1))"
    total = f"aggregate(sequence(1, length({digits})), 0, (t, j) -> t + {doubled} - IF({doubled} > 9, 9, 0))"
    return f"CAST(pmod(-{total}, 10) AS string)"


def _refilled(value: str, digits: str) -> str:
    """SQL for ``value`` with its digits replaced in order by those of ``digits``."""
    return (
        f"array_join(zip_with(split({value}, '[0-9]', -1), regexp_extract_all({digits}, '[0-9]', 0), "
        "(x, y) -> concat(x, coalesce(y, ''))), '')"
    )


def _card(hit: str, key: str, undo: bool) -> str:
    body = "left(d, length(d) - 1)"
    made = _with("q", permuted_digits(body, key, undo), f"concat(q, {luhn_digit('q')})")
    valid = f"right(d, 1) = {luhn_digit(body)}"
    return _with("d", f"regexp_replace({hit}, '[^0-9]', '')", f"IF({valid}, {_refilled(hit, made)}, {hit})")


def _phone(hit: str, key: str, undo: bool) -> str:
    made = f"concat(left(d, length(d) - 10), {permuted_digits('right(d, 10)', key, undo)})"
    return _with("d", f"regexp_replace({hit}, '[^0-9]', '')", _refilled(hit, made))


def _ip(hit: str, key: str, undo: bool) -> str:
    pair = feistel("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536", "65536", key, undo)
    made = _with("p", pair, "concat_ws('.', p.a div 256, p.a % 256, p.b div 256, p.b % 256)")
    octets = f"transform(split({hit}, '[.]'), x -> CAST(x AS int))"
    return _with("o", octets, f"IF(array_max(o) < 256, {made}, {hit})")


def _date(hit: str, key: str, undo: bool) -> str:
    rows, columns = _DAY_SIDES
    pair = feistel(f"n div {columns}", f"n % {columns}", str(rows), str(columns), key, undo)
    day = _with("p", pair, f"date_add(DATE'{_FIRST_DAY}', CAST(p.a * {columns} + p.b AS int))")
    cases = " ".join(
        f"WHEN {hit} LIKE '{shape}' THEN "
        + _with(
            "n",
            f"datediff(CAST(try_to_timestamp({hit}, '{form}') AS date), DATE'{_FIRST_DAY}')",
            f"IF(n BETWEEN 0 AND {rows * columns - 1}, date_format({day}, '{form}'), {hit})",
        )
        for shape, form in _DATE_FORMATS
    )
    return f"CASE {cases} ELSE {hit} END"


def _email(hit: str, key: str) -> str:
    digest = _digest(f"lower({hit})", key)
    return _with("h", digest, "concat('user.', left(h, 12), '@mail', substring(h, 13, 6), '.example')")


def _credential(hit: str, key: str) -> str:
    digest = f"concat({_digest(hit, key + '|1')}, {_digest(hit, key + '|2')})"
    return _with("h", digest, f"left(IF({hit} = upper({hit}), upper(h), h), length({hit}))")


def pseudonym(hit: str, key: str, undo: bool = False) -> str:
    """SQL for the pseudonym of a found value; a value that fails validation stays as it is.

    ``undo`` gives back the numbers and dates that have pseudonyms.  E-mail
    addresses and credentials can't be given back and stay.
    """
    return (
        f"CASE WHEN {hit} LIKE '%@%' THEN {hit if undo else _email(hit, key)} "
        f"WHEN {hit} RLIKE '^[0-9A-Fa-f]{{32,}}$' THEN {hit if undo else _credential(hit, key)} "
        f"WHEN {hit} RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN {_ip(hit, key, undo)} "
        f"WHEN {hit} RLIKE '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}[./][0-9]{{2}}[./][0-9]{{4}})$' "
        f"THEN {_date(hit, key, undo)} "
        f"WHEN {hit} RLIKE '^[0-9]{{4}}[0-9 -]{{9,}}$' THEN {_card(hit, key, undo)} "
        f"ELSE {_phone(hit, key, undo)} END"
    )


def pseudonymised(docs: DataFrame, key: str, count: str = "n_replaced", undo: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a new column ``count``: how many values in each text.

    All other columns stay.  Null and empty texts stay as they are with a count
    of 0; a text without personal data comes back unchanged, byte for byte.
    Rows are handled one by one, so repeated rows and ids need no rule.
    """
    pattern = literal("|".join(PATTERNS))
    hits, made = unused_name(docs, "hits"), unused_name(docs, "made")
    found = docs.withColumn(hits, F.expr(f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {pattern}, 0), array())"))
    found = found.withColumn(made, F.expr(f"transform(`{hits}`, hit -> {pseudonym('hit', key, undo)})"))
    text = (
        f"IF(size(`{hits}`) > 0, array_join(zip_with(split(text, {pattern}, -1), `{made}`, "
        "(gap, new) -> concat(gap, coalesce(new, ''))), ''), text)"
    )
    changed = f"CAST(size(filter(zip_with(`{hits}`, `{made}`, (x, y) -> x != y), x -> x)) AS bigint)"
    return found.withColumns({"text": F.expr(text), count: F.expr(changed)}).drop(hits, made)
