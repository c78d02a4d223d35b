"""Pseudonyms and quality trees against plain Python versions that take one value at a time."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import numpy as np

from dinewise.llm import boosted_quality, pseudonyms

KEY = "a key for the tests"
DATES = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}


def digest(text: str, key: str = KEY) -> str:
    return hashlib.sha256(f"{key}|{text}".encode()).hexdigest()


def permuted(a: int, b: int, m: int, n: int) -> tuple[int, int]:
    for r in range(1, pseudonyms.ROUNDS + 1):
        size = m if r % 2 else n
        a, b = b, (a + int(digest(f"{r}|{m}|{n}|{b}")[:15], 16) % size) % size
    return a, b


def permuted_digits(digits: str) -> str:
    half = len(digits) // 2
    rest = len(digits) - half
    a, b = permuted(int(digits[:half]), int(digits[half:]), 10**half, 10**rest)
    return f"{a:0{half}}{b:0{rest}}"


def luhn_digit(digits: str) -> str:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += sum(map(int, str(int(digit) * (1 if place % 2 else 2))))
    return str(-total % 10)


def refilled(value: str, digits: str) -> str:
    left = iter(digits)
    return re.sub("[0-9]", lambda _: next(left), value)


def pseudonym(hit: str) -> str:
    digits = re.sub("[^0-9]", "", hit)
    if "@" in hit:
        h = digest(hit.lower())
        return f"user.{h[:12]}@mail{h[12:18]}.example"
    if re.fullmatch("[0-9A-Fa-f]{32,}", hit):
        h = (digest(hit, KEY + "|1") + digest(hit, KEY + "|2"))[: len(hit)]
        return h.upper() if hit == hit.upper() else h
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", hit):
        o = [int(x) for x in hit.split(".")]
        if max(o) > 255:
            return hit
        a, b = permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], 65536, 65536)
        return f"{a // 256}.{a % 256}.{b // 256}.{b % 256}"
    if len(hit) == 10 and len(digits) == 8:
        form = next(form for mark, form in DATES.items() if mark in hit)
        first = dt.date(1900, 1, 1)
        try:
            n = (dt.datetime.strptime(hit, form).date() - first).days
        except ValueError:
            return hit
        if not 0 <= n < 17 * 4297:
            return hit
        a, b = permuted(n // 4297, n % 4297, 17, 4297)
        return (first + dt.timedelta(a * 4297 + b)).strftime(form)
    if re.fullmatch("[0-9]{4}[0-9 -]{9,}", hit):
        if digits[-1] != luhn_digit(digits[:-1]):
            return hit
        made = permuted_digits(digits[:-1])
        return refilled(hit, made + luhn_digit(made))
    return refilled(hit, digits[:-10] + permuted_digits(digits[-10:]))


def invented_value(r: random.Random) -> str:
    """A made-up value that may look like personal data, valid or not."""
    def digits(n):
        return "".join(r.choices("0123456789", k=n))

    card = digits(r.randrange(12, 19))
    card += luhn_digit(card) if r.random() < 0.7 else digits(1)
    return r.choice([
        card,
        " ".join(re.findall("....", card[:16])),
        f"{r.choice(['', '+1 ', '+49-'])}{digits(3)}{r.choice(' .-')}{digits(3)}{r.choice(' .-')}{digits(4)}",
        f"({digits(3)}) {digits(3)}-{digits(4)}",
        ".".join(str(r.randrange(300)) for _ in range(4)),
        f"{r.randrange(1850, 2150)}-{r.randrange(1, 14):02}-{r.randrange(1, 33):02}",
        f"{r.randrange(1, 33):02}.{r.randrange(1, 14):02}.{r.randrange(1890, 2110)}",
        f"{r.randrange(1, 14):02}/{r.randrange(1, 33):02}/{r.randrange(1890, 2110)}",
        f"{r.choice(['Ann', 'bo.b', 'x_1'])}@{r.choice(['mail.example.com', 'Example.org', 'nowhere'])}",
        'key="' + "".join(r.choices(r.choice(["0123456789abcdef", "0123456789ABCDEF"]), k=r.randrange(30, 70))) + '"',
        r.choice(["plain", "é", "7", "\n", "naïve 12"]),
    ])


def test_pseudonyms_equal_a_plain_version(spark):
    r = random.Random(5)
    texts = ["".join(invented_value(r) + r.choice([" ", ", ", "; ", "\n"]) for _ in range(n)) for n in [8] * 200 + [20_000]]
    pattern = re.compile("|".join(pseudonyms.PATTERNS), re.ASCII)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' AS hits", "1 AS made")
    made = pseudonyms.pseudonymised(docs, KEY)
    assert made.columns == [*docs.columns, "n_replaced"]
    rows = {row.doc_id: row for row in made.collect()}
    for number, text in enumerate(texts):
        hits = pattern.findall(text)
        assert rows[number].text == pattern.sub(lambda hit: pseudonym(hit[0]), text)
        assert rows[number].n_replaced == sum(pseudonym(hit) != hit for hit in hits)
        assert (rows[number].hits, rows[number].made) == ("mine", 1)
    assert pseudonyms.pseudonymised(docs.where("false"), KEY).count() == 0


def test_tree_scores_equal_a_walk_from_node_to_node():
    draw = np.random.default_rng(3)
    rows = draw.random((600, len(boosted_quality.FEATURES))).round(1)  # with many ties
    model = boosted_quality.fit(rows, (rows[:, 0] + rows[:, 1] > 1).astype(float))
    for row, score in zip(rows, model.scores(rows), strict=True):
        total = model.start
        for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > limits[node] else 1)
            total += leaves[node - len(features)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_scores_without_documents_or_with_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "Some text.", 7, "x")], "doc_id long, text string, score int, statistics string")
    labels = spark.createDataFrame([(1, 1, "y")], "doc_id long, quality int, text string")
    row, = boosted_quality.quality_scores(docs, labels).collect()
    assert row.doc_id == 1 and 0 <= row.score <= 1
    assert boosted_quality.quality_scores(docs.where("false"), labels).count() == 0
