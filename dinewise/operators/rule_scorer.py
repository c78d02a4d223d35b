"""Sentiment by word list, idioms and five rules, with the labels of the usual rule-based scorer.

A text is split at white space; punctuation around a word goes, but not that
of an emoticon, and single characters are left out.  Each word in the word list
scores its valence, changed by its surroundings:

* degree words among the three words before it ("very", "slightly") move the
  valence away from zero or towards it, less so from further away;
* a word in capitals counts more, unless the whole text is in capitals;
* a negation among the three words before it turns the valence around, and so
  does "least", except in "at least" and "very least"; "never so" and "never
  this" strengthen instead;
* what comes before the first "but" counts half, what comes after it more;
* exclamation and question marks add to the total, whatever its sign.

An idiom scores as one word with its own valence, which the first three rules
leave as it is.  Like the scorer whose labels these are, a word that repeats is
judged by the surroundings of its first occurrence.

Scoring is one pass over the reviews without a shuffle: whole batches of texts
are scored as arrays.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise import rules
from dinewise.operators.sentiment import label

#: Words that the lists may have in all; they go to every task.
MOST_TERMS = 1_000_000
NEVER_SO = (1.0, 1.5, 1.25)
QUESTION_WEIGHT, MANY_QUESTIONS = 0.18, 0.96


@dataclass
class Lists:
    """The scorer's word lists, all in lower case."""

    valences: dict[str, float]
    degrees: dict[str, float] = field(default_factory=dict)
    negations: frozenset[str] = frozenset()
    idioms: dict[str, float] = field(default_factory=dict)

    @classmethod
    def read(cls, lexicon: DataFrame, terms: DataFrame) -> Lists:
        """From ``token, valence`` and ``term, role, weight``; refuses lists of more than ``MOST_TERMS`` rows."""
        words, roles = lexicon.limit(MOST_TERMS + 1).collect(), terms.limit(MOST_TERMS + 1).collect()
        if max(len(words), len(roles)) > MOST_TERMS:
            raise ValueError(f"a word list has more than {MOST_TERMS} rows")
        by_role = {role: {r.term: r.weight for r in roles if r.role == role} for role in ("booster", "negation", "idiom")}
        return cls({r.token: r.valence for r in words}, by_role["booster"], frozenset(by_role["negation"]), by_role["idiom"])


class _Words:
    """The words of a batch of texts as numbers, with what the lists say about each distinct one."""

    def __init__(self, texts: pa.Array, lists: Lists):
        split = pc.utf8_split_whitespace(texts)
        raw = split.flatten().dictionary_encode()
        bare = pc.utf8_trim(raw.dictionary, characters=string.punctuation)
        distinct = pc.if_else(pc.greater(pc.utf8_length(bare), 1), bare, raw.dictionary)
        row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        kept = pc.greater(pc.utf8_length(distinct), 1).to_numpy(zero_copy_only=False)
        codes = raw.indices.to_numpy(zero_copy_only=False)
        self.row, codes = (x[kept[codes]] for x in (row, codes)) if len(codes) else (row, codes)
        written, lower = distinct.to_pylist(), pc.utf8_lower(distinct).to_pylist()
        numbers: dict[str, int] = {}
        self.word = np.array([numbers.setdefault(word, len(numbers)) for word in lower], np.int64)[codes]
        self.numbers = numbers
        self.written = np.array([numbers.setdefault(word, len(numbers)) for word in written], np.int64)[codes]
        self.capital = np.array([word.isupper() for word in written], bool)[codes]
        known = list(numbers)
        listed = np.array([word in lists.valences for word in known], bool)
        degree = np.array([lists.degrees.get(word, 0.0) for word in known])
        negation = np.array([word in lists.negations or "n't" in word for word in known], bool)
        self.valence = np.array([0.0 if word in lists.degrees else lists.valences.get(word, 0.0) for word in known])[self.word]
        # A listed word speaks for itself and doesn't change the words after it.
        self.degree, self.negation = (degree * ~listed)[self.word], (negation & ~listed)[self.word]

    def are(self, *words: str) -> np.ndarray:
        """Which words are one of ``words``."""
        return np.isin(self.word, [self.numbers.get(word, -1) for word in words])

    def before(self, values: np.ndarray, distance: int) -> np.ndarray:
        """``values`` of the word ``distance`` places before each word; zero or false where the text has none."""
        moved = np.zeros_like(values)
        moved[distance:] = values[:-distance] * (self.row[distance:] == self.row[:-distance])
        return moved


def _in_context(words: _Words, rows: int) -> np.ndarray:
    """The valence of every word as its surroundings change it."""
    count = np.bincount(words.row, minlength=rows)
    capitals = np.bincount(words.row, words.capital, rows)
    shouted = words.capital & ((capitals > 0) & (capitals < count))[words.row]
    value, scores = words.valence.copy(), words.valence != 0
    value += np.sign(value) * shouted * rules.CAPS_WEIGHT
    never, so = words.are("never"), words.are("so", "this")
    for distance, decay in enumerate(rules.BOOSTER_DECAY, 1):
        degree = words.before(words.degree, distance)
        degree = degree * np.sign(value) + np.sign(value) * (degree != 0) * words.before(shouted, distance) * rules.CAPS_WEIGHT
        value += degree * decay
        stressed = words.before(never, distance) & (words.before(so, 1) | (words.before(so, 2) if distance == 3 else False))
        stressed &= distance > 1
        turned = words.before(words.negation, distance) & ~stressed
        value *= np.where(stressed, NEVER_SO[distance - 1], np.where(turned, rules.NEGATION_FACTOR, 1.0))
    value *= np.where(words.before(words.are("least"), 1) & ~words.before(words.are("at", "very"), 2), rules.NEGATION_FACTOR, 1.0)
    return value * scores


def _with_idioms(words: _Words, value: np.ndarray, idioms: dict[str, float]) -> np.ndarray:
    """``value`` with each idiom's valence at its first word and none at its others; longer idioms go first."""
    taken = np.zeros(len(value), bool)
    for idiom, valence in sorted(idioms.items(), key=lambda item: (-len(item[0].split()), item[0])):
        parts = [words.numbers.get(part, -1) for part in idiom.split()]
        size = len(parts)
        if -1 in parts or len(value) < size:
            continue
        starts = np.flatnonzero(words.word[: len(value) - size + 1] == parts[0])
        for place, part in enumerate(parts):
            starts = starts[(words.word[starts + place] == part) & (words.row[starts + place] == words.row[starts])]
        for start in starts.tolist():
            if not taken[start : start + size].any():
                taken[start : start + size] = True
                value[start : start + size] = 0
                value[start] = valence
    return value


def compound_scores(texts: pa.Array, lists: Lists) -> np.ndarray:
    """The score of each text, between -1 and 1 and rounded to four places; 0 for null and empty texts."""
    texts, rows = pc.fill_null(texts, ""), len(texts)
    words = _Words(texts, lists)
    total = np.zeros(rows)
    if len(words.row):
        value = _in_context(words, rows)
        repeats = words.row * len(words.numbers) + words.written
        _, first, places = np.unique(repeats, return_index=True, return_inverse=True)
        value = _with_idioms(words, value[first[places]], lists.idioms)
        order = np.arange(len(value))
        but = np.full(rows, len(value))
        np.minimum.at(but, words.row[words.are("but")], order[words.are("but")])
        turn = but[words.row]
        weight = np.where(order < turn, rules.BEFORE_BUT, np.where(order > turn, rules.AFTER_BUT, 1.0))
        total = np.bincount(words.row, value * np.where(turn < len(value), weight, 1.0), rows)
    marks, questions = (pc.count_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in "!?")
    stress = np.minimum(marks, rules.MAX_EXCLAMATIONS) * rules.EXCLAMATION_WEIGHT
    stress += np.where(questions > 3, MANY_QUESTIONS, np.where(questions > 1, questions * QUESTION_WEIGHT, 0.0))
    total = np.where(np.abs(total) < 1e-9, 0.0, total)  # what cancels out is neutral
    total += np.sign(total) * stress
    return np.round(total / np.sqrt(total * total + rules.COMPOUND_ALPHA), 4)


def scored_reviews(reviews: DataFrame, lexicon: DataFrame, terms: DataFrame) -> DataFrame:
    """``review_id, business_id, compound, response`` for every row of ``reviews``.

    ``response`` is Positive above 0, Negative below and Neutral at exactly 0,
    as it is for null and empty texts.  Repeated rows are scored one by one.
    ``lexicon`` has ``token, valence``; ``terms`` has ``term, role, weight`` with
    the roles booster, negation and idiom.
    """
    lists = Lists.read(lexicon, terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("review_id"), batch.column("business_id"), pa.array(compound_scores(batch.column("text"), lists))]
            yield pa.RecordBatch.from_arrays(columns, names=["review_id", "business_id", "compound"])

    rows = reviews.select("review_id", "business_id", "text")
    found = rows.mapInArrow(run, "review_id string, business_id string, compound double")
    return found.withColumn("response", label(F.col("compound")))
