"""Language of a text by rank-order profiles of letter n-grams.

A profile lists the ``PROFILE`` most frequent n-grams of one to three letters,
in order.  A document's own profile is compared with that of each language by
the out-of-place distance: how many ranks each of its n-grams lies away, with
a fixed distance for n-grams the language's profile lacks.  The nearest
language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dinewise.llm.columns import unused_name
from dinewise.llm.samples import labelled_sample
from dinewise.llm.shingles import text_slices

PROFILE = 400
#: Documents of each language that its profile is learned from.
TRAIN_DOCUMENTS = 4000
UNKNOWN = "und"
#: Characters whose n-grams are counted at a time, which bounds the memory for a long text.
COUNTED_AT_ONCE = 1 << 18
_BITS = np.uint64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return points * np.fromiter((not 0xD800 <= p < 0xE000 and chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)


def _added(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several counts of n-grams as one."""
    found, places = np.unique(np.concatenate([grams for grams, _ in counted]), return_inverse=True)
    return found, np.bincount(places, np.concatenate([n for _, n in counted]), len(found)).astype(np.int64)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a lower-case text as numbers, and how often each occurs.

    Everything between two words counts as one gap; an n-gram may begin or end
    with a gap, but has none inside.  Long texts are counted slice by slice.
    """
    points = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    counted = []
    for start in range(0, len(points), COUNTED_AT_ONCE):
        # An n-gram belongs to the slice that it begins in.
        part = points[start : start + COUNTED_AT_ONCE + 2].astype(np.uint64)
        own = part[:COUNTED_AT_ONCE]
        pairs = (part[:-1] << _BITS) | part[1:]
        triples = (pairs[:-1] << _BITS) | part[2:]
        parts = [own[own > 0], pairs[:COUNTED_AT_ONCE], triples[part[1:-1] > 0]]
        counted.append(np.unique(np.concatenate(parts), return_counts=True))
        if len(counted) == 16:
            counted = [_added(counted)]
    return counted[0] if len(counted) == 1 else _added(counted)


def ranked(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent n-grams, most frequent first, ties by number."""
    return found[np.lexsort((found, -counts))[:PROFILE]]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each value of ``lang``, from the whole texts of ``docs`` (``text, lang``).

    The n-grams are counted in Spark; the driver gets ``PROFILE`` of each language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                langs = batch.column("lang").slice(start, len(texts)).to_pylist()
                lower = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
                for lang in set(langs):
                    found, counts = grams("\n".join(t for t, own in zip(lower, langs, strict=True) if own == lang))
                    columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = docs.select("text", "lang").mapInArrow(run, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counted.withColumn("rank", rank).where(F.col("rank") <= PROFILE)
    profiles = defaultdict(list)
    for row in best.orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return {lang: np.array(found, np.int64).view(np.uint64) for lang, found in profiles.items()}


class Profiles:
    """Profiles of several languages, laid out for one lookup per document."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self._known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
        self._ranks = np.full((len(self.languages), len(self._known) + 1), -1)
        for row, lang in enumerate(self.languages):
            self._ranks[row, np.searchsorted(self._known, profiles[lang])] = np.arange(len(profiles[lang]))

    def distances(self, text: str) -> np.ndarray | None:
        """The distance from each language, from 0 to 1; nothing for a text without letters."""
        found, counts = grams(text)
        if not found.any():
            return None
        own = ranked(found, counts)
        places = np.searchsorted(self._known, own)
        places[np.append(self._known, np.uint64(0))[places] != own] = len(self._known)
        ranks = self._ranks[:, places]
        apart = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own))))
        return apart.mean(axis=1) / PROFILE


def identified(
    docs: DataFrame, profiles: dict[str, np.ndarray], lang: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """All columns of ``docs`` and two new ones, named ``lang`` and ``score``.

    The first is the language whose profile is nearest, the first in
    alphabetical order on a tie; the second says how much nearer it is than the
    next language, from 0 to 1, and is 1 where only one language is known.  Null
    texts and texts without letters are ``und`` with score 0, as is everything
    where no language is known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            langs, scores = [], []
            for _, texts in text_slices(batch.column("text")):
                for text in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist():
                    apart = known.distances(text) if profiles else None
                    if apart is None:
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    langs.append(known.languages[int(apart.argmin())])
                    best, second = np.sort(np.append(apart, np.inf))[:2]
                    scores.append(float(1 - best / second) if second > 0 else 0.0)
            columns = [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, lang, score])

    schema = StructType([*docs.schema.fields, StructField(lang, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs`` (``doc_id, text, lang``).

    Rows whose CRC-32 of the id leaves 1 when divided by 3 are held out:
    profiles are learned from a sample of the others that have a language.
    """
    rows = docs.select("doc_id", "text", "lang").withColumn(
        "held_out", F.expr("coalesce(crc32(CAST(doc_id AS string)) % 3 = 1, false)")
    )
    profiles = learn_profiles(labelled_sample(rows.where("NOT held_out"), "lang", "doc_id", TRAIN_DOCUMENTS))
    return identified(rows.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang``) that have a language, with all their columns.

    Texts without any letter are the ones that go, also where ``lang`` names no
    language to learn from.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang") != UNKNOWN)
    profiles = learn_profiles(labelled_sample(labelled, "lang", "doc_id", TRAIN_DOCUMENTS))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = unused_name(docs, "lang_pred"), unused_name(docs, "score")
    return identified(docs, profiles, lang, score).where(F.col(lang) != UNKNOWN).drop(lang, score)
