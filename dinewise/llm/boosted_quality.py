"""Quality score of a text: histogram gradient-boosted trees over document statistics.

Statistics are computed for every document in Spark.  The trees are fitted on
the statistics of a bounded sample of labelled documents, a table of a few
megabytes, and kept as flat arrays that numpy walks for a batch at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.samples import labelled_sample
from dinewise.llm.shingles import text_slices
from dinewise.session import ensure_checkpoint_dir

#: Labelled documents of each class that the trees are fitted on.
TRAIN_DOCUMENTS = 10_000
TREES, DEPTH, BINS = 80, 4, 64
RATE, LEAST_WEIGHT, SHRINK = 0.15, 5.0, 1.0
ACCEPTED = 0.7
FEATURES = (
    "characters", "words", "word_length", "distinct_words", "top_word", "lines", "line_length", "distinct_lines",
    "upper_case", "digits", "stops", "marks", "symbols", "bare_symbols", "other_characters", "most_repeated_symbol",
)
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[]^_`{|}~\\", np.uint8)


def statistics(text: str) -> list[float]:
    """The ``FEATURES`` of a text: its size, and shares of its bytes, letters, words or lines."""
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    words, lines = Counter(text.split()), [line for line in text.split("\n") if line.strip()]
    size, n_words, n_lines = max(data.sum(), 1), max(words.total(), 1), max(len(lines), 1)
    upper, symbols = data[65:91].sum(), data[_SYMBOLS]
    bare = sum(n for word, n in words.items() if len(word) == 1 and not word.isalnum())
    return [
        np.log1p(len(text)), np.log1p(words.total()), len(text) / n_words, len(words) / n_words**0.8,
        max(words.values(), default=0) / n_words, np.log1p(len(lines)), n_words / n_lines, len(set(lines)) / n_lines,
        upper / max(upper + data[97:123].sum(), 1), data[48:58].sum() / size, data[46] / n_words,
        (data[33] + data[63]) / n_words, symbols.sum() / size, bare / n_words, data[128:].sum() / size,
        symbols.max() / size,
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                rows = [statistics(text) for text in pc.fill_null(texts, "").to_pylist()]
                ids = batch.column("doc_id").slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass
class Trees:
    """Complete binary trees as arrays: node i has the children 2i + 1 and 2i + 2."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _best_splits(bins: np.ndarray, node: np.ndarray, slope: np.ndarray, weight: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and last left bin that gain most; a node that gains nothing sends all rows left."""
    gains = np.zeros((bins.shape[1], nodes, BINS))
    for feature in range(bins.shape[1]):
        cell = node * BINS + bins[:, feature]
        g, h = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS) for x in (slope, weight))
        left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
        right_g, right_h = left_g[:, -1:] - left_g, left_h[:, -1:] - left_h
        gain = left_g**2 / (left_h + SHRINK) + right_g**2 / (right_h + SHRINK) - left_g[:, -1:] ** 2 / (left_h[:, -1:] + SHRINK)
        gains[feature] = np.where((left_h >= LEAST_WEIGHT) & (right_h >= LEAST_WEIGHT), gain, 0)
    flat = gains.transpose(1, 0, 2).reshape(nodes, -1)
    best = flat.argmax(axis=1)
    none = flat[np.arange(nodes), best] <= 0
    return np.where(none, 0, best // BINS), np.where(none, BINS - 1, best % BINS)


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the log-odds of label 1; statistics are put into ``BINS`` bins by quantile."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(float(np.log(share / (1 - share))), *(np.empty((0, 0), kind) for kind in (np.int64, float, float)))
    if len(np.unique(labels)) < 2:
        return model
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T, strict=True)], axis=1)
    cuts = np.concatenate([cuts, np.full((len(cuts), 1), np.inf)], axis=1)
    total, made = np.full(len(rows), model.start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node, features, limits = np.zeros(len(rows), np.int64), [], []
        for level in range(DEPTH):
            feature, last = _best_splits(bins, node, slope, weight, 2**level)
            features.append(feature)
            limits.append(cuts[feature, last])
            node = 2 * node + (bins[np.arange(len(rows)), feature[node]] > last[node])
        sums = (np.bincount(node, x, 2**DEPTH) for x in (slope, weight))
        leaves = RATE * next(sums) / (next(sums) + SHRINK)
        total += leaves[node]
        made.append((np.concatenate(features), np.concatenate(limits), leaves))
    return Trees(model.start, *(np.stack(x) for x in zip(*made, strict=True)))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id, quality`` with 1 for good documents.  Rows whose
    CRC-32 of the id leaves 2 when divided by 4 are held out; the trees learn
    from a sample of the other labelled ones.  ``score`` is the probability of
    label 1, for empty and null texts too, and ``predicted`` is 1 from
    ``ACCEPTED`` on.  Without labels every score is 0.5.  Null ids are scored and
    never held out.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"
    rows = measured(docs).checkpoint(eager=True)
    known = labelled_sample(labels.select("doc_id", "quality").where(f"NOT {held_out}"), "quality", "doc_id", TRAIN_DOCUMENTS)
    sample = rows.join(known, "doc_id").select("statistics", "quality").toPandas()  # at most twice TRAIN_DOCUMENTS rows
    model = fit(np.array(sample["statistics"].tolist(), float).reshape(-1, len(FEATURES)), sample["quality"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], names=["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double").selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", f"IF(score >= {ACCEPTED}, 1, 0) AS predicted"
    )
