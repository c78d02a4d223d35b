"""Packs tokenised documents into fixed-length training sequences with little padding.

Method: the cutting-stock problem, solved by column generation.
    1. Each document becomes token ids; what exceeds a sequence is cut off in
       full-length pieces, and one remainder stays.
    2. Pieces are counted by length class, ``LENGTH_STEP`` tokens wide.  This
       histogram, at most a few hundred rows however many documents there are,
       is all that the driver gets.
    3. A linear program over *patterns* (how many pieces of each class share a
       sequence) finds how often to use each pattern.  Patterns are generated
       on demand: a knapsack dynamic program looks for the one that the current
       prices make most worthwhile, until none improves the solution.
    4. The uses are rounded down, and the few pieces left over fill patterns
       greedily.
    5. Pieces are ranked within their class by a distributed sort; the rank
       alone says which use of which pattern a piece belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinewise.llm.shingles import text_slices
from dinewise.llm.tokens import checksum, tokenizer_path, word_encoder
from dinewise.plans.ordering import with_positions
from dinewise.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
LENGTH_STEP = 8
#: Patterns generated at most; the solution is valid, only less tight, if it stops there.
MOST_PATTERNS = 4000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each with ``end_id`` after it, cut into pieces of at most ``capacity`` ids.

    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends, rows = np.cumsum(counts), []
                for row, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
                    own = np.append(ids[end - count : end], np.uint32(end_id))
                    for start in range(0, count + 1, capacity):
                        part = own[start : start + capacity]
                        rows.append((first + row, start, len(part), checksum(part), count + 1, part.astype("<u4").tobytes() if with_ids else None))
                place, *numbers, data = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(place, pa.int64())), *(pa.array(x, pa.int64()) for x in numbers)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(data, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return rows.mapInArrow(run, _PIECE + (", ids binary" if with_ids else ""))


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits: its value and how many of each item it has."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        value[room] = value[room - 1]
        if fits:
            totals = value[room - sizes[:fits]] + prices[:fits]
            best = int(totals.argmax())
            if totals[best] > value[room]:
                value[room], taken[room] = totals[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return value[capacity], pattern


def _greedy_patterns(left: np.ndarray, sizes: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Patterns for what is left, each filled with the largest pieces that fit."""
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for item in range(len(sizes) - 1, -1, -1):
            pattern[item] = min(left[item], room // sizes[item])
            room -= pattern[item] * sizes[item]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        left = left - times * pattern
        yield times, pattern


def patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces of each size) of patterns that hold ``demand`` pieces of the ascending ``sizes``.

    Solves the linear program by the revised simplex method with generated
    columns, then rounds.
    """
    if not len(sizes):
        return []
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    uses = inverse @ demand
    for _ in range(MOST_PATTERNS):
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-3:
            break
        change = inverse @ pattern
        ratios = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaves = int(ratios.argmin())
        columns[:, leaves] = pattern
        inverse[leaves] /= change[leaves]
        others = np.arange(len(uses)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
        uses = np.maximum(inverse @ demand, 0)
    whole = np.floor(uses + 1e-6).astype(np.int64)
    chosen = [(int(n), columns[:, i].astype(np.int64)) for i, n in enumerate(whole) if n]
    left = demand - sum((n * pattern for n, pattern in chosen), np.zeros(len(sizes), np.int64))
    return chosen + list(_greedy_patterns(np.maximum(left, 0), sizes, capacity))


def packed(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` is the piece's first id within its document, ``offset`` its place
    in the sequence, gapless from 0.  Every id of every row of ``docs``
    (``doc_id, text``) lies in exactly one piece.  Null and empty texts are
    documents of one id, ``end_id``.  Rows that repeat a doc_id are packed one
    by one, and null ids stay null.  Other columns of ``docs`` are ignored.
    ``path`` names a tokenizer file for ``word_encoder``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # A distributed sort reads its input twice; the texts are encoded once.
    cut = pieces(docs, path or tokenizer_path(), capacity, end_id).checkpoint(eager=True)
    size = F.ceil(F.col("length") / LENGTH_STEP).cast("int")
    ranked = with_positions(cut.withColumn("size", size), [F.col("size"), F.col("doc_id"), F.col("start")], "rank")
    ranked = ranked.checkpoint(eager=True)
    counts = ranked.groupBy("size").agg(F.count(F.lit(1)).alias("n")).orderBy("size").collect()  # one row a length class
    sizes, demand = (np.array([row[i] for row in counts], np.int64) for i in (0, 1))
    slots, sequence, used = [], 0, np.cumsum(demand) - demand
    for times, pattern in patterns(demand, sizes, capacity // LENGTH_STEP):
        for item in np.flatnonzero(pattern):
            slots.append((int(sizes[item]), int(used[item]), int(pattern[item]), sequence, times))
            used[item] += times * pattern[item]
        sequence += times
    table = docs.sparkSession.createDataFrame(slots, "size int, first long, each long, sequence long, times long")
    # A few rows for each length class, whatever the number of documents.
    placed = ranked.join(F.broadcast(table), "size").where("rank >= first AND rank < first + each * times")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    before = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def sequences(docs: DataFrame, placed: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, pad_id: int = 0) -> DataFrame:
    """``sequence_id, ids``: the training sequences that ``placed``, the result of ``packed``, describes.

    ``docs`` must hold each doc_id once.  ``ids`` has ``capacity`` ids as
    little-endian unsigned 32-bit integers, ``pad_id`` after the last piece.
    """
    data = pieces(docs, path or tokenizer_path(), capacity, end_id, with_ids=True).select("doc_id", "start", "ids")
    parts = placed.join(data, ["doc_id", "start"]).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    joined = F.expr("aggregate(parts.ids, X'', (all, part) -> concat(all, part))")
    padding = F.lit(bytearray(np.full(capacity, pad_id, "<u4").tobytes()))
    return parts.select("sequence_id", F.substring(F.concat(joined, padding), 1, 4 * capacity).alias("ids"))
