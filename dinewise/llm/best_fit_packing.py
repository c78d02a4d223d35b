"""Packs whole documents into as few token sequences as possible, by best fit and local search.

Method
    1. Each document becomes token ids.  Only what exceeds a sequence is cut
       off, in full-length pieces that are sequences of their own.
    2. The other pieces are ranked by length and dealt to groups of bounded
       size, so that all groups hold the same mixture.  Within a group each
       piece, the longest first, joins the sequence that it fills best.
    3. Local search takes the underfull sequences, the fullest first, and
       exchanges pieces with emptier ones: one for one, two for one, or one that
       just moves.  Each exchange fills the fuller sequence further and so
       raises the sum of squared fills, until the emptiest run out of pieces.
    4. The pieces of sequences that are still underfull are dealt to fewer, new
       groups and packed again.

Only lengths matter to the search, so it works on how many pieces of each length
a sequence has; pieces of equal length are interchangeable.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.shingles import text_slices
from dinewise.llm.tokens import BYTE_TOKENIZER, byte_encoder, checksum, tokenizer_path
from dinewise.plans.ordering import with_positions
from dinewise.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces that one search looks at together, on average.
GROUP_PIECES = 8192
#: How often pieces are dealt at most.
ROUNDS = 5
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents' token ids, each with ``end_id`` after it, in pieces of ``capacity`` ids; the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends, rows = np.cumsum(counts), []
                for row, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True), first):
                    own = np.append(ids[end - count : end], np.uint32(end_id))
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for number, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((row, number, start, stop - start, checksum(own[start:stop])))
                place, number, *others = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                columns = [batch.column("doc_id").take(place), number.cast(pa.int32()), *others]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, _PIECE)


def best_fit(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Places of ``sizes`` that share a sequence: each size, largest first, goes where it leaves the least room."""
    found: list[list[int]] = []
    by_room = defaultdict(list)
    rooms = 0  # bit r is set where a sequence has room for r more
    for place in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[place]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(found)
            found.append([])
        found[sequence].append(place)
        if room > size:
            by_room[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return found


class Offers:
    """What sequences could give away: single pieces and pairs of pieces, by their total length."""

    def __init__(self, capacity: int):
        self._by_total: list[dict] = [{} for _ in range(capacity + 1)]
        self._some = np.zeros(capacity + 1, bool)

    @staticmethod
    def of(sequence: Counter) -> Iterator[tuple[int, tuple[int, ...]]]:
        """(total length, lengths) of every single piece and pair."""
        lengths = sorted(sequence)
        for i, a in enumerate(lengths):
            yield a, (a,)
            for b in lengths[i + (sequence[a] == 1) :]:
                yield a + b, (a, b)

    def add(self, number: int, sequence: Counter) -> None:
        for total, lengths in self.of(sequence):
            self._by_total[total][number, lengths] = True
            self._some[total] = True

    def remove(self, number: int, sequence: Counter) -> None:
        for total, lengths in self.of(sequence):
            del self._by_total[total][number, lengths]
            self._some[total] = bool(self._by_total[total])

    def largest_up_to(self) -> np.ndarray:
        """For every length, the largest total on offer that doesn't exceed it; 0 where there is none."""
        return np.maximum.accumulate(np.where(self._some, np.arange(len(self._some)), 0))

    def take(self, total: int, single: bool) -> tuple[int, tuple[int, ...]] | None:
        """A sequence and its pieces of that total, from the first that offered one."""
        return next((offer for offer in self._by_total[total] if not single or len(offer[1]) == 1), None)


def exchanged(sequences: list[Counter], capacity: int) -> list[Counter]:
    """``sequences`` after local search: the same pieces, in no more sequences than before."""
    while True:
        fills = [sum(length * n for length, n in s.items()) for s in sequences]
        order = sorted((i for i, fill in enumerate(fills) if fill < capacity), key=lambda i: fills[i])
        offers = Offers(capacity)
        for i in order:
            offers.add(i, sequences[i])
        for i in reversed(order):
            own = sequences[i]
            if not own:
                continue
            offers.remove(i, own)
            room = capacity - sum(length * n for length, n in own.items())
            while room:
                reach = offers.largest_up_to()
                given = [(0, ()), *Offers.of(own)]
                totals = np.array([total for total, _ in given])
                gains = reach[totals + room] - totals
                swap = None
                for best in np.argsort(-gains, kind="stable"):
                    if gains[best] <= 0:
                        break
                    # At most one side gives two pieces.
                    swap = offers.take(int(totals[best] + gains[best]), single=len(given[best][1]) == 2)
                    if swap:
                        break
                if not swap:
                    break
                other, taken = swap
                offers.remove(other, sequences[other])
                for side, gives, gets in ((other, taken, given[best][1]), (i, given[best][1], taken)):
                    sequences[side] = sequences[side] - Counter(gives) + Counter(gets)
                offers.add(other, sequences[other])
                own, room = sequences[i], room - int(gains[best])
        left = [s for s in sequences if s]
        if len(left) == len(sequences):
            return left
        sequences = left


def _searched(capacity: int, rows: pa.Table) -> pa.Table:
    """The pieces of one group with ``sequence_id``, ``offset`` and ``fill`` set anew."""
    rows = rows.sort_by("piece_id")
    ids, lengths = (rows.column(c).to_numpy() for c in ("piece_id", "length"))
    by_length = defaultdict(list)
    for place, length in enumerate(lengths.tolist()):
        by_length[length].append(place)
    sequences = [Counter(lengths[places].tolist()) for places in best_fit(lengths.tolist(), capacity)]
    sequence_id, offset, fill = (np.empty(len(ids), np.int64) for _ in range(3))
    for sequence in exchanged(sequences, capacity):
        own = [by_length[length].pop() for length in sequence.elements()]
        ends = np.cumsum(lengths[own])
        sequence_id[own], offset[own], fill[own] = ids[own].min(), ends - lengths[own], ends[-1]
    for name, values in (("sequence_id", sequence_id), ("offset", offset), ("fill", fill)):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
    return rows


def packed(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where each document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every token id of every row of ``docs`` (``doc_id, text``) lies in exactly
    one piece, and every piece in one sequence of at most ``capacity`` ids,
    where it begins at ``offset``, gapless from 0.  Only documents longer than a
    sequence have several pieces.  Null and empty texts are documents of one id,
    ``end_id``.  Rows that repeat a doc_id are packed one by one, and null ids
    stay null.  Other columns are ignored.  ``path`` names a tokenizer file for
    ``byte_encoder``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, path or tokenizer_path(BYTE_TOKENIZER), capacity, end_id).checkpoint(eager=True)
    # The checkpoint fixes the order of rows, and with it these numbers.
    rows = cut.withColumn("piece_id", F.monotonically_increasing_id()).selectExpr(
        "*", "piece_id AS sequence_id", "0L AS offset", "length AS fill"
    )
    done, waiting = [rows.where(F.col("fill") == capacity)], rows.where(F.col("fill") < capacity)
    for _ in range(ROUNDS):
        groups = -(-waiting.count() // GROUP_PIECES)
        if not groups:
            break
        ranked = with_positions(waiting, [F.col("length"), F.col("piece_id")], "rank")
        dealt = ranked.groupBy(F.col("rank") % groups)
        found = dealt.applyInArrow(lambda part: _searched(capacity, part.drop("rank")), rows.schema).checkpoint(eager=True)
        done.append(found.where(F.col("fill") == capacity))
        waiting = found.where(F.col("fill") < capacity)
        if groups == 1:
            break
    return reduce(DataFrame.unionByName, [*done, waiting]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
