"""Fill-in-the-middle transformation of documents with piece tables.

A document becomes a short list of descriptors, each a stretch of an immutable
buffer: the text itself, or the sentinels.  Cutting splits a descriptor, an
arrangement puts descriptors in another order, and the inverse order restores
the document.  Texts are copied only when an output is asked for; checksums
stream over the descriptors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewise.llm.shingles import text_slices

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
#: Places of prefix, middle, suffix and the three sentinels (0 to 5) in each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN = "plain"
#: Percentage of documents that are rearranged, and percentage of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Code points encoded at a time for a checksum.
HASHED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Piece:
    """The code points of ``buffer`` from ``start`` up to ``end``."""

    buffer: str
    start: int
    end: int

    def cut(self, places: Sequence[int]) -> list[Piece]:
        """The piece in parts that end at each of the ascending ``places`` and at its end."""
        bounds = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(bounds, bounds[1:], strict=False)]


def text_of(pieces: Sequence[Piece]) -> str:
    """The text that the pieces make up."""
    return "".join(p.buffer[p.start : p.end] for p in pieces)


def sha256_of(pieces: Sequence[Piece]) -> str:
    """Hexadecimal SHA-256 of that text in UTF-8, without putting it together."""
    found = hashlib.sha256()
    for p in pieces:
        for start in range(p.start, p.end, HASHED_AT_ONCE):
            found.update(p.buffer[start : min(start + HASHED_AT_ONCE, p.end)].encode())
    return found.hexdigest()


def arranged(text: str, first: int, second: int, form: str) -> list[Piece]:
    """``text`` cut at two places, its parts and the sentinels in the order of ``form``."""
    whole = Piece(text, 0, len(text))
    if form == PLAIN:
        return [whole]
    parts = whole.cut([first, second]) + [Piece(s, 0, len(s)) for s in SENTINELS]
    return [parts[i] for i in ORDERS[form]]


def restored(output: str, form: str) -> list[Piece]:
    """The pieces of ``output``, a document arranged in ``form``, that make up its text."""
    whole = Piece(output, 0, len(output))
    if form == PLAIN:
        return [whole]
    order, places = ORDERS[form], []
    for i in order[::2]:  # sentinels and parts alternate; no part holds a sentinel
        mark = SENTINELS[i - 3]
        start = output.index(mark, places[-1] if places else 0)
        places += [start, start + len(mark)]
    parts = whole.cut(places)[1:]
    return [parts[order.index(i)] for i in range(3)]


def drawn(seed: int, doc_id: int | None, text: str) -> tuple[str, int, int]:
    """(form, end of the prefix, end of the middle) of a document; the same on every run."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, rearrange, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in SENTINELS) or rearrange % 100 >= REARRANGED:
        return PLAIN, 0, 0
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", first, second


def infilled(docs: DataFrame, seed: int = 1, with_output: bool = True) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) as an example for filling in the middle.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256`` and, ``with_output``, ``output``.  ``n`` counts the
    document's code points.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``, the text as it is, whose lengths are
    null.  ``restored_sha256`` is the checksum of the text rebuilt from the
    output and its form.

    Null texts count as empty.  Empty texts and texts that hold a sentinel stay
    plain.  Rows that repeat a doc_id are cut by the same draw; null ids share
    one draw.  Other columns are ignored.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = pa.schema(list(zip(names, types, strict=True))[: None if with_output else -1])

    def example(doc_id: int | None, text: str) -> tuple:
        form, first, second = drawn(seed, doc_id, text)
        pieces = arranged(text, first, second, form)
        output = text_of(pieces)
        lengths = (None, None) if form == PLAIN else (first, second - first)
        row = (doc_id, len(text), form, *lengths, sha256_of(pieces), sha256_of(restored(output, form)))
        return (*row, output) if with_output else row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(start, len(texts))
                rows = [example(i.as_py(), text.as_py() or "") for i, text in zip(ids, texts, strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    kinds = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, kinds + (", output string" if with_output else ""))
