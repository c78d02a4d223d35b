"""Whole documents packed by best fit and local search."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dinewise.llm import best_fit_packing
from dinewise.llm.best_fit_packing import best_fit, exchanged, packed
from dinewise.llm.tokens import BYTE_TOKENIZER, byte_encoder, tokenizer_path

TEXTS = [
    "Plain words, again and again; again!", None, "", "  \n\t ", "it's DON'T 12.5 ab12. x.y,z é. İ. Σας. 한글. <|endoftext|>",
    "a\x00b \x1c x y 　z 😀😀 ¶ ﬁ", "long " * 5000, "Q" * 9000, "  two  spaces   three ", "a\n  b c \n d\n e \t f  \xa0 g \x85 h, ' s 's. ,, ;) ..",
]


def _ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return [[*e.ids, 2] for e in tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_words_give_the_ids_of_whole_texts(spark, root):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("text").collect()]
    ids, counts = byte_encoder(tokenizer_path(BYTE_TOKENIZER)).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [x[:-1] for x in _ids(texts)]


def test_all_ids_lie_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(best_fit_packing, "GROUP_PIECES", 40)
    draw = np.random.default_rng(3)
    texts = TEXTS + ["word " * int(n) for n in draw.integers(0, 900, 300)] + ["word " * n for n in (1022, 1023, 1024, 2047, 2048)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS piece", "'x' AS fill")
    rows = packed(docs.repartition(3)).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in enumerate(_ids(texts)):
        own = sorted(parts[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:]) and own[0].length <= 1024
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for places in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(sequences) <= 1.02 * len(best_fit([r.length for r in rows], 1024)) + 1


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    rows = packed(docs).collect()
    assert sorted(r.offset for r in rows) == [0, 2, 4, 6] or sorted(r.length for r in rows) == [1, 2, 2, 2]
    assert len({r.sequence_id for r in rows}) == 1 and sum(r.length for r in rows) == 7
    assert packed(docs.where("false")).count() == 0


@pytest.mark.parametrize("low, high", [(1, 12), (1, 100), (20, 70), (51, 70), (60, 61)])
def test_search_keeps_the_pieces_and_saves_sequences(low, high):
    sizes = np.random.default_rng(low).integers(low, high, 600).tolist()
    before = best_fit(sizes, 100)
    assert sorted(i for places in before for i in places) == list(range(600))
    after = exchanged([Counter(sizes[i] for i in places) for places in before], 100)
    assert sum(after, Counter()) == Counter(sizes)
    assert all(sum(s.elements()) <= 100 for s in after) and len(after) <= len(before)


def test_exchanges_empty_a_sequence():
    # The last piece fits nowhere until the first two sequences have exchanged 4 for 5.
    after = exchanged([Counter([7, 4]), Counter([6, 5]), Counter([2])], 12)
    assert len(after) == 2 and {sum(s.elements()) for s in after} == {12}
