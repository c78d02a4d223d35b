"""Token ids, packing and record files against the tokenizer libraries."""

from __future__ import annotations

import os
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dinewise.llm import packing, records, sentencepiece_model
from dinewise.llm.tokens import WordEncoder, tokenizer_path, word_encoder

TEXTS = [
    "Plain words, again and again; again!", None, "", "  \n\t ", "it's DON'T 12.5 ab12. x.y,z é. İ. Σας. 한글. <|endoftext|>",
    "a\x00b \x1c x y 　z 😀😀 ¶ ﬁ", "long " * 5000, "Q" * 9000, "  two  spaces   three ", "▁a ▁",
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts, 7)), "doc_id long, text string").selectExpr(
        "doc_id", "text", "doc_id AS length", "'x' AS frame"
    )


def _ids(end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch([text or "" for text in TEXTS], add_special_tokens=False)
    return {i: np.array([*e.ids, end_id], "<u4") for i, e in enumerate(encodings, 7)}


def test_encoding_starts_no_threads():
    code = (
        "import os, pyarrow as pa; from dinewise.llm.tokens import tokenizer_path, word_encoder; "
        "encoder = word_encoder(tokenizer_path()); before = len(os.listdir('/proc/self/task')); "
        "encoder.encode(pa.array([f'word{i} a{i}b' for i in range(5000)])); "
        "print(len(os.listdir('/proc/self/task')) - before)"
    )
    env = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    env["PYTHONPATH"] = os.pathsep.join(filter(None, sys.path))
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout == "0\n"


def test_words_give_the_ids_of_whole_texts():
    ids, counts = word_encoder(tokenizer_path()).encode(pa.array(TEXTS))
    expected = [x[:-1] for x in _ids(0).values()]
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == np.concatenate(expected).tolist()


@pytest.mark.parametrize(("known_bytes", "encoded"), [(10_000, "ab c , d . e"), (80, "ab c , d . c ab e"), (0, "ab c , ab d . c ab e")])
def test_words_of_earlier_texts_are_kept_within_bounds(known_bytes, encoded):
    seen = []

    def encode_words(words):
        seen.extend(words.to_pylist())
        return np.array([ord(c) for word in words.to_pylist() for c in word], np.uint32), pc.binary_length(words).to_numpy().astype(np.int64)

    encoder = WordEncoder(pc.ascii_split_whitespace, encode_words, tails=",.", known_bytes=known_bytes)
    for text in ("ab c,", "ab d.", "c", "ab e"):
        ids, counts = encoder.encode(pa.array([text, None]))
        letters = text.replace(" ", "")
        assert "".join(map(chr, ids)) == letters and counts.tolist() == [len(letters), 0]
    assert " ".join(filter(None, seen)) == encoded


def test_punctuation_after_every_letter():
    letters = [chr(p) for p in range(0x110000) if chr(p).isalpha()]
    words = [f"x{letter}{end}" for letter in letters for end in (",", "")]
    ids, counts = word_encoder(tokenizer_path()).encode(pa.array(words))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    wrong = [w for w, a, b in zip(words, np.split(ids, np.cumsum(counts)[:-1]), expected, strict=True) if a.tolist() != b]
    assert not wrong


def test_packed_pieces_give_the_documents_back(spark):
    docs, ids = _docs(spark), _ids(packing.END_ID)
    placed = packing.packed(docs)
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.sequences(docs, placed).collect()}
    assert {len(x) for x in sequences.values()} == {4 * packing.SEQUENCE_TOKENS}
    found = {i: b"" for i in ids}
    for r in placed.orderBy("doc_id", "start").collect():
        part = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        assert r.start * 4 == len(found[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(part)
        found[r.doc_id] += part
    assert found == {i: x.tobytes() for i, x in ids.items()}


def test_patterns_hold_all_pieces_with_little_room_left():
    draw = np.random.default_rng(2)
    sizes, demand = np.arange(1, 65), draw.integers(1000, 9000, 64) // np.arange(1, 65) ** 2
    made = packing.patterns(demand, sizes, 64)
    assert all(pattern @ sizes <= 64 for _, pattern in made)
    assert (sum(n * pattern for n, pattern in made) >= demand).all()
    assert sum(n for n, _ in made) <= 1.01 * (demand @ sizes) / 64 + 2


def test_records_are_written_in_order_and_read_back(spark, scratch):
    ids = _ids(records.END_ID)
    rows = records.indexed_records(_docs(spark).repartition(3), scratch).orderBy("doc_id").collect()
    ends = np.cumsum([len(x) for x in ids.values()])
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows] == [
        (i, end - len(x), len(x), zlib.crc32(x.tobytes())) for (i, x), end in zip(ids.items(), ends.tolist(), strict=True)
    ]
    for r in rows:
        with open(os.path.join(scratch, "records", r.file), "rb") as file:
            file.seek(r.offset)
            length = int.from_bytes(file.read(8), "little")
            file.seek(r.offset)
            body = records.unframed(file.read(length + 17))
        assert np.frombuffer(body[24:], "<u2").tolist() == ids[r.doc_id].tolist()
    found = {r.doc_id: bytes(r.ids) for r in records.read_records(spark, scratch).collect()}
    assert found == {i: x.tobytes() for i, x in ids.items()}


def test_damaged_records_are_refused():
    frame = records.framed(b"content")
    assert records.unframed(frame) == b"content"
    for place in (0, 9, 14, len(frame) - 3):
        with pytest.raises(ValueError, match="damaged"):
            records.unframed(frame[:place] + bytes([frame[place] ^ 1]) + frame[place + 1 :])


def test_empty_tables(spark, scratch):
    docs = _docs(spark).where("false")
    assert packing.packed(docs).count() == 0
    assert records.indexed_records(docs, scratch).count() == 0
    assert sentencepiece_model.encoded(docs).count() == 0


def test_pieces_equal_those_of_sentencepiece(spark, root):
    own = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(sentencepiece_model.MODEL))
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("text").collect()]
    got = sentencepiece_model.encoded(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.ids for r in got] == own.encode([text or "" for text in texts])
    assert [r.restored for r in got] == [own.decode(r.ids) == (text or "") for r, text in zip(got, texts, strict=True)]


def test_unigram_models_are_rebuilt():
    pieces = ["<unk>", "▁ab", "▁a", "b", "c", "▁"]
    model = sentencepiece_model.Model(pieces, [0.0, -1.0, -2.0, -2.5, -3.0, -4.0], [2, 1, 1, 1, 1, 1])
    encoding = sentencepiece_model.build_tokenizer(model).encode(" ab   abc ", add_special_tokens=False)
    assert encoding.tokens == ["▁ab", "▁ab", "c"]
