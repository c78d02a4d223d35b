"""SentencePiece models encoded and decoded by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and settings are read
here and rebuilt as a tokenizers model: normaliser, the marker that stands for
a space, unigram scores or BPE merges, and byte fallback for characters that
have no piece.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from dinewise.llm.shingles import text_slices
from dinewise.llm.tokens import Ids, WordEncoder, checksum, flat_ids, split_between, tokenizer_path

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class Model:
    """What a model file holds: pieces in order of id, their scores and kinds, and the settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    kind: int = UNIGRAM
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True

    @classmethod
    def read(cls, path: str) -> Model:
        with open(path, "rb") as file:
            message = list(fields(file.read()))
        entries = [dict(fields(value)) for number, value in message if number == 1]
        trainer, normalizer = (dict(f for number, value in message if number == n for f in fields(value)) for n in (2, 3))
        return cls(
            [entry.get(1, b"").decode() for entry in entries],
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
            [entry.get(3, 1) for entry in entries],
            trainer.get(3, UNIGRAM), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)),
        )

    def merges(self) -> list[tuple[str, str]]:
        """Every way to make a piece from two others, best piece first."""
        ids = {piece: i for i, piece in enumerate(self.pieces)}
        ranked = sorted((-score, i) for i, score in enumerate(self.scores) if self.kinds[i] == 1)
        halves = ((self.pieces[i][:cut], self.pieces[i][cut:]) for _, i in ranked for cut in range(1, len(self.pieces[i])))
        return [(a, b) for a, b in halves if a in ids and b in ids]

    def words_apart(self) -> bool:
        """Whether no piece reaches over the space before a word, so that words can be encoded one by one."""
        return not self.character_map and not any(MARKER in piece.lstrip(MARKER) for piece in self.pieces)


def build_tokenizer(model: Model, whole_text: bool = True) -> Tokenizer:
    """A tokenizer that gives a model's ids; with ``whole_text`` off, for words that carry their own leading spaces."""
    unknown = model.kinds.index(UNKNOWN) if UNKNOWN in model.kinds else None
    fallback = BYTE in model.kinds
    if model.kind == UNIGRAM:
        core = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unk_id=unknown, byte_fallback=fallback)
    elif model.kind == BPE:
        core = models.BPE(
            {piece: i for i, piece in enumerate(model.pieces)}, model.merges(),
            unk_token=None if unknown is None else model.pieces[unknown], fuse_unk=True, byte_fallback=fallback,
        )
    else:
        raise ValueError(f"model kind {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if whole_text and model.leading_space:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.add_tokens([AddedToken(p, normalized=True) for p, k in zip(model.pieces, model.kinds, strict=True) if k == USER_DEFINED])
    return tokenizer


def _spaced_words(texts: pa.Array, leading_space: bool) -> pa.ListArray:
    """Each text as its words, every word with the spaces before it."""
    if leading_space:
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
    return split_between(texts, "[^ ]")


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, path: str):
        self.model = Model.read(path)
        apart = self.model.words_apart() and not self.model.single_spaces
        tokenizer = build_tokenizer(self.model, whole_text=not apart)

        def encode_words(words: pa.Array) -> Ids:
            return flat_ids(tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False))

        def split(texts: pa.Array) -> pa.ListArray:
            if apart:
                return _spaced_words(texts, self.model.leading_space)
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)

        tails = "".join(c for c in ".,;:!?|#$%&*" if apart and not any(c in p and p.rstrip(c)[-1:].isalpha() for p in self.model.pieces))
        self.encode = WordEncoder(split, encode_words, tails).encode
        data = [self._bytes(i) for i in range(len(self.model.pieces))]
        self._sizes = np.array([len(x) for x in data])
        self._starts, self._data = np.cumsum(self._sizes) - self._sizes, np.frombuffer(b"".join(data), np.uint8)

    def _bytes(self, i: int) -> bytes:
        """What a piece stands for in a text."""
        piece, kind = self.model.pieces[i], self.model.kinds[i]
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == CONTROL:
            return b""
        return " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARKER, " ").encode()

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ids given one after another, ``counts`` ids each."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        data = self._data[places].tobytes()
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
        return [text.removeprefix(" ") for text in texts] if self.model.leading_space else texts


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file; one for each process and file."""
    return PieceCodec(path)


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_crc32, restored`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` are the whole text's piece ids, without start or end marks.
    ``restored`` says whether decoding them gives the text back exactly; models
    that normalise texts may not.  Null texts count as empty and have no ids.
    Rows are handled one by one, so repeated rows and null ids need no rule.
    Other columns are ignored.  The checksum is over little-endian unsigned
    32-bit integers.
    """
    path = path or tokenizer_path(MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                ids, counts = codec.encode(texts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                same = pc.equal(pa.array(codec.decode(ids, counts), pa.string()), pc.fill_null(texts, ""))
                sums = [checksum(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                columns = [
                    batch.column("doc_id").slice(start, len(texts)),
                    pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))),
                    pa.array(counts), pa.array(sums, pa.int64()), same,
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "ids_crc32", "restored"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, ids_crc32 long, restored boolean")
