"""Token ids of whole texts with the tokenizers library, each distinct word encoded once.

A vocabulary whose tokens never cross a word border gives the same ids for a
text as for its words one after another.  The texts of a batch are therefore
split into words with Arrow, their distinct words go through the library, many
as one sentence, and numpy puts the ids of all texts together.  An encoder keeps
the ids of a bounded number of words for later texts, most of whose words are the
same.  The library works in one thread, since Spark runs a task on every core
already; each further thread would keep memory of its own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

#: The library's name for the tokenizer whose words are split at white space.
WORD_TOKENIZER = "word_bpe_49k.json"
#: The library's name for the byte-level tokenizer, which keeps white space and case.
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Words that are encoded as one sentence.
SENTENCE_WORDS = 100
#: Most bytes of words and their ids that an encoder keeps.
KNOWN_BYTES = 8_000_000


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` or else in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, in one thread unless TOKENIZERS_PARALLELISM says otherwise."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


#: The ids of several words or texts one after another, and how many each has.
Ids = tuple[np.ndarray, np.ndarray]
_NO_WORDS = pa.array([], pa.string()), (np.empty(0, np.uint32), np.empty(0, np.int64))


def flat_ids(encodings: Iterable[Encoding]) -> Ids:
    """The ids of encodings."""
    lists = [encoding.ids for encoding in encodings]
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, counts.sum()), counts


def _taken(ids: Ids, places: np.ndarray) -> Ids:
    """The ids of the words at ``places``."""
    table, counts = ids
    starts, sizes = np.cumsum(counts) - counts, counts[places]
    ends = np.cumsum(sizes)
    return table[np.repeat(starts[places] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


def _together(*parts: Ids) -> Ids:
    """Several sets of ids as one."""
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])


class WordEncoder:
    """Encodes texts word by word.

    ``split`` turns an Arrow text column into lists of words; ``encode_words``
    gives the token ids of distinct words.  Punctuation in ``tails`` at the end
    of a word is a word of its own after characters for which ``parts_after`` is
    true: those that the vocabulary never joins with it.  Words and ids of earlier
    texts are kept up to ``known_bytes``.
    """

    def __init__(
        self,
        split: Callable[[pa.Array], pa.ListArray],
        encode_words: Callable[[pa.Array], Ids],
        tails: str = "",
        parts_after: Callable[[str], bool] = str.isalpha,
        known_bytes: int = KNOWN_BYTES,
    ):
        self._split, self._encode_words, self._tails = split, encode_words, tails
        self._parts_after = lru_cache(maxsize=None)(parts_after)
        self._stem = f"(?s)^.*[^{re.escape(tails)}]"
        self._known, self._known_bytes = _NO_WORDS, known_bytes

    def _looked_up(self, words: pa.Array) -> Ids:
        """The ids of each of a list of distinct words; only those not known from earlier texts are encoded."""
        known, ids = self._known
        places = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().copy()
        new = words.filter(pa.array(places < 0))
        places[places < 0] = np.arange(len(known), len(known) + len(new))
        ids = _together(ids, self._encode_words(new))
        found = _taken(ids, places)
        # Without room for all words, those of the latest texts stay.
        for kept in ((pa.concat_arrays([known, new]), ids), (words, found)):
            if kept[0].nbytes + sum(part.nbytes for part in kept[1]) <= self._known_bytes:
                self._known = kept
                break
        else:
            self._known = _NO_WORDS
        return found

    def _word_ids(self, words: pa.Array) -> Ids:
        """The ids of each of a list of distinct words."""
        if not self._tails:
            return self._looked_up(words)
        stems = pc.utf8_rtrim(words, characters=self._tails)
        last = pc.utf8_slice_codeunits(stems, -1, None).dictionary_encode()
        apart = pa.array(map(self._parts_after, last.dictionary.to_pylist()), pa.bool_()).take(last.indices)
        apart = pc.and_(apart, pc.not_equal(pc.binary_length(stems), pc.binary_length(words)))
        ends = pc.replace_substring_regex(words.filter(apart), self._stem, "")
        parts = pa.concat_arrays([pc.if_else(apart, stems, words), ends]).dictionary_encode()
        codes, cut = parts.indices.to_numpy(), np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        order = np.insert(codes[: len(words)], cut + 1, codes[len(words) :])
        ids, sizes = _taken(self._looked_up(parts.dictionary), order)
        # A word that was cut has two parts in a row.
        return ids, np.add.reduceat(sizes, np.arange(len(words)) + np.searchsorted(cut, np.arange(len(words)))) if len(words) else sizes

    def encode(self, texts: pa.Array) -> Ids:
        """(ids of all texts one after another, number of ids of each text); null counts as empty."""
        words = self._split(pc.fill_null(texts, ""))
        flat = words.flatten().dictionary_encode()
        ids, used = _taken(self._word_ids(flat.dictionary), flat.indices.to_numpy(zero_copy_only=False))
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, np.diff(bounds)


def encoded_words(
    tokenizer: Tokenizer, words: pa.Array, plain: pa.Array, last: Callable[[np.ndarray, np.ndarray], np.ndarray], between: str = " "
) -> Ids:
    """The ids of each word; those marked in ``plain`` are encoded as sentences with ``between`` in between.

    ``last`` tells from the ids of all sentences, and the number of each id's
    sentence, which ids end a word.  Words of sentences that can't be told apart
    that way are encoded one by one, as are the others.
    """
    places = np.flatnonzero(plain.to_numpy(zero_copy_only=False))
    bounds = np.append(np.arange(0, len(places), SENTENCE_WORDS), len(places)).astype(np.int32)
    sentences = pc.binary_join(pa.ListArray.from_arrays(bounds, words.take(pa.array(places))), between).to_pylist()
    ids, counts = flat_ids(tokenizer.encode_batch_fast(sentences, add_special_tokens=False))
    sentence = np.repeat(np.arange(len(sentences)), counts)
    ends = last(ids, sentence)
    fits = np.bincount(sentence[ends], minlength=len(sentences)) == np.diff(bounds)
    ids, ends = ids[fits[sentence]], ends[fits[sentence]]
    places = places[np.repeat(fits, np.diff(bounds))]
    others = np.setdiff1d(np.arange(len(words)), places, assume_unique=True)
    rest = flat_ids(tokenizer.encode_batch_fast(words.take(pa.array(others)).to_pylist(), add_special_tokens=False))
    found = _together((ids, np.diff(np.flatnonzero(ends) + 1, prepend=0)), rest)
    return _taken(found, np.argsort(np.concatenate([places, others])))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file whose words end at white space; one for each process and file.

    A run of letters is one word to such a tokenizer, and only its last token
    carries the end-of-word mark.
    """
    tokenizer = load_tokenizer(path)
    mark = tokenizer.model.end_of_word_suffix
    marked = np.array([(tokenizer.id_to_token(i) or "").endswith(mark) for i in range(tokenizer.get_vocab_size())])

    def encode_words(words: pa.Array) -> Ids:
        return encoded_words(tokenizer, words, pc.utf8_is_alpha(words), lambda ids, _: marked[ids])

    def parts_after(character: str) -> bool:
        # Normalisation turns some letters into a letter and a mark, which stays with the punctuation.
        whole, *parts = (tokenizer.encode(x, add_special_tokens=False).ids for x in (character + ",", character, ","))
        return character.isalpha() and whole == sum(parts, [])

    return WordEncoder(pc.ascii_split_whitespace, encode_words, tails=".,;:!?|#$%&*", parts_after=parts_after)


def split_between(texts: pa.Array, before: str) -> pa.ListArray:
    """Each text cut before every space that follows a character of the class ``before``."""
    private = (chr(point) for point in (0, *range(0xE000, 0xF8FF)))
    border = next(mark for mark in private if not pc.any(pc.match_substring(texts, mark)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(texts, f"({before}) ", rf"\1{border} "), border)


def split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Each text cut before every space; no text may have a space between other white space."""
    parts = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    first = np.zeros(counts.sum(), bool)
    first[np.cumsum(counts) - counts] = True
    words = parts.flatten()
    words = pc.if_else(pa.array(first), words, pc.binary_join_element_wise("", words, " "))
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), words)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> WordEncoder:
    """The encoder of a byte-level tokenizer file; one for each process and file.

    Such a tokenizer never joins what lies before a space with the space and
    the word behind it, unless white space comes before it too.
    """
    tokenizer = load_tokenizer(path)
    space = tokenizer.encode(" ", add_special_tokens=False).tokens[0]
    first = np.array([(tokenizer.id_to_token(i) or "").startswith(space) for i in range(tokenizer.get_vocab_size())])

    def last(ids: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        return np.append(first[ids[1:]] | (sentence[1:] != sentence[:-1]), np.ones(min(len(ids), 1), bool))

    def encode_words(words: pa.Array) -> Ids:
        return encoded_words(tokenizer, words, pc.match_substring_regex(words, r"^ \pL+$"), last, between="")

    def split(texts: pa.Array) -> pa.ListArray:
        # The ends of a text count as white space here, which only sends more texts the long way.
        spaced = pc.match_substring_regex(texts, r"(^|[^\pL\pN\pP\pS]) ([^\pL\pN\pP\pS]|$)").to_numpy(zero_copy_only=False)
        if not spaced.any():
            return split_at_spaces(texts)
        parts = [split_at_spaces(texts.filter(pa.array(~spaced))), split_between(texts.filter(pa.array(spaced)), r"[\pL\pN\pP\pS]")]
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)]))))

    return WordEncoder(split, encode_words, tails=".,;:!?")


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
