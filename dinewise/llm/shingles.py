"""Word shingles of texts as 64-bit hashes, computed batch-wise with Arrow and numpy.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
Each function takes whole texts; nothing is cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
#: Characters handled at a time; bounds the memory of one batch whatever its rows hold.
SLICE_BYTES = 4_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> _SHIFT)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) pieces of a text column holding about ``most_bytes`` each, at least one row.

    What Arrow used for one piece goes back to the system before the next one
    and after the last, since Python workers live on and do other work.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words of every text); null texts have no words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten().dictionary_encode()
    distinct = flat.dictionary.to_numpy(zero_copy_only=False)
    filled = np.fromiter((len(word) > 0 for word in distinct), bool, len(distinct))
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    keep = filled[codes] if len(codes) else np.empty(0, bool)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    return hashes[codes[keep]], np.bincount(rows[keep], minlength=len(texts))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has an empty set.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = mix(hashes + np.uint64(size))
    for step in range(1, size):
        rolled[:-step] = mix(rolled[:-step] * _MULTIPLIER + hashes[step:])
    sets = []
    for end, count in zip(ends, counts, strict=True):
        if count >= size:
            sets.append(np.unique(rolled[end - count : end - size + 1]))
        elif count:
            whole = np.array([count], np.uint64)
            for place in range(end - count, end):
                whole = mix(whole * _MULTIPLIER + hashes[place : place + 1])
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
