"""Words and word n-grams of a batch of texts, as flat arrays for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class NGrams(NamedTuple):
    """Hashed n-grams in text order, each with the row of its text and its first word's position."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


class EncodedWords(NamedTuple):
    """The words of some texts in order, as ``codes`` into the ``vocabulary`` of that batch.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``. Work that depends on a
    word alone is done once per entry of the vocabulary.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """For each word, the row of its text."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def folded(self) -> EncodedWords:
        """The same words in lower case and with letters and digits only, perhaps none."""
        bare = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        return self._replace(vocabulary=bare)

    def non_empty(self) -> EncodedWords:
        """Only the words that have a character."""
        present = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        gone_before = np.searchsorted(np.flatnonzero(~present), self.offsets)
        return self._replace(
            codes=self.codes[present], offsets=self.offsets - gone_before
        )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with a few megabytes of ``text``, to bound memory."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(filled)) + 1), len(batch)]
        ):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between ASCII white space."""
    return encode_words(pc.ascii_split_whitespace(texts)).non_empty()


def encode_words(lists: pa.ListArray) -> EncodedWords:
    """The words of texts that are already split."""
    encoded = pc.dictionary_encode(lists.flatten())
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0]
    )


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, short_whole: bool = False
) -> NGrams:
    """Every run of ``n`` words in a text; with ``short_whole`` also each shorter text as one."""
    rows = offsets_to_row_indices(offsets)
    positions = np.arange(len(hashes)) - offsets[rows]
    remaining = np.diff(offsets)[rows] - positions
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = hashes.copy()
    for step in range(1, n):
        grams *= GOLDEN_RATIO_64
        grams += padded[step : step + len(hashes)] * (remaining > step)
    wanted = (remaining >= n) | (short_whole & (positions == 0))
    return NGrams(mix64(grams[wanted]), rows[wanted], positions[wanted])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the lists that ``offsets`` delimit, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values`` cut into Arrow lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
