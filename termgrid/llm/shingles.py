"""MinHash signatures of word shingle sets, and exact Jaccard comparison within bounded tiles."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from termgrid.llm.words import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    ngrams,
    offsets_to_row_indices,
    run_start_mask,
    slice_batches,
    split_words,
)

MINWISE_TOKENS = 128

_SHINGLES_PER_PRODUCT = 4096


def sketch_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Sketch the shingle set of each document.

    Returns ``doc_id``, the set's size (``n_shingles``), its hash (``digest``) and its MinHash
    signature (``tokens``).
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = _shingle_sets(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            signatures = _minwise_tokens(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "tokens": list_array(
                        np.arange(len(offsets)) * MINWISE_TOKENS, signatures.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, tokens array<int>"
    )


def link_within_tiles(
    tiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Cluster the texts in each (``bundle``, ``tile``) group by exact pairwise Jaccard similarity.

    Returns each row's ``bundle``, ``tile``, ``doc_id`` and ``weight``, plus ``root``, the lowest id
    in its connected component, and ``in_core``, whether that component has an ``is_pivot`` row.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingles, offsets = _shingle_sets(tile["text"].combine_chunks(), shingle_words)
        sizes = np.diff(offsets)
        intersection = _intersection_sizes(shingles, offsets)
        union = sizes[:, None] + sizes - intersection
        roots = _label_connected_components(
            intersection * min_jaccard.denominator >= union * min_jaccard.numerator
        )
        return (
            tile.select(["bundle", "tile", "doc_id", "weight"])
            .append_column("root", tile["doc_id"].take(roots))
            .append_column(
                "in_core", [np.isin(roots, roots[tile["is_pivot"].to_numpy()])]
            )
        )

    return tiles.groupBy("bundle", "tile").applyInArrow(
        cluster_tile,
        "bundle long, tile long, doc_id long, weight long, root long, in_core boolean",
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    shingles, rows, _ = ngrams(
        words.hashes(), words.offsets, shingle_words, short_whole=True
    )
    row_indices = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_indices).tolist()):
        shingles[start:end].sort()
    distinct = run_start_mask(shingles) | run_start_mask(rows)
    return shingles[distinct], np.searchsorted(rows[distinct], row_indices)


def _minwise_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each set. Empty sets get all zeros."""
    multipliers = mix64(
        np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    values = shingles.astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, MINWISE_TOKENS), np.uint32)
    for column, multiplier in enumerate(multipliers.astype(np.uint32) | np.uint32(1)):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty_rows, column] = np.minimum.reduceat(
            permuted, offsets[non_empty_rows]
        )
    return signatures.view(np.int32)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = offsets_to_row_indices(offsets)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    num_sets = len(offsets) - 1
    num_shared = int(is_run_start[is_shared].sum())
    intersection = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (num_sets, min(_SHINGLES_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, np.diff(offsets))
    return intersection


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
