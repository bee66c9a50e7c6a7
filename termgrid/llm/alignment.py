"""Pairwise alignment of word-hash sequences using row-vectorized dynamic programming (DP).

Matching words score ``match``; a substitution, insertion or deletion costs ``edit``. Only one DP
row is stored, so memory is linear in the sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_START_BITS = 32


def local_alignment(
    query: np.ndarray, text: np.ndarray, match: int, edit: int
) -> tuple[int, int, int]:
    """Return the score of the best Smith-Waterman alignment and its start and end in ``text``.

    Each cell packs its alignment's start offset into its low bits to avoid a traceback.
    """
    initial_row = np.arange(len(text) + 1)
    best = 0, 0, 0
    for row in _iter_dp_rows(
        query, text, match << _START_BITS, edit << _START_BITS, initial_row, initial_row
    ):
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best[0]:
            best = score, start, end
    return best


def global_alignment_score(a: np.ndarray, b: np.ndarray, match: int, edit: int) -> int:
    """Return the Needleman-Wunsch global alignment score of ``a`` and ``b``."""
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    a, b = sorted(
        (a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]),
        key=len,
    )
    last_row = -edit * np.arange(len(b) + 1)
    for row in _iter_dp_rows(a, b, match, edit, last_row):
        last_row = row
    return (prefix_len + suffix_len) * match + int(last_row[-1])


def xdrop_extend(
    a: np.ndarray, b: np.ndarray, match: int, edit: int, max_drop: int
) -> tuple[int, int, int]:
    """Return the best alignment score between prefixes of ``a`` and ``b``, and the prefix lengths.

    Extension stops once the score falls ``max_drop`` below the best score so far.
    """
    prefix_len = _common_prefix_length(a, b)
    best = 0, 0, 0
    initial_row = -edit * np.arange(len(b) - prefix_len + 1)
    for row_idx, row in enumerate(
        _iter_dp_rows(a[prefix_len:], b[prefix_len:], match, edit, initial_row), 1
    ):
        end = int(row.argmax())
        score = int(row[end])
        if score > best[0]:
            best = score, row_idx, end
        elif score <= best[0] - max_drop:
            break
    return best[0] + prefix_len * match, best[1] + prefix_len, best[2] + prefix_len


def _iter_dp_rows(
    a: np.ndarray,
    b: np.ndarray,
    match: int,
    edit: int,
    row: np.ndarray,
    min_scores: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield the DP rows after ``row``. A linear gap cost reduces in-row gaps to a running max."""
    gap_costs = edit * np.arange(len(b) + 1)
    for word in a:
        scores = row - edit
        np.maximum(
            scores[1:], scores[:-1] + (b == word) * (match + edit), out=scores[1:]
        )
        if min_scores is not None:
            np.maximum(scores, min_scores, out=scores)
        row = np.maximum.accumulate(scores + gap_costs) - gap_costs
        yield row


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    (mismatches,) = (a[:length] != b[:length]).nonzero()
    return int(mismatches[0]) if len(mismatches) else length
