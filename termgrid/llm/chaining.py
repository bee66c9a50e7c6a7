"""Collinear chaining of seeds shared by two documents, and alignment along the chains.

An anchor is a pair of word positions, one in each document, at which the same seed begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from termgrid.llm.alignment import xdrop_extend, global_alignment_score

Anchor = tuple[int, int]

# A segment has a positive score when more than two thirds of its words match.
_MATCH, _EDIT = 1, 2
_MAX_DROP = 12


def collinear_chains(
    anchors: list[Anchor], reward: int, max_gap: int
) -> Iterator[list[Anchor]]:
    """Yield disjoint anchor chains with increasing positions in both documents, best score first.

    Each anchor scores ``reward``, and each gap costs its total length in words across both
    documents. That cost separates into one term per endpoint, so an anchor's best predecessor is a
    prefix maximum over positions in the second document, which a Fenwick tree finds in logarithmic
    time. Chains are split at gaps longer than ``max_gap`` words.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in anchors}), 1)}
    tree = [(0, -1)] * (len(ranks) + 1)
    scores, predecessors = [], []
    for anchor_idx, (x, y) in enumerate(anchors):
        best, tree_idx = (x + y, -1), ranks[y] - 1
        while tree_idx:
            if tree[tree_idx] > best:
                best = tree[tree_idx]
            tree_idx &= tree_idx - 1
        scores.append(best[0] + reward - x - y)
        predecessors.append(best[1])
        entry = (best[0] + reward, anchor_idx)
        tree_idx = ranks[y]
        while tree_idx < len(tree):
            if entry > tree[tree_idx]:
                tree[tree_idx] = entry
            tree_idx += tree_idx & -tree_idx

    unvisited = set(range(len(anchors)))
    for anchor_idx in sorted(unvisited, key=scores.__getitem__, reverse=True):
        chain = []
        while anchor_idx in unvisited:
            x, y = anchors[anchor_idx]
            if chain and max(chain[-1][0] - x, chain[-1][1] - y) > max_gap:
                break
            unvisited.remove(anchor_idx)
            chain.append((x, y))
            anchor_idx = predecessors[anchor_idx]
        if chain:
            yield chain[::-1]


def align_chain(
    a: np.ndarray, b: np.ndarray, chain: list[Anchor], max_extension: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(start_a, end_a, start_b, end_b, score)`` for each aligned passage.

    Segments between adjacent anchors are globally aligned, and a negative segment score ends the
    passage. Each passage is then extended by up to ``max_extension`` words on both sides.
    """

    def extend_passage(
        first: Anchor, last: Anchor, score: int
    ) -> tuple[int, int, int, int, int]:
        left_flanks = (
            words[:pos][::-1][:max_extension] for words, pos in zip((a, b), first)
        )
        right_flanks = (
            words[pos : pos + max_extension] for words, pos in zip((a, b), last)
        )
        left_score, left_a, left_b = xdrop_extend(
            *left_flanks, _MATCH, _EDIT, _MAX_DROP
        )
        right_score, right_a, right_b = xdrop_extend(
            *right_flanks, _MATCH, _EDIT, _MAX_DROP
        )
        span_a = first[0] - left_a, last[0] + right_a
        span_b = first[1] - left_b, last[1] + right_b
        return *span_a, *span_b, left_score + score + right_score

    first, score = chain[0], 0
    for anchor, next_anchor in pairwise(chain):
        segment_a = a[anchor[0] : next_anchor[0]]
        segment_b = b[anchor[1] : next_anchor[1]]
        if segment_a.tobytes() == segment_b.tobytes():
            score += _MATCH * len(segment_a)
        elif (
            segment_score := global_alignment_score(segment_a, segment_b, _MATCH, _EDIT)
        ) >= 0:
            score += segment_score
        else:
            yield extend_passage(first, anchor, score)
            first, score = next_anchor, 0
    yield extend_passage(first, chain[-1], score)
