import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from termgrid.llm.alignment import xdrop_extend, global_alignment_score, local_alignment
from termgrid.llm.chaining import collinear_chains

WORDS = st.lists(st.integers(0, 3), max_size=12).map(np.array)
ANCHORS = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, unique=True
)
fast_settings = settings(max_examples=200, deadline=None, database=None)


def score_table(a, b, match, penalty, floor=-np.inf):
    table = np.maximum(
        floor, -penalty * np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
    )
    for i, j in np.ndindex(len(a), len(b)):
        diagonal = table[i, j] + (match if a[i] == b[j] else -penalty)
        table[i + 1, j + 1] = max(
            floor, diagonal, table[i, j + 1] - penalty, table[i + 1, j] - penalty
        )
    return table


@fast_settings
@given(WORDS, WORDS)
def test_local_alignment_returns_best_score_and_span(a, b):
    score, start, end = local_alignment(a, b, 2, 1)
    assert (
        score
        == score_table(a, b, 2, 1, 0).max()
        == score_table(a, b[start:end], 2, 1, 0).max()
    )
    assert score == 0 or (b[start] in a and b[end - 1] in a)


@fast_settings
@given(WORDS, WORDS)
def test_global_score_and_xdrop_extension_match_full_score_table(a, b):
    table = score_table(a, b, 1, 2)
    assert global_alignment_score(a, b, 1, 2) == table[-1, -1]
    score, end_a, end_b = xdrop_extend(a, b, 1, 2, max_drop=100)
    assert score == table.max() == table[end_a, end_b]


@fast_settings
@given(ANCHORS)
def test_first_chain_is_optimal_and_chains_partition_anchors(anchors):
    scores = {}
    for x, y in sorted(anchors):
        candidates = (
            scores[u, v] - (x - u) - (y - v) for u, v in scores if u < x and v < y
        )
        scores[x, y] = 15 + max([0, *candidates])
    chains = list(collinear_chains(anchors, reward=15, max_gap=100))
    assert 15 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        u < x and v < y for chain in chains for (u, v), (x, y) in zip(chain, chain[1:])
    )


def test_chains_split_when_gap_exceeds_max_gap():
    first = [(i, i) for i in range(20)]
    second = [(i, i + 5) for i in range(100, 120)]
    assert sorted(collinear_chains(first + second, reward=64, max_gap=64)) == [
        first,
        second,
    ]
