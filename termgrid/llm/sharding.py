"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Documents form groups that must stay together, ordered by their lowest ``doc_id``. A binary search
finds the smallest capacity at which a greedy pass over the groups needs no more than the given
number of shards.

To avoid collecting every group to the driver, the search runs on sizes aggregated over ranges of
groups. It solves a relaxed problem in which a multi-group range can be split anywhere, which can
only lower the capacity. Spark then subdivides the ranges around the candidate split points until
all of them fall on group boundaries. That partition is feasible and meets a lower bound, so it is
optimal.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.corpus import deduplicate_by_doc_id
from termgrid.operators.partitioning import join_lookup, with_group_row_numbers
from termgrid.runtime import scratch_tables

_SPLITS_PER_RANGE = 128
_GROUPS_AROUND_CUT = 128


class _RankRanges(NamedTuple):
    """Ranges of consecutive groups: first and last rank, group count and size in bytes."""

    first: np.ndarray
    last: np.ndarray
    groups: np.ndarray
    size: np.ndarray


def assign_shards(df: DataFrame, shards: int) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` number within that shard.

    The input needs ``doc_id``, ``group`` and ``size`` columns. Rows in the same ``group`` are
    contiguous within one shard and ordered by id. Null is treated as a regular group, and a null
    size counts as 0. A group that exceeds the shard capacity gets its own shard while the others
    stay balanced. Ties between optimal partitions are broken by filling earlier shards first. A
    shard is empty only if there are fewer groups than shards.

    Rows with a null id are dropped and the rest are deduplicated (see ``deduplicate_by_doc_id``).
    Other columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive.")
    with scratch_tables(df.sparkSession) as materialize:
        rows = deduplicate_by_doc_id(materialize(df.drop("shard", "slot"))).select(
            F.col("doc_id").cast("long"),
            F.struct("group").alias("group"),
            F.greatest("size", F.lit(0)).cast("long").alias("size"),
            F.struct("*").alias("row"),
        )
        groups = materialize(
            rows.groupBy("group").agg(
                F.min("doc_id").alias("rank"), F.sum("size").alias("size")
            )
        )
        shard = _bucket_index(F.col("rank"), _find_shard_boundaries(groups, shards))
        group_shards = groups.select("group", "rank", shard.alias("shard"))
        assigned = materialize(
            join_lookup(rows, group_shards, "group").select(
                "shard", "rank", "doc_id", "row"
            )
        )
        numbered = with_group_row_numbers(
            assigned, "slot", ["shard"], ["rank", "doc_id"]
        )
    return numbered.select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, places: DataFrame, output_dir: str) -> None:
    """Write the documents to a new Parquet dataset, partitioned by ``shard``, in ``slot`` order."""
    (
        deduplicate_by_doc_id(docs.drop("shard", "slot"))
        .join(places.select("doc_id", "shard", "slot"), "doc_id")
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _find_shard_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the starting rank of each shard after the first.

    Each iteration collects a few hundred sums per shard and narrows a range by a factor of 128.
    """
    ranges = _summarise(groups, [])
    if not len(ranges.size):
        return []
    while True:
        ends = np.cumsum(ranges.size)
        is_single_group = ranges.groups == 1
        cuts = _minimax_cuts(ends.tolist(), is_single_group.tolist(), num_shards)
        starts = np.minimum(
            np.searchsorted(ends, [-1, *cuts], side="right"), len(ends) - 1
        )
        if is_single_group[starts].all() and (
            is_single_group.all() or len(ends) >= num_shards
        ):
            return ranges.first[
                _split_largest_shards(starts.tolist(), ends, num_shards)[1:]
            ].tolist()
        ranges = _summarise(groups, _refine_bounds(ranges, starts, num_shards))


def _minimax_cuts(
    ends: list[int], is_single_group: list[bool], num_shards: int
) -> list[int]:
    """Return the greedy split points, as byte offsets, at the smallest feasible capacity."""
    low, high = 1, max(1, ends[-1])
    while low < high:
        capacity = (low + high) // 2
        if _greedy_cuts(ends, is_single_group, capacity, num_shards) is None:
            low = capacity + 1
        else:
            high = capacity
    return _greedy_cuts(ends, is_single_group, low, num_shards)


def _greedy_cuts(
    ends: list[int], is_single_group: list[bool], capacity: int, num_shards: int
) -> list[int] | None:
    """Return split points that fill shards to ``capacity``, or None if more shards are needed."""
    cuts, shard_start = [], 0
    while len(cuts) < num_shards:
        shard_end = shard_start + capacity
        range_index = bisect_right(ends, shard_end)
        if range_index < len(ends) and is_single_group[range_index]:
            range_start = ends[range_index - 1] if range_index else 0
            shard_end = range_start if range_start > shard_start else ends[range_index]
        if shard_end >= ends[-1]:
            return cuts
        cuts.append(shard_start := shard_end)
    return None


def _split_largest_shards(
    starts: list[int], ends: np.ndarray, num_shards: int
) -> list[int]:
    """Repeatedly halve the largest splittable shard to fill shards the greedy pass left empty."""
    offsets = np.append(0, ends)
    while len(starts) < min(num_shards, len(ends)):
        splittable = ((a, b) for a, b in pairwise([*starts, len(ends)]) if b - a > 1)
        a, b = max(splittable, key=lambda shard: offsets[shard[1]] - offsets[shard[0]])
        middle = (
            a
            + 1
            + int(np.abs(2 * offsets[a + 1 : b] - offsets[a] - offsets[b]).argmin())
        )
        starts = sorted([*starts, middle])
    return starts


def _refine_bounds(
    ranges: _RankRanges, starts: np.ndarray, num_shards: int
) -> list[int]:
    """Subdivide the ranges at and around the split points, which will shift slightly next pass."""
    cumulative_groups = np.cumsum(ranges.groups)
    should_split = np.full(len(cumulative_groups), len(cumulative_groups) < num_shards)
    for start in starts:
        groups_before = cumulative_groups[start] - ranges.groups[start]
        low = np.searchsorted(cumulative_groups, groups_before - _GROUPS_AROUND_CUT)
        high = np.searchsorted(
            cumulative_groups, cumulative_groups[start] + _GROUPS_AROUND_CUT
        )
        should_split[low : high + 1] = True
    bounds = set(ranges.first.tolist())
    for first, last in zip(
        ranges.first[should_split].tolist(), ranges.last[should_split].tolist()
    ):
        bounds.update(range(first, last + 1, (last - first) // _SPLITS_PER_RANGE + 1))
    return sorted(bounds)


def _summarise(groups: DataFrame, bounds: Sequence[int]) -> _RankRanges:
    range_stats = (
        groups.groupBy(_bucket_index(F.col("rank"), bounds).alias("stretch"))
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.count("*").alias("groups"),
            F.sum("size").alias("size"),
        )
        .toArrow()
        .sort_by("first")
    )
    return _RankRanges(*(range_stats[name].to_numpy() for name in _RankRanges._fields))


def _bucket_index(value: Column, bounds: Sequence[int]) -> Column:
    """Return the bucket index: the number of ascending ``bounds`` that are at most ``value``."""
    bounds_array = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def bucketize(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds_array, values.to_numpy(), side="right"), pa.int32()
        )

    return bucketize(value)
