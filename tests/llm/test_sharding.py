import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termgrid.llm import sharding
from termgrid.llm.queries import shard_places
from termgrid.llm.sharding import assign_shards, write_shards
from tests.llm.prose import EDGE_CASE_IDS, collect_by_id


def find_min_capacity(sizes, num_shards):
    """Find the minimum shard capacity by binary search, using the full list of sizes."""

    def count_required_shards(capacity):
        count, remaining = 0, -1
        for size in sizes:
            if size > remaining:
                count, remaining = count + 1, capacity
            remaining -= size
        return count

    low, high = max(sizes), sum(sizes)
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid) if count_required_shards(mid) <= num_shards else (mid + 1, high)
        )
    return low


def get_checked_shard_sizes(spark, rows, num_shards):
    """Assign shards, validate ordering, grouping and slots, and return each shard's size."""
    items_df = spark.createDataFrame(rows, "doc_id long, group long, size long")
    assignments = sorted(
        assign_shards(items_df, num_shards).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    min_id_by_group = {}
    group_sizes = Counter()
    next_slot = Counter()
    shard_sizes = Counter()
    for doc_id, group, size in sorted(rows):
        min_id_by_group.setdefault(group, doc_id)
        group_sizes[group] += size
    assert [row[:3] for row in assignments] == sorted(
        rows, key=lambda row: (min_id_by_group[row[1]], row[0])
    )
    assert len({(row.group, row.shard) for row in assignments}) == len(min_id_by_group)
    for row in assignments:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        shard_sizes[row.shard] += row.size
    assert list(shard_sizes) == list(range(min(num_shards, len(min_id_by_group))))
    assert max(shard_sizes.values()) == find_min_capacity(
        list(group_sizes.values()), num_shards
    )
    return list(shard_sizes.values())


@pytest.mark.parametrize(("count", "shards"), [(3, 8), (50, 1), (60, 40), (3000, 13)])
def test_minimizes_max_shard_size(spark, rng, count, shards):
    ids = rng.sample(range(-(2**61), 2**61), count // 2) + list(
        range(count - count // 2)
    )
    rows = [
        (i, rng.randrange(2 * count), int(rng.paretovariate(1.5) * 20) - 20)
        for i in ids
    ]
    get_checked_shard_sizes(spark, rows, shards)


def test_capacity_search_collects_small_fraction_of_groups(spark, rng, monkeypatch):
    summaries = []
    original_summarise = sharding._summarise

    def spy_summarise(*args):
        summaries.append(original_summarise(*args))
        return summaries[-1]

    monkeypatch.setattr(sharding, "_summarise", spy_summarise)
    get_checked_shard_sizes(
        spark, [(i, i, rng.randrange(1, 5000)) for i in range(60_000)], 5
    )
    assert (
        len(summaries) <= 6 and max(len(summary.size) for summary in summaries) < 4000
    )


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark):
    rows = [(i, -1 if i % 3 == 0 else i, 10) for i in range(2700)]
    assert get_checked_shard_sizes(spark, rows, 10) == [9000] + [2000] * 9


def test_assigns_and_writes_edge_case_rows(spark, odd, empty, out_dir):
    def add_group_and_size(docs):
        return docs.withColumns({"group": F.md5("text"), "size": F.length("text")})

    assignments_df = assign_shards(add_group_and_size(odd), 3)
    assignments = collect_by_id(assignments_df)
    assert sorted(assignments) == EDGE_CASE_IDS and assignments[1].rank == "own rank"
    assert assignments[4].shard == assignments[EDGE_CASE_IDS[-1]].shard
    write_shards(odd, assignments_df, out_dir)
    written = collect_by_id(spark.read.parquet(out_dir))
    for doc_id, row in assignments.items():
        assert (row.text, row.shard) == (written[doc_id].text, written[doc_id].shard)
    assert assign_shards(add_group_and_size(empty), 3).count() == 0


def test_duplicate_texts_in_sample_corpus_share_a_shard(spark, medium_dir):
    assignments = collect_by_id(shard_places(spark, medium_dir))
    shards_by_text = defaultdict(set)
    for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        content = row.text.encode()
        assignment = assignments[row.doc_id]
        assert assignment[1:4] == (len(content) + 16, zlib.crc32(content), "bytes")
        shards_by_text[row.text].add(assignment.shard)
    assert set(map(tuple, shards_by_text.values())) == {(shard,) for shard in range(40)}
