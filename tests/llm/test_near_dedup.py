from itertools import combinations

import pytest

from termgrid.llm import near_dedup
from termgrid.llm.near_dedup import find_near_duplicates, trees_for_recall
from termgrid.llm.queries import near_duplicate_components
from tests.llm.prose import (
    EDGE_CASE_IDS,
    collect_by_id,
    documents,
    apply_random_edits,
    read_sample_texts,
    split_words,
    words,
)


def components_by_brute_force(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if component[a] != component[b] and (overlap := len(shingles[a] & shingles[b])):
            if 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap):
                low, high = sorted((component[a], component[b]))
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return {
        key: (key, len(shingles[key]), root, root == key)
        for key, root in component.items()
    }


def assert_exact(spark, texts, **options):
    result = collect_by_id(find_near_duplicates(documents(spark, texts), **options))
    assert result == components_by_brute_force(dict(enumerate(texts)), 5)
    return result


def test_threshold_short_texts_case_folding_and_transitive_matches(spark, rng):
    unique_words = [f"w{number}" for number in range(104)]
    texts = [" ".join(unique_words[:length]) for length in (104, 84)]
    texts += [
        " ".join(f"x{word}" for word in unique_words[:length]) for length in (104, 83)
    ]
    texts += [
        "One two",
        "ONE\ttwo\n",
        "one two one",
        "É",
        "é",
        "",
        "",
        "a " * 7,
        "a " * 5,
    ]
    tokens = words(rng, 400)
    texts += [
        " ".join(tokens[start : start + 100])
        for start in rng.sample(range(0, 300, 8), 38)
    ]
    result = assert_exact(spark, texts)
    assert [result[i].component_id for i in range(13)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
    ]
    assert {result[i].component_id for i in range(13, len(texts))} == {13}


def test_near_threshold_cluster_matches_brute_force_when_split_across_tasks(spark, rng):
    variants = [words(rng, 120)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng, rng.choice(variants[:12]), rng.randint(1, 4))
        )
    prefix = words(rng, 70)
    texts = [
        " ".join(text)
        for text in variants + [prefix + words(rng, 30) for _ in range(250)]
    ]
    rng.shuffle(texts)
    result = assert_exact(spark, texts, node_weight=30_000)
    assert 260 < sum(row.kept for row in result.values()) < 450


def test_large_near_duplicate_cluster_scales_linearly(spark, rng, monkeypatch):
    tile_sizes = []
    link_within_tiles = near_dedup.link_within_tiles

    def record_tile_sizes(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("bundle", "tile").count().collect()
        )
        return link_within_tiles(tiles, *args)

    monkeypatch.setattr(near_dedup, "link_within_tiles", record_tile_sizes)
    original = words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(6000)] + [
        " ".join(original)
    ] * 3000
    result = find_near_duplicates(documents(spark, texts))
    assert result.select("component_id").distinct().collect() == [(0,)]
    assert max(tile_sizes) < 550 and sum(tile_sizes) < 5 * 6000


def test_higher_recall_requires_more_trees():
    assert trees_for_recall(0.8, 0.9) < trees_for_recall(0.8, 0.9999)
    assert trees_for_recall(0.9, 0.9999) < trees_for_recall(0.8, 0.9999)
    with pytest.raises(ValueError, match="out of reach"):
        trees_for_recall(0.3, 0.99)


def test_handles_edge_case_rows(odd):
    result = collect_by_id(find_near_duplicates(odd))
    assert [result[doc_id].component_id for doc_id in sorted(result)] == [
        *EDGE_CASE_IDS[:-1],
        4,
    ]
    assert [result[doc_id].n_shingles for doc_id in (1, 2, 3)] == [0, 0, 0]


def test_handles_empty_input(empty):
    assert find_near_duplicates(empty).count() == 0


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    expected = components_by_brute_force(read_sample_texts(medium_dir), 4)
    assert collect_by_id(near_duplicate_components(spark, medium_dir)) == expected
