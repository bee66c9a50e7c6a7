"""Cluster near-duplicate documents using a chosen-path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node samples a few positions of the MinHash sketch and buckets its documents into child
nodes by the tokens at those positions. This is repeated over several branches, so similar documents
have the same collision probability at any depth. Independent trees raise that probability to the
target recall. Nodes are split until they are small, or so dense that splitting saves no
comparisons. Their documents are then compared on full shingle sets, so there are no false positives.

Candidate pairs are never materialized: each task emits one edge per document, pointing to the
lowest id in its task-local connected component.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.corpus import join_findings, deduplicate_by_doc_id, select_texts
from termgrid.llm.shingles import MINWISE_TOKENS, link_within_tiles, sketch_texts
from termgrid.operators.components import component_roots
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.runtime import Materializer, materialize, scratch_tables

_TOKENS_PER_BRANCH = 4
_BRANCHES = 6
_MAX_TREES = 200

# Fixed weight added to each document's shingle count, so a weight limit also bounds the pair count.
_DOCUMENT_WEIGHT = 1000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    node_weight: int = 500_000,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z lowercased.
    A shorter text is a single shingle; a null or wordless text has none and never matches.
    Two documents match if their Jaccard similarity is at least ``threshold``. Pairs exactly at the
    threshold are found with probability ``recall``, more similar pairs with higher probability, and
    identical sets always. A component's id is its lowest ``doc_id``, and that document is kept.

    ``node_weight`` limits the workload per task, where a document's weight is its shingle count
    plus 1,000. Rows with a null id are dropped, duplicate ids are counted once (see
    ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    num_trees = trees_for_recall(threshold, recall)
    texts = select_texts(deduplicate_by_doc_id(docs))
    with scratch_tables(docs.sparkSession) as keep:
        sketches = keep(sketch_texts(texts, shingle_words))
        unique_sets = keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                (F.first("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
                F.first("tokens").alias("tokens"),
            )
        )
        bundles = keep(
            _merge_nodes_into_bundles(
                _build_leaf_nodes(unique_sets, num_trees, node_weight, keep)
            )
        )
        candidates = keep(join_findings(texts, bundles, "left_semi"))

        def link_tiles(tiles: DataFrame) -> DataFrame:
            return link_within_tiles(
                join_findings(candidates, tiles), shingle_words, threshold
            )

        edges = keep(link_tiles(_build_pivot_tiles(bundles, node_weight)))
        cross_block_tiles = keep(_build_cross_block_tiles(edges, node_weight))
        if not cross_block_tiles.isEmpty():
            edges = edges.unionByName(link_tiles(cross_block_tiles))
        roots = component_roots(edges.selectExpr("doc_id AS a", "root AS b"))

        digest_components = unique_sets.selectExpr("digest", "doc_id AS node").join(
            roots, "node", "left"
        )
        component_id = F.coalesce("component", "node", "doc_id")
        return materialize(
            sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, **settings).filter("NOT kept").select("doc_id")
    )
    return join_findings(deduplicate_by_doc_id(docs), duplicate_ids, "left_anti")


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` for pairs at similarity ``threshold``.

    The nodes containing both sets form a branching process. Its extinction probability is computed
    for trees of unbounded depth and averaged over the number of tokens the two sketches share.
    """
    match_counts = np.arange(MINWISE_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(MINWISE_TOKENS, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (MINWISE_TOKENS - match_counts)
    )
    collision_prob = (match_counts / MINWISE_TOKENS) ** _TOKENS_PER_BRANCH
    extinction_prob = np.zeros(len(match_counts))
    for _ in range(1000):
        extinction_prob = (1 - collision_prob * (1 - extinction_prob)) ** _BRANCHES
    for num_trees in range(1, _MAX_TREES + 1):
        if 0 < threshold <= 1 and match_pmf @ extinction_prob**num_trees <= 1 - recall:
            return num_trees
    raise ValueError(
        f"A recall of {recall} is out of reach at a similarity of {threshold}."
    )


def _build_leaf_nodes(
    unique_sets: DataFrame, num_trees: int, node_weight: int, keep: Materializer
) -> DataFrame:
    """Return the members of every leaf node (small or dense) across all trees."""
    is_small = F.col("load") <= node_weight
    roots = unique_sets.withColumns(
        {"node": F.lit(0).cast("long"), "load": F.lit(0).cast("long")}
    )
    members = keep(_split_nodes(roots, num_trees * _BRANCHES))
    leaves = []
    while True:
        leaves.append(members.filter(is_small))
        oversized = members.filter(~is_small)
        if oversized.isEmpty():
            return union_all(leaves)
        with_tokens = oversized.join(unique_sets.select("doc_id", "tokens"), "doc_id")
        children = keep(_split_nodes(with_tokens, _BRANCHES))
        pair_fraction = F.expr("weight / parent_load * load / parent_load")
        dense_nodes = keep(
            children.groupBy("parent")
            .agg(F.sum(pair_fraction).alias("pairs_left"))
            .filter("pairs_left > 0.5")
            .select("parent")
        )
        leaves.append(oversized.join(dense_nodes.toDF("node"), "node", "left_semi"))
        members = children.join(dense_nodes, "parent", "left_anti")


def _split_nodes(members: DataFrame, num_branches: int) -> DataFrame:
    """Hash each member into one child node per branch, and drop singleton nodes.

    A child's ``load`` is the total weight of its members, and its ``anchor`` is their lowest id.
    """

    def extend_path(path: Column, _: Column) -> Column:
        return F.xxhash64(
            path, F.col("tokens")[F.pmod(path, MINWISE_TOKENS).cast("int")]
        )

    steps = F.sequence(F.lit(1), F.lit(_TOKENS_PER_BRANCH))
    paths = F.transform(
        F.sequence(F.lit(1), F.lit(num_branches)),
        lambda branch: F.aggregate(steps, F.xxhash64("parent", branch), extend_path),
    )
    assignments = members.selectExpr(
        "doc_id", "weight", "tokens", "node AS parent", "load AS parent_load"
    ).select(
        "doc_id", "weight", "parent", "parent_load", F.explode(paths).alias("node")
    )
    node_stats = assignments.groupBy("node").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("load"),
        F.min("doc_id").alias("anchor"),
    )
    return join_lookup(assignments, node_stats.filter("size > 1").drop("size"), "node")


def _merge_nodes_into_bundles(leaf_nodes: DataFrame) -> DataFrame:
    """Merge leaf nodes that share the same lowest id into one bundle.

    The same near-duplicate cluster appears in many nodes; merging them means its texts are fetched
    and compared roughly once. A member's ``company`` is the total load of its nodes in all bundles.
    """
    return leaf_nodes.groupBy(F.col("anchor").alias("bundle"), "doc_id", "weight").agg(
        F.sum(F.sum("load")).over(Window.partitionBy("doc_id")).alias("company")
    )


def _build_pivot_tiles(bundles: DataFrame, node_weight: int) -> DataFrame:
    """Hash-partition each bundle into tiles sized by weight, replicating its pivot to every tile.

    The pivot is the member with the highest ``company``, and so the most similar to the others.
    """
    tile_plans = bundles.groupBy("bundle").agg(
        F.ceil(F.sum("weight") / node_weight).alias("tiles"),
        F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("pivot"),
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    tile_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), F.col("tiles")))
    )
    return join_lookup(bundles, tile_plans, "bundle").select(
        "bundle",
        F.explode(tile_ids).alias("tile"),
        "doc_id",
        "weight",
        is_pivot.alias("is_pivot"),
    )


def _build_cross_block_tiles(edges: DataFrame, node_weight: int) -> DataFrame:
    """Build tiles for the remaining comparisons in bundles too large for a single task.

    The core (all documents connected to the pivot) is already one component, so a large cluster of
    near-duplicates needs only one pass. Only non-core documents can still merge components, so
    each non-core block is paired with every other block in the bundle.
    """
    members = (
        edges.join(edges.filter("tile = 1").select("bundle"), "bundle", "left_semi")
        .select("bundle", "doc_id", "weight", "in_core")
        .distinct()
    )
    in_core = F.col("in_core")
    own_block = F.col("block")
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block_counts = members.groupBy("bundle").agg(
        F.ceil(F.sum(F.when(~in_core, F.col("weight"))) / node_weight).alias(
            "stray_blocks"
        ),
        F.ceil(F.sum(F.when(in_core, F.col("weight"))) / node_weight).alias(
            "core_blocks"
        ),
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_core, non_core_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, non_core_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), non_core_blocks + F.when(in_core, 0).otherwise(core_blocks) - 1
    )
    tile = F.least(own_block, "partner") * (non_core_blocks + core_blocks) + F.greatest(
        own_block, "partner"
    )
    return (
        join_lookup(members, block_counts.filter(non_core_blocks > 0), "bundle")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .filter("partner != block")
        .select(
            "bundle",
            tile.alias("tile"),
            "doc_id",
            "weight",
            F.lit(False).alias("is_pivot"),
        )
    )
