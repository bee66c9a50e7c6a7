"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never
increases the edge count and shortens paths by a constant factor per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.partitioning import join_lookup
from termgrid.runtime import materialize, scratch_tables


def with_components(
    nodes: DataFrame, edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node in it) and ``component_size``.

    Each row of ``edges`` connects nodes ``a`` and ``b``. Each distinct value of the ``graph_keys``
    columns identifies a separate graph.
    """
    labelled = nodes.join(
        component_roots(edges, graph_keys), [*graph_keys, "node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy(*graph_keys, "component").agg(
        F.count("*").alias("component_size")
    )
    return join_lookup(labelled, sizes, [*graph_keys, "component"])


def component_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``component`` of every ``node`` that is connected to a lower node."""
    return _contract_to_stars(edges, graph_keys).selectExpr(
        *graph_keys, "child AS node", "parent AS component"
    )


def _contract_to_stars(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Orient edges from higher ``child`` to lower ``parent`` and contract them to a star forest."""
    oriented = edges.selectExpr(
        *graph_keys, "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    with scratch_tables(edges.sparkSession) as materialize_temp:
        current_edges = materialize_temp(oriented.filter("child != parent").distinct())
        while True:
            current_edges = materialize_temp(
                _small_star(_large_star(current_edges, graph_keys), graph_keys)
            )
            if _is_star_forest(current_edges, graph_keys):
                return materialize(current_edges)


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Reattach each child to its parent's lowest parent, if there is one."""
    min_parents = _min_parent_per_child(edges, graph_keys).withColumnRenamed(
        "child", "parent"
    )
    return join_lookup(edges, min_parents, [*graph_keys, "parent"], "left").selectExpr(
        *graph_keys, "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Keep only each child's lowest parent and attach its other parents to that node."""
    return (
        join_lookup(
            edges, _min_parent_per_child(edges, graph_keys), [*graph_keys, "child"]
        )
        .selectExpr(
            *graph_keys,
            "if(parent = lowest, child, parent) AS child",
            "lowest AS parent",
        )
        .distinct()
    )


def _min_parent_per_child(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "child").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every child has exactly one edge, the one to its parent."""
    return (
        edges.selectExpr(
            *graph_keys, "posexplode(array(parent, child)) AS (is_child, node)"
        )
        .groupBy(*graph_keys, "node")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
