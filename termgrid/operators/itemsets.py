"""Frequent itemset mining over the features that classes request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.runtime import materialize, scratch_tables


def find_frequent_itemsets(requests: DataFrame, support_divisor: int) -> DataFrame:
    """Find itemsets requested by at least ``1 / support_divisor`` of the classes in ``requests``.

    ``requests`` has a ``schedule_id``, a ``feature_id`` and a ``met`` flag. Returns
    ``feature_ids``, ``requesting_classes``, ``satisfied_classes`` and ``support``.

    Infrequent features are pruned first, and classes left with identical requests are collapsed
    into one weighted basket. Itemsets are then extended by one feature per level. Only frequent
    itemsets are extended further, which avoids enumerating every subset of a large basket.
    """
    with scratch_tables(requests.sparkSession) as materialize_temp:
        requests = materialize_temp(requests)
        num_classes = requests.select("schedule_id").distinct().count()
        min_count = -(-num_classes // support_divisor)
        frequent_features = (
            requests.groupBy("feature_id").count().filter(F.col("count") >= min_count)
        )
        frontier = materialize_temp(
            _build_baskets(
                join_lookup(requests, frequent_features, "feature_id", "left_semi")
            )
        )
        levels = []
        while not levels or not frontier.isEmpty():
            levels.append(_extend_itemsets(frontier))
            extendable, frequent = levels[-1].filter(
                "size(rest) > 0"
            ), _filter_by_support(levels[-1], min_count)
            frontier = materialize_temp(
                join_lookup(extendable, frequent, "feature_ids", "left_semi")
            )
        support = F.try_divide("requesting_classes", F.lit(num_classes))
        return materialize(
            _filter_by_support(union_all(levels), min_count).withColumn(
                "support", support
            )
        )


def _build_baskets(requests: DataFrame) -> DataFrame:
    """Build distinct weighted baskets, each with an empty itemset and its requests in ``rest``."""
    return (
        requests.groupBy("schedule_id")
        .agg(F.expr("sort_array(collect_list((feature_id, met))) AS rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("classes"))
        .selectExpr(
            "*", "cast(array() AS array<bigint>) AS feature_ids", "true AS satisfied"
        )
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each higher feature id remaining in its basket (``rest``)."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (place, request)").selectExpr(
        "slice(rest, place + 2, size(rest)) AS rest",
        "classes",
        "array_append(feature_ids, request.feature_id) AS feature_ids",
        "satisfied AND request.met AS satisfied",
    )


def _filter_by_support(itemsets: DataFrame, min_count: int) -> DataFrame:
    return (
        itemsets.groupBy("feature_ids")
        .agg(
            F.sum("classes").alias("requesting_classes"),
            F.expr("sum(if(satisfied, classes, 0)) AS satisfied_classes"),
        )
        .filter(F.col("requesting_classes") >= min_count)
    )
