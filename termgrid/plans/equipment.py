"""Room equipment reports: available features, requested features and unmet demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.operators.itemsets import find_frequent_itemsets
from termgrid.operators.links import feature_requests
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.plans import views
from termgrid.runtime import materialize
from termgrid.sources.warehouse import Warehouse


def room_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each room's equipment from the ``real`` features reported for its classes.

    A feature is ``confirmed`` if it appears in more than half of the room's reports.
    """
    warehouse = Warehouse(spark, data_dir)
    classes = _classes_in_rooms(warehouse)
    real_features = (
        warehouse.read("schedule_features").filter("feature_type = 'real'").distinct()
    )
    report_counts = (
        classes.join(real_features.select("schedule_id").distinct(), "schedule_id")
        .groupBy("room_id")
        .agg(F.count("*").alias("room_reports"))
    )
    return (
        real_features.join(classes, "schedule_id")
        .groupBy("room_id", "feature_id")
        .agg(
            F.count("*").alias("feature_reports"),
            F.max("version_id").alias("last_version_id"),
        )
        .transform(join_lookup, report_counts, "room_id")
        .join(warehouse.read("room_features"), "feature_id", "left")
        .selectExpr(
            "room_id",
            "feature_id",
            "name AS feature_name",
            "room_reports",
            "feature_reports",
            "last_version_id",
            "feature_reports * 2 > room_reports AS confirmed",
        )
    )


def missing_feature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's missing features and how many issues installing each would resolve."""
    warehouse = Warehouse(spark, data_dir)
    room_keys = ["version_id", "room_id"]
    requests = materialize(
        feature_requests(warehouse.read("schedule_features")).join(
            _classes_in_rooms(warehouse), "schedule_id"
        )
    )
    unmet_by_class = (
        requests.filter("NOT met")
        .groupBy("schedule_id", *room_keys)
        .agg(
            F.min("feature_id").alias("feature_id"),
            (F.count("*") == 1).alias("cleared"),
        )
    )
    return (
        union_all([requests, unmet_by_class.filter("cleared")])
        .groupBy(*room_keys, "feature_id")
        .agg(
            F.count("met").alias("requesting_classes"),
            F.expr("count_if(NOT met) AS missing_classes"),
            F.expr("count(DISTINCT if(NOT met, shift_id, NULL)) AS missing_shifts"),
            F.count("cleared").alias("cleared_classes"),
        )
        .filter("missing_classes > 0")
        .join(warehouse.read("room_features"), "feature_id", "left")
        .selectExpr(
            *room_keys,
            "feature_id",
            "name AS feature_name",
            "requesting_classes",
            "missing_classes",
            "missing_shifts",
            "cleared_classes",
        )
    )


def requested_feature_bundles(
    spark: SparkSession, data_dir: str, support_divisor: int = 200
) -> DataFrame:
    """Find frequent itemsets of requested features, and how often rooms fully satisfy them.

    The minimum support is ``1 / support_divisor`` of the classes that request any feature.
    """
    warehouse = Warehouse(spark, data_dir)
    requests = feature_requests(warehouse.read("schedule_features")).join(
        views.processed_classes(warehouse), "schedule_id", "left_semi"
    )
    return find_frequent_itemsets(requests, support_divisor)


def _classes_in_rooms(warehouse: Warehouse) -> DataFrame:
    classes = views.processed_classes(warehouse).filter("room_id IS NOT NULL")
    return classes.select("schedule_id", "version_id", "room_id", "shift_id")
