"""Link classes to their requested features and to the actual (``real``) features of their rooms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.functions.text import list_items
from termgrid.operators.partitioning import (
    join_lookup,
    with_costly_columns,
    with_bloom_filter_flag,
)
from termgrid.runtime import materialize
from termgrid.schema import FEATURE_LISTS

# Composite key of a slot. The bulk load pools the features of rows that share this key.
SLOT_KEY = ["version_id", "turno", "start_time", "end_time", "class_date"]
HAS_SLOT_KEY = " AND ".join(f"{column} IS NOT NULL" for column in SLOT_KEY)

ListParser = Callable[[str], Column]


def explode_row_features(
    rows: DataFrame, parse_list: ListParser, *id_cols: str
) -> DataFrame:
    """Explode both feature lists into rows of ``id_cols``, ``feature_type``, ``feature_name``."""
    return _unpivot_feature_lists(rows, *id_cols).select(
        *id_cols, "feature_type", F.explode(parse_list("listed")).alias("feature_name")
    )


class SlotFeaturePools:
    """Row features pooled within each slot, following bulk load semantics.

    ``rows`` has the ``SLOT_KEY`` columns and both feature lists, and is scanned multiple times. A
    row with a null in its slot key has no features. Only slots whose rows have different lists need
    pooling; all other rows use their own lists and are not shuffled.
    """

    def __init__(self, rows: DataFrame):
        # Grouping by hash is cheaper than by slot key, and a collision only causes redundant pooling.
        hashed = rows.withColumn("hash", F.xxhash64(*SLOT_KEY))
        lists_hash = F.xxhash64(
            *(F.coalesce(column, F.lit("")) for column in FEATURE_LISTS.values())
        )
        slots = (
            hashed.filter(HAS_SLOT_KEY)
            .select("hash", lists_hash.alias("lists"))
            .groupBy("hash")
        )
        mixed_slots = slots.agg(F.expr("min(lists) != max(lists) AS mixed")).filter(
            "mixed"
        )
        flagged = with_bloom_filter_flag(hashed, "mixed", mixed_slots)
        needs_pooling = F.expr(f"mixed AND {HAS_SLOT_KEY}")
        self._alone = flagged.filter(~needs_pooling).select(rows.columns)
        self._sharing = materialize(flagged.filter(needs_pooling).select(rows.columns))

    def features(self, id_col: str) -> DataFrame:
        """Return each row's id and version per ``feature_type``/``feature_name`` in its slot."""
        row_features = explode_row_features(
            self._alone.filter(HAS_SLOT_KEY), list_items, id_col, "version_id"
        )
        slot_features = explode_row_features(
            self._sharing, list_items, *SLOT_KEY
        ).distinct()
        return row_features.union(
            join_lookup(self._sharing, slot_features, SLOT_KEY).select(
                row_features.columns
            )
        )

    def with_missing(self) -> DataFrame:
        """Add ``missing_by_slot``, the count of the slot's requested features absent from its real
        features, and ``alone``, which is true if the row was evaluated without pooling.
        """
        row_missing_count = F.when(
            F.expr(HAS_SLOT_KEY), count_missing_features(list_items)
        ).otherwise(0)
        slot_missing_counts = (
            explode_row_features(self._sharing, list_items, *SLOT_KEY)
            .groupBy(*SLOT_KEY, "feature_name")
            .agg(F.expr("bool_and(feature_type = 'requested') AS missing"))
            .groupBy(*SLOT_KEY)
            .agg(F.expr("int(count_if(missing)) AS missing_by_slot"))
        )
        pooled = join_lookup(
            self._sharing, slot_missing_counts, SLOT_KEY, "left"
        ).fillna(0, "missing_by_slot")
        unpooled = with_costly_columns(
            self._alone.selectExpr("*", "true alone"), missing_by_slot=row_missing_count
        )
        return unpooled.unionByName(pooled.selectExpr("*", "false alone"))


def count_missing_features(parse_list: ListParser) -> Column:
    """Count a row's requested features that are missing from its own real features."""
    requested_col = FEATURE_LISTS["requested"]
    real_col = FEATURE_LISTS["real"]
    missing_count = F.size(
        F.array_except(parse_list(requested_col), parse_list(real_col))
    )
    return F.when(F.col(requested_col) != "", missing_count).otherwise(0)


def with_feature_ids(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Replace ``feature_name`` with ``feature_id``, producing one row per matching feature."""
    id_lookup = features.selectExpr("feature_id", "name AS feature_name")
    return join_lookup(rows, id_lookup, "feature_name").drop("feature_name")


def feature_requests(links: DataFrame) -> DataFrame:
    """Return each requested ``feature_id`` per class, flagged ``met`` if it has a real link."""
    return (
        links.groupBy("schedule_id", "feature_id")
        .agg(
            F.expr("bool_or(feature_type = 'requested') AS requested"),
            F.expr("bool_or(feature_type = 'real') AS met"),
        )
        .filter("requested")
        .drop("requested")
    )


def with_feature_names(
    classes: DataFrame, links: DataFrame, features: DataFrame
) -> DataFrame:
    """Add ``requested_features`` and ``real_features`` as sorted, possibly empty name arrays."""
    output_cols = {
        feature_type: f"{feature_type}_features" for feature_type in FEATURE_LISTS
    }
    feature_names = (
        links.join(features.select("feature_id", "name"), "feature_id")
        .groupBy("schedule_id")
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_set(if(feature_type = '{feature_type}', name, NULL))) {column}"
                )
                for feature_type, column in output_cols.items()
            )
        )
    )
    return classes.join(feature_names, "schedule_id", "left").withColumns(
        {column: F.coalesce(column, F.array()) for column in output_cols.values()}
    )


def _unpivot_feature_lists(rows: DataFrame, *id_cols: str) -> DataFrame:
    list_cols = [
        F.col(column).alias(feature_type)
        for feature_type, column in FEATURE_LISTS.items()
    ]
    return rows.unpivot(list(id_cols), list_cols, "feature_type", "listed")
