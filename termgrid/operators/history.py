"""Window operations over the version history of a key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.operators.partitioning import union_all

# Maximum number of versions of one key in a single window partition.
VERSIONS_PER_BLOCK = 2**16


def with_prior_version_totals(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, tuple[str, str]],
    num_versions: int | None = None,
) -> DataFrame:
    """Add running aggregates over the earlier versions of each key, null for its first version.

    ``rows`` has one row per key and ``version_id``. ``aggregates`` maps each new column to an
    aggregate function (min, max or sum) and the SQL expression to aggregate.

    A key may occur in every version, so its history is partitioned into blocks of bounded size,
    each seeded with one extra row that aggregates the preceding blocks. This is skipped if
    ``num_versions`` is given and fits in one block.
    """

    def build_running_aggs(window_spec: str) -> dict[str, Column]:
        over_clause = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return {
            name: F.expr(f"{agg_func}({name}) {over_clause}")
            for name, (agg_func, _) in aggregates.items()
        }

    rows = rows.withColumns(
        {name: F.expr(expr) for name, (_, expr) in aggregates.items()}
    )
    if num_versions is not None and num_versions <= VERSIONS_PER_BLOCK:
        return rows.withColumns(
            build_running_aggs(f"PARTITION BY {key} ORDER BY version_id")
        )

    rows_with_block = rows.withColumn(
        "_block", F.floor(F.col("version_id") / VERSIONS_PER_BLOCK)
    )
    prior_block_totals = (
        rows_with_block.groupBy(key, "_block")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (agg_func, _) in aggregates.items()
            )
        )
        .withColumns(build_running_aggs(f"PARTITION BY {key} ORDER BY _block"))
    )
    return (
        union_all([rows_with_block, prior_block_totals])
        .withColumns(
            build_running_aggs(
                f"PARTITION BY {key}, _block ORDER BY version_id NULLS FIRST"
            )
        )
        .filter("version_id IS NOT NULL")
        .drop("_block")
    )


def with_previous_version(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with ``version_id`` and ``columns`` of the key's prior version."""
    struct_fields = ", ".join(["version_id", *columns])
    return with_prior_version_totals(
        rows, key, {"previous": ("max", f"struct({struct_fields})")}
    )


def collapse_to_version_ranges(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Collapse a key's consecutive versions with the same value into ranges (SCD Type 2).

    Expects one non-null value per key and version. Returns the key, ``from_version_id``,
    ``to_version_id`` (the start of the next range), the value, ``previous_<value>`` and the number
    of ``versions``.
    """
    has_changed = ~F.col(value).eqNullSafe(F.col(f"previous.{value}"))
    range_start = F.struct(
        "version_id", value, F.col(f"previous.{value}").alias("before")
    )
    with_range_starts = with_previous_version(rows, key, value).select(
        key, "version_id", F.when(has_changed, range_start).alias("begun")
    )
    with_open_range = with_prior_version_totals(
        with_range_starts, key, {"running": ("max", "begun")}
    )

    # Each version belongs to one range; if it starts a new one, it also closes the previous range.
    member_entry = F.struct(
        F.coalesce("begun", "running").alias("run"), F.lit(False).alias("ends")
    )
    closing_entry = F.struct(
        F.when(F.isnotnull("begun"), F.col("running")).alias("run"),
        F.lit(True).alias("ends"),
    )
    return (
        with_open_range.select(
            key, "version_id", F.inline(F.array(member_entry, closing_entry))
        )
        .filter("run IS NOT NULL")
        .groupBy(key, "run")
        .agg(
            F.max(F.when(F.col("ends"), F.col("version_id"))).alias("to_version_id"),
            F.count_if(~F.col("ends")).alias("versions"),
        )
        .select(
            key,
            F.col("run.version_id").alias("from_version_id"),
            "to_version_id",
            f"run.{value}",
            F.col("run.before").alias(f"previous_{value}"),
            "versions",
        )
    )
