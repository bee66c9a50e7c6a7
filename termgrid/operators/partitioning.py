"""Partitioning and join helpers for mitigating data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.runtime import Materializer, materialize

_PARTITION_COUNT_UPPER_BOUND = 2**30
_MOST_KEYS_TO_BROADCAST = 1_000_000

# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to an aggregated lookup while allowing skew join optimization.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly
    from a shuffle. An aggregate already partitioned by the join key does not, so all rows of a hot
    key would end up in one task. The coalesce neither moves nor merges data; it only hides the
    aggregate's partitioning from the planner. Spark still broadcasts a small enough lookup.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(lookup.coalesce(_PARTITION_COUNT_UPPER_BOUND), join_keys, how)


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize numeric join keys, with at most one extra numeric column, for use in large joins.

    The keys are counted and broadcast only if within the threshold. Otherwise the joins shuffle.
    """
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= _MOST_KEYS_TO_BROADCAST else keys


def with_bloom_filter_flag(rows: DataFrame, name: str, hashes: DataFrame) -> DataFrame:
    """Flag rows whose 64-bit ``hash`` may be in ``hashes``, without shuffling the rows.

    The hashes are aggregated into a Bloom filter that is always small enough to broadcast. There
    are no false negatives; the false positive rate is about 1% at five million hashes and rises
    beyond that. Rows with equal hashes get equal flags.
    """
    word_index = F.pmod(F.shiftright("hash", 24), F.lit(_MOST_KEYS_TO_BROADCAST)).alias(
        "_word"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in (0, 6, 12, 18)
    )
    bloom_filter = materialize(
        hashes.groupBy(word_index).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    return (
        rows.select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .withColumn(name, F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"))
        .drop("_word", "_bits")
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` ahead of work that is expensive relative to the data size.

    Uses ``spark.sql.shuffle.partitions`` partitions, with a minimum of one per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, num_cores), *keys)


def repartition_small_scan(rows: DataFrame, position: str) -> DataFrame:
    """Repartition a table only if its scan has too few partitions to use most cores.

    Rows are bucketed by adjacent ``position`` values, which keeps partial aggregation effective.
    """
    if has_enough_partitions(rows.select(position)):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores, F.shiftright(position, 10))


def has_enough_partitions(scan: DataFrame) -> bool:
    """Return whether a scan has enough partitions to keep most cores busy."""
    return (
        scan.rdd.getNumPartitions() * 2
        > scan.sparkSession.sparkContext.defaultParallelism
    )


def is_skewed(scan: DataFrame) -> bool:
    """Return whether the largest partition exceeds 1.5 times the average row count per core."""
    partition_counts = (
        scan.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        bool(total_rows)
        and max_rows * scan.sparkSession.sparkContext.defaultParallelism
        > 1.5 * total_rows
    )


def split_into_ranges(
    rows: DataFrame, column: str, rows_per_range: int
) -> list[DataFrame]:
    """Split on a numeric column into one or more ranges of about ``rows_per_range`` rows each."""
    num_ranges = math.ceil(rows.count() / rows_per_range)
    if num_ranges <= 1:
        return [rows]
    key = F.col(column)
    quantiles = F.percentile_approx(
        key, [step / num_ranges for step in range(1, num_ranges)]
    )
    bounds = sorted(set(rows.agg(quantiles).first()[0]))
    inner_ranges = (
        rows.filter((key > low) & (key <= high)) for low, high in pairwise(bounds)
    )
    return [rows.filter(key <= bounds[0]), *inner_ranges, rows.filter(key > bounds[-1])]


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns evaluated once per row, preventing Spark from recomputing them in each filter."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_sequential_ids(
    rows: DataFrame, name: str, first: int, keep: Materializer = materialize
) -> DataFrame:
    """Prepend a column of consecutive ids from ``first``, in arbitrary order and without a shuffle.

    Each partition numbers its own rows, and a task retry may number them differently. The rows are
    therefore materialized with ``keep`` before each partition's ids are offset by the row count of
    the preceding partitions.
    """
    materialized = keep(rows.select(F.monotonically_increasing_id().alias(name), "*"))
    partition_id = F.shiftright(name, _ROW_BITS)
    partition_counts = dict(
        zip(*materialized.groupBy(partition_id).count().toArrow().to_pydict().values())
    )
    offsets = accumulate(
        (partition_counts.get(n, 0) for n in range(max(partition_counts, default=0))),
        initial=first,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id.cast("int")
    ]
    return materialized.withColumn(name, offset + F.col(name) % (1 << _ROW_BITS))


def with_group_row_numbers(
    rows: DataFrame, name: str, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers within each ``group``, sorted by ``order_by``.

    To avoid moving a whole group into one partition, rows are range-partitioned, sorted and
    materialized. Only each group's per-partition row counts are then combined to compute offsets.
    """
    sort_keys = [*group, *order_by]
    materialized = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {name: F.monotonically_increasing_id(), "_run": F.spark_partition_id()}
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*group).orderBy("_run")
    )
    offsets = materialized.groupBy(*group, "_run").agg(
        (cumulative_count - F.count("*") - F.min(name)).alias("_shift")
    )
    return (
        join_lookup(materialized, offsets, [*group, "_run"])
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_run", "_shift")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
