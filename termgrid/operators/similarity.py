"""Similarity joins that use blocking keys to avoid comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.operators.partitioning import join_lookup, spread, with_costly_columns
from termgrid.runtime import materialize

# With 16 LSH bands of 4 min-hashes, sets of Jaccard similarity 0.8 share a band 99.98% of the time.
_BANDS = 16
_HASHES_PER_BAND = 4

# Bottom-k sketches of 1,000 hashes estimate Jaccard similarity with a standard error below 0.016.
# The result is exact if the union of the two sets has at most that many members.
_SKETCH_SIZE = 1000

# Band values shared by more sets than this are salted to spread pair generation across tasks.
_SETS_PER_STRIPE = 256


def match_within_one_edit(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return all string pairs at most one edit apart, with their Levenshtein ``distance``.

    ``queries`` has the single column ``wanted``, and ``references`` the single column ``known``.
    Matching strings become equal after deleting at most one character from each, so joining on
    these deletion variants finds every pair.
    """

    def hash_deletion_variants(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(
            column, f"explode(sequence(1, length({column}) + 1)) AS at"
        ).selectExpr(
            column, f"xxhash64(overlay({column} PLACING '' FROM at FOR 1)) AS variant"
        )

    return (
        hash_deletion_variants(queries, "wanted")
        .join(hash_deletion_variants(references, "known"), "variant")
        .select("wanted", "known")
        .distinct()
        .withColumn("distance", F.levenshtein("wanted", "known"))
        .filter("distance <= 1")
    )


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of sets whose estimated Jaccard similarity is at least ``min_similarity``.

    ``members`` has a ``set_id`` and a 64-bit ``hash`` per member. Returns ``id_a`` (the lower id),
    ``id_b``, the exact ``size_a`` and ``size_b``, and the similarity as ``overlap``. The LSH bands
    are tuned for similarities of 0.8 and above. Sets with identical sketches are deduplicated into
    one ``family`` before comparison.
    """
    sketches = materialize(_build_sketches(members))
    unique_sketches = sketches.select("family", "bands", "lowest").dropDuplicates(
        ["family"]
    )
    similar_pairs = _estimate_jaccard(
        _find_candidate_pairs(unique_sketches), unique_sketches
    ).filter(F.col("overlap") >= min_similarity)
    self_pairs = sketches.selectExpr(
        "family AS family_a", "family AS family_b", "1D AS overlap"
    )
    pairs = similar_pairs.union(self_pairs.distinct())
    for side in "ab":
        sets = sketches.selectExpr(
            f"family AS family_{side}", f"(set_id, size) AS {side}"
        )
        pairs = pairs.join(sets, f"family_{side}")
    return pairs.filter("family_a != family_b OR a.set_id < b.set_id").selectExpr(
        "least(a, b).set_id AS id_a",
        "greatest(a, b).set_id AS id_b",
        "least(a, b).size AS size_a",
        "greatest(a, b).size AS size_b",
        "overlap",
    )


def _build_sketches(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, sketch (``lowest``), sketch hash (``family``) and ``bands``.

    Hashes are assigned to bands by their low bits. A band's value is a hash of its lowest hashes.
    """
    members = members.select("set_id", "hash").distinct()
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("hash"))
    sketch_prefix_expr = f"slice(lowest, 1, {4 * _BANDS * _HASHES_PER_BAND})"
    band_hashes_expr = f"slice(filter({sketch_prefix_expr}, hash -> pmod(hash, {_BANDS}) = band), 1, {_HASHES_PER_BAND})"
    bands_expr = f"filter(transform(sequence(0, {_BANDS - 1}), band -> {band_hashes_expr}), b -> size(b) > 0)"
    return (
        members.withColumn("rank", rank)
        .filter(F.col("rank") <= _SKETCH_SIZE)
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("hash")).alias("lowest"))
        .join(sizes, "set_id", "full")
        .selectExpr(
            "*",
            "xxhash64(lowest) family",
            f"transform({bands_expr}, b -> xxhash64(b)) bands",
        )
    )


def _find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Find pairs of sketches that share an LSH band, using a salted self-join."""
    sketch_bands = sketches.select("family", F.explode("bands").alias("band"))
    salt_counts = (
        sketch_bands.groupBy("band")
        .count()
        .filter("count > 1")
        .select("band", F.ceil(F.col("count") / _SETS_PER_STRIPE).alias("stripes"))
    )
    candidates = join_lookup(sketch_bands, salt_counts, "band")
    left = candidates.selectExpr(
        "band", "explode(sequence(0L, stripes - 1)) stripe", "family family_a"
    )
    right = candidates.selectExpr(
        "band", "pmod(family, stripes) stripe", "family family_b"
    )
    pairs = left.join(right, ["band", "stripe"]).filter("family_a < family_b")
    return pairs.select("family_a", "family_b").distinct()


def _estimate_jaccard(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of each pair from its sketches.

    Up to the lower of their cutoffs, the two sketches contain every hash of both sets, so that
    range is an unbiased sample.
    """
    cutoff_expr = f"if(size(lowest) < {_SKETCH_SIZE}, NULL, array_max(lowest))"
    for side in "ab":
        join_key = f"family_{side}"
        side_sketches = sketches.selectExpr("family", "lowest", cutoff_expr).toDF(
            join_key, side, f"to_{side}"
        )
        pairs = join_lookup(pairs, side_sketches, join_key)
    count_above_cutoff_expr = "size(filter(if(to_a <=> least(to_a, to_b), b, a), hash -> hash > least(to_a, to_b)))"
    return (
        spread(pairs, "family_a", "family_b")
        .transform(with_costly_columns, both=F.size(F.array_intersect("a", "b")))
        .transform(
            with_costly_columns,
            either=F.expr(f"size(a) + size(b) - {count_above_cutoff_expr} - both"),
        )
        .selectExpr("family_a", "family_b", "both / either AS overlap")
    )
