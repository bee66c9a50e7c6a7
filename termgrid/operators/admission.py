"""Detect versions that fail validation because a shift name is ambiguous.

Features are linked to classes by shift name. A version therefore fails if it lists features for a
name that, once the version is registered, matches multiple shifts. The matches for a name depend
on the earlier versions that did not fail, so the validation results are interdependent.

Instead of loading versions sequentially, this module uses fixed-point iteration: all versions are
validated at once against an assumed set of failures, and the results become the next assumption
until they converge. A result depends only on lower versions, so the converged results are exactly
those of a sequential load. This takes one iteration per link in the longest dependency chain
between versions, regardless of the total number of versions.

The iterations operate on *claims*: the subjects or shifts that one version maps to one name. Only
the cardinalities zero, one and many need to be distinguished, so a claim stores just the
``lowest`` and ``highest`` hash of its members, and claims are merged with min and max. Hashes are
even, and a member that represents multiple rows increments ``highest`` by one. The stored tables
are treated as the claims of a sentinel version that precedes all others and cannot fail.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.operators.history import VERSIONS_PER_BLOCK, with_prior_version_totals
from termgrid.operators.partitioning import join_lookup, union_all
from termgrid.runtime import run_concurrently, materialize, scratch_tables

_STORED_VERSION_EXPR = f"{-(2**63)}L AS version_id"
_SUBJECT_COUNT_EXPR = "CASE WHEN lowest IS NULL THEN 0 WHEN lowest = highest THEN 1 ELSE 2 END AS subjects"
_FAILURE_CONDITION = "lists_features AND (lowest != highest OR split)"


def find_ambiguous_versions(
    descriptions: DataFrame,
    num_versions: int,
    programs: DataFrame,
    subjects: DataFrame,
    groups: DataFrame,
    shifts: DataFrame,
) -> DataFrame:
    """Return the ``version_id``, ``fault`` and ``cause`` of each failing version.

    ``descriptions`` holds the distinct rows of at most ``num_versions`` otherwise valid versions,
    with a ``lists_features`` flag. The other arguments are the dimension tables as they were
    before these versions.
    """
    spark = descriptions.sparkSession
    with scratch_tables(spark) as materialize_temp:
        subject_claims, shift_claims = run_concurrently(
            spark,
            lambda: materialize_temp(_subject_claims(descriptions, programs, subjects)),
            lambda: materialize_temp(
                _shift_claims(descriptions, subjects, groups, shifts)
            ),
        )
        if num_versions > VERSIONS_PER_BLOCK:
            shift_claims = materialize_temp(
                _filter_conflicting_claims(subject_claims, shift_claims)
            )
            subject_claims = materialize_temp(
                _filter_referenced_names(
                    shift_claims, subject_claims, "unidade_execucao"
                )
            )

        # Start by validating each version in isolation, which is correct for nearly all of them.
        results = _evaluate_versions(subject_claims, shift_claims, _alone)
        while True:
            assumed_failures = results.filter("turno IS NOT NULL")
            results = materialize_temp(
                _evaluate_versions(
                    subject_claims,
                    shift_claims,
                    _make_earlier_claims_merger(assumed_failures, num_versions),
                )
            )
            if results.filter("guessed != (turno IS NOT NULL)").isEmpty():
                return materialize(format_ambiguity_errors(results.filter("guessed")))


def format_ambiguity_errors(ambiguous: DataFrame) -> DataFrame:
    """Format each ``version_id`` and its ambiguous ``turno`` as a ``fault`` and a ``cause``."""
    return ambiguous.selectExpr(
        "version_id",
        "'ambiguous_shift' AS fault",
        "'several shifts are named ' || turno AS cause",
    )


def _subject_claims(
    descriptions: DataFrame, programs: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Build one claim per version and subject name, distinguishing subjects by programme."""
    incoming = _flag_duplicate_names(
        descriptions.dropna(subset="unidade_execucao"), "curso", programs
    )
    stored = subjects.selectExpr(
        _STORED_VERSION_EXPR, "subject_id", "name AS unidade_execucao", "program_id"
    )
    stored = _filter_referenced_names(descriptions, stored, "unidade_execucao").join(
        programs.selectExpr("program_id", "name AS curso"), "program_id", "left"
    )
    member_hash = "if(curso IS NULL AND subject_id IS NULL, NULL, xxhash64(curso) & ~1)"
    has_duplicates = "bool_or(namesakes <=> true) OR count(subject_id) > 1"
    return (
        union_all([incoming, stored])
        .groupBy("version_id", "unidade_execucao")
        .agg(
            F.expr(f"min({member_hash}) AS lowest"),
            F.expr(f"max({member_hash}) + int({has_duplicates}) highest"),
        )
    )


def _shift_claims(
    descriptions: DataFrame, subjects: DataFrame, groups: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Build the unaggregated shift name claims; aggregating them also requires subject counts.

    ``member`` hashes the subject and group names. Shifts that share it differ in ``variant``.
    """
    incoming = _flag_duplicate_names(
        descriptions.dropna(subset="turno"), "turma", groups
    )
    stored = (
        _filter_referenced_names(
            descriptions,
            shifts.selectExpr(_STORED_VERSION_EXPR, "*", "name AS turno"),
            "turno",
        )
        .join(
            subjects.selectExpr("subject_id", "name AS unidade_execucao"),
            "subject_id",
            "left",
        )
        .join(
            groups.selectExpr("class_group_id", "name AS turma"),
            "class_group_id",
            "left",
        )
    )
    return union_all([incoming, stored]).selectExpr(
        "version_id",
        "turno",
        "unidade_execucao",
        "lists_features",
        "shift_id IS NOT NULL AS stored",
        "CASE WHEN turma IS NULL THEN 0 WHEN namesakes THEN 2 ELSE 1 END AS groups",
        "xxhash64(unidade_execucao, turma) & ~1 AS member",
        "coalesce(shift_id, inscritos_no_turno, 0) AS variant",
    )


def _flag_duplicate_names(
    rows: DataFrame, name_col: str, dimension: DataFrame
) -> DataFrame:
    """Add ``namesakes``, which is true if the ``name_col`` value is duplicated in ``dimension``."""
    names = dimension.groupBy(F.col("name").alias(name_col)).agg(
        F.expr("count(*) > 1 AS namesakes")
    )
    return join_lookup(rows, names.filter("namesakes"), name_col, "left")


def _filter_referenced_names(
    references: DataFrame, rows: DataFrame, name_col: str
) -> DataFrame:
    return join_lookup(
        rows, references.select(name_col).distinct(), name_col, "left_semi"
    )


def _filter_conflicting_claims(
    subject_claims: DataFrame, shift_claims: DataFrame
) -> DataFrame:
    """Prune a long history to the names that would fail a version if all claims applied at once."""
    hash_bounds = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    max_subject_counts = subject_claims.groupBy("unidade_execucao").agg(*hash_bounds)
    max_subject_counts = max_subject_counts.selectExpr(
        "unidade_execucao", _SUBJECT_COUNT_EXPR
    )
    conflicting_names = (
        _aggregate_claims_per_version(
            join_lookup(shift_claims, max_subject_counts, "unidade_execucao", "left")
        )
        .groupBy("turno")
        .agg(
            *hash_bounds,
            *(F.bool_or(flag).alias(flag) for flag in ("split", "lists_features")),
        )
        .filter(_FAILURE_CONDITION)
    )
    return _filter_referenced_names(conflicting_names, shift_claims, "turno")


def _evaluate_versions(
    subject_claims: DataFrame,
    shift_claims: DataFrame,
    merge_claims: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return each version's first ambiguous ``turno``, if any, and its ``guessed`` failure flag."""
    join_keys = ["version_id", "unidade_execucao"]
    subject_counts = merge_claims(subject_claims, "unidade_execucao").selectExpr(
        *join_keys, _SUBJECT_COUNT_EXPR
    )
    return (
        merge_claims(
            _aggregate_claims_per_version(
                join_lookup(shift_claims, subject_counts, join_keys, "left")
            ),
            "turno",
        )
        .groupBy("version_id")
        .agg(
            F.expr(f"min(if({_FAILURE_CONDITION}, turno, NULL)) turno"),
            F.expr("count(guessed) > 0 guessed"),
        )
    )


def _aggregate_claims_per_version(claims: DataFrame) -> DataFrame:
    """Aggregate to one claim per version and shift name; ``split`` flags multiple variants."""
    shift_count = "if(stored, 1, subjects * groups)"
    member_hash, variant = (
        f"if({shift_count} > 0, {column}, NULL)" for column in ("member", "variant")
    )
    return claims.groupBy("version_id", "turno").agg(
        F.expr(f"min({member_hash}) AS lowest"),
        F.expr(f"max({member_hash} + int({shift_count} > 1)) AS highest"),
        F.expr(f"min({variant}) != max({variant}) AS split"),
        F.expr("bool_or(lists_features) AS lists_features"),
    )


def _alone(claims: DataFrame, name: str) -> DataFrame:
    return claims.withColumn("guessed", F.lit(None))


def _make_earlier_claims_merger(
    assumed_failures: DataFrame, num_versions: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that merges in earlier versions' claims, excluding ``assumed_failures``."""
    failure_flags = assumed_failures.selectExpr("version_id", "true AS guessed")

    def merge_claims(claims: DataFrame, name: str) -> DataFrame:
        if_valid_template = "if(guessed IS NULL AND lowest IS NOT NULL, {}, NULL)"
        aggregates = {
            "lowest_before": ("min", if_valid_template.format("lowest")),
            "highest_before": ("max", if_valid_template.format("highest")),
        }
        merged_cols = {
            "lowest": F.least("lowest", "lowest_before"),
            "highest": F.greatest("highest", "highest_before"),
        }
        if "split" in claims.columns:
            # Enrolments only distinguish shifts in the version that first inserts them.
            aggregates["first"] = (
                "min",
                if_valid_template.format("(version_id, split)"),
            )
            merged_cols["split"] = F.coalesce("first.split", "split")
        flagged_claims = join_lookup(claims, failure_flags, "version_id", "left")
        return with_prior_version_totals(
            flagged_claims, name, aggregates, num_versions
        ).withColumns(merged_cols)

    return merge_claims
