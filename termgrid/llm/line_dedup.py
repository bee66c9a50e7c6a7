"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within edit distance k become equal after deleting at most k characters from each. Each
line emits hashes of these deletion variants as join keys, and the resulting candidate pairs are
verified by edit distance.

A line has as many variants as characters, so two lossless pruning steps run first. Exact duplicates
are reduced to their first occurrence. Then, since k edits leave at least one of k + 1 segments
intact, lines that share no segment with another line cannot match and are filtered out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.corpus import (
    WORD_PATTERN,
    let,
    deduplicate_by_doc_id,
    select_texts,
    with_rewritten_text,
    remove_at_positions,
)
from termgrid.llm.words import GOLDEN_RATIO_64, mix64, run_start_mask
from termgrid.operators.partitioning import join_lookup, spread
from termgrid.runtime import Materializer, materialize, scratch_tables

_VARIANTS_PER_BATCH = 500_000


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each line that duplicates an earlier one.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then zero-based ``line_no``, so duplicates
    within a document also count. A line is a duplicate if it equals an earlier line, or if the two
    are within ``max_edits`` character insertions, deletions and substitutions and both have at
    least ``min_length`` characters. ``source_doc_id`` and ``source_line_no`` identify the earliest
    exact match, falling back to the earliest near match, and ``edits`` is the edit distance to it.
    Lines with no words are never duplicates.

    Each allowed edit multiplies a line's variant count by its length, so ``max_edits`` above 1 is
    only practical for short lines. Rows with a null id are dropped, duplicate ids count once (see
    ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    return _detect_repeated_lines(
        select_texts(deduplicate_by_doc_id(docs)), max_edits, min_length
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_length: int = 20) -> DataFrame:
    """Return each ``doc_id``, its ``text`` without duplicate lines, and counts of removed lines.

    ``n_exact_lines`` counts exact duplicates and ``n_near_lines`` counts near duplicates, as
    defined by ``find_repeated_lines``. Null and empty texts are unchanged.
    """
    return _rewrite_without_repeated_lines(docs, max_edits, min_length).select(
        "doc_id", "row.text", "n_exact_lines", "n_near_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines as ``dedup_lines`` does, dropping documents that lose all their words.

    All columns are preserved regardless of name; only ``text`` and ``n_chars`` change.
    """
    n_lines_with_words = F.size(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    should_keep = F.col("gone").isNull() | (F.size("gone") < n_lines_with_words)
    return (
        _rewrite_without_repeated_lines(docs, max_edits, min_length)
        .filter(should_keep)
        .select("row.*")
    )


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance, capped at ``max_distance + 1``, in time linear in length."""
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and max_distance):
        return min(max(len(a), len(b)), max_distance + 1)
    suffix_pairs = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return 1 + min(edit_distance(*pair, max_distance - 1) for pair in suffix_pairs)


def _rewrite_without_repeated_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    docs = deduplicate_by_doc_id(docs)
    removals = (
        _detect_repeated_lines(select_texts(docs), max_edits, min_length)
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("gone"),
            F.count_if(F.col("edits") == 0).alias("n_exact_lines"),
            F.count_if(F.col("edits") > 0).alias("n_near_lines"),
        )
    )
    df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    df = df.join(removals, "doc_id", "left").fillna(
        0, ["n_exact_lines", "n_near_lines"]
    )
    deduplicated_text = F.array_join(
        remove_at_positions(F.split("text", "\n"), F.col("gone")), "\n"
    )
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(deduplicated_text)
    return with_rewritten_text(df, text)


def _detect_repeated_lines(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and below min_length.")
    line = F.col("line")
    with scratch_tables(texts.sparkSession) as persist:
        lines = persist(
            texts.select(
                "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
            )
            .filter(line.rlike(WORD_PATTERN))
            .withColumn("length", F.length(line))
            .select(
                F.struct("doc_id", "line_no").alias("place"),
                F.unhex(F.md5(line)).alias("digest"),
                F.when(F.col("length") >= min_length, _segment_keys(max_edits)).alias(
                    "segments"
                ),
            )
        )
        distinct_lines = persist(
            lines.groupBy("digest").agg(
                F.min("place").alias("source"),
                F.first("segments").alias("segments"),
                F.count("*").alias("copies"),
            )
        )
        exact_duplicates = (
            lines.join(
                distinct_lines.filter("copies > 1").select("digest", "source"), "digest"
            )
            .filter("place != source")
            .select("place", "source", F.lit(0).alias("edits"))
        )
        candidate_lines = persist(
            _fetch_candidate_lines(
                texts, persist(_find_candidate_lines(distinct_lines))
            )
        )
        near_duplicates = _match_near_duplicate_lines(
            candidate_lines, max_edits, persist
        )
        return materialize(
            exact_duplicates.unionByName(near_duplicates).selectExpr(
                "place.*",
                "source.doc_id AS source_doc_id",
                "source.line_no AS source_line_no",
                "edits",
            )
        )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The shorter line is split into segments, and the longer line probes every offset to which edits
    before and after a segment could have shifted it (Li et al., "Pass-Join", 2011).
    """
    keys, n_segments = [], max_edits + 1
    for length_diff in range(n_segments):
        shorter_length = F.col("length").cast("long") - length_diff
        for index in range(n_segments):
            start, end = (
                (shorter_length * boundary / n_segments).cast("int")
                for boundary in (index, index + 1)
            )
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = F.substring("line", start + shift + 1, end - start)
                keys.append(F.xxhash64(shorter_length, F.lit(index), segment))
    return F.array_distinct(F.array(*keys))


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Collect, per ``doc_id``, the ``line_nos`` of distinct lines with a shared segment key."""
    segments = distinct_lines.select("source.*", F.explode("segments").alias("segment"))
    shared_segments = (
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    return (
        join_lookup(segments, shared_segments, "segment", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def _fetch_candidate_lines(
    texts: DataFrame, candidate_line_nos: DataFrame
) -> DataFrame:
    """Return the position (``place``) and text of each candidate line."""
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "line_nos",
            lambda line_no: F.struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        ),
    )
    return (
        texts.join(candidate_line_nos, "doc_id")
        .select("doc_id", F.inline(selected_lines))
        .select(F.struct("doc_id", "line_no").alias("place"), "line")
    )


def _match_near_duplicate_lines(
    candidate_lines: DataFrame, max_edits: int, persist: Materializer
) -> DataFrame:
    """Self-join on deletion variants and return each line's earliest verified match as ``source``.

    Lines that produce a variant through the same deletions are equidistant, via that variant, from
    any other line. Each line is therefore paired only with the earliest line of each such group,
    which bounds its candidate pairs by line length rather than corpus size.
    """
    shared_variants = persist(
        _generate_deletion_variants(candidate_lines, max_edits)
        .withColumn("lines", F.count("*").over(Window.partitionBy("variant")))
        .filter("lines > 1")
        .select("variant", "deletions", F.struct("doc_id", "line_no").alias("place"))
    )
    first_occurrences = shared_variants.groupBy("variant", "deletions").agg(
        F.min("place").alias("source")
    )
    candidate_pairs = (
        join_lookup(shared_variants, first_occurrences.drop("deletions"), "variant")
        .filter("source < place")
        .select("place", "source")
        .distinct()
    )

    @F.arrow_udf("int")
    def edit_distance_udf(lines: pa.Array, source_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), source_lines.to_pylist(), strict=True)
        return pa.array([edit_distance(*pair, max_edits) for pair in pairs], pa.int32())

    verified_match = F.when(F.col("edits") <= max_edits, F.struct("source", "edits"))
    return (
        candidate_pairs.join(candidate_lines, "place")
        .join(candidate_lines.toDF("source", "source_line"), "source")
        .withColumn("edits", edit_distance_udf("line", "source_line"))
        .groupBy("place")
        .agg(F.min(verified_match).alias("match"))
        .filter("match IS NOT NULL")
        .select("place", "match.*")
    )


def _generate_deletion_variants(
    candidate_lines: DataFrame, max_edits: int
) -> DataFrame:
    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, n_buffered = [], 0
            for row, line in enumerate(batch["line"].to_pylist()):
                variants, deletions = _deletion_neighbourhood(line, max_edits)
                buffer.append((np.full(len(variants), row), variants, deletions))
                n_buffered += len(variants)
                if n_buffered >= _VARIANTS_PER_BATCH or row == len(batch) - 1:
                    rows, variants, deletions = map(np.concatenate, zip(*buffer))
                    buffer, n_buffered = [], 0
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(rows),
                            "line_no": batch["line_no"].take(rows),
                            "variant": variants.view(np.int64),
                            "deletions": deletions.view(np.int64),
                        }
                    )

    return spread(
        candidate_lines.select("place.*", "line"), "doc_id", "line_no"
    ).mapInArrow(
        emit_variants, "doc_id long, line_no int, variant long, deletions long"
    )


def _deletion_neighbourhood(line: str, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct variant's hash and a signature of all deletion sets that produce it.

    A polynomial hash allows vectorizing over the position of the last deletion using prefix sums.
    """
    char_codes = (
        np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
    )
    powers = np.cumprod(np.full(len(char_codes) + 1, GOLDEN_RATIO_64))
    hashes = [(char_codes * powers[1:]).sum(keepdims=True)]
    signatures = [np.zeros(1, np.uint64)]
    for n_deleted in range(max_edits):
        for deleted_positions in (
            combinations(range(len(char_codes)), n_deleted) if n_deleted else [()]
        ):
            remaining = (
                np.delete(char_codes, deleted_positions)
                if deleted_positions
                else char_codes
            )
            terms = remaining * powers[1 : len(remaining) + 1]
            shifted_sums = np.cumsum(remaining * powers[: len(remaining)])
            first_pos = (
                deleted_positions[-1] + 1 - n_deleted if deleted_positions else 0
            )
            hashes.append(
                (np.cumsum(terms) - terms + shifted_sums[-1] - shifted_sums)[first_pos:]
            )
            base_signature = np.uint64(
                hash(deleted_positions) % 2**63 if deleted_positions else 0
            )
            signatures.append(
                base_signature
                + np.arange(first_pos + 1, len(remaining) + 1, dtype=np.uint64)
            )
    hashes = np.concatenate(hashes)
    signatures = np.concatenate(signatures)
    order = np.argsort(hashes)
    hashes = hashes[order]
    signatures = signatures[order]
    starts = np.flatnonzero(run_start_mask(hashes))
    is_unique = np.diff(starts, append=len(hashes)) == 1
    return hashes[starts], np.where(
        is_unique, signatures[starts], np.add.reduceat(mix64(signatures), starts)
    )
