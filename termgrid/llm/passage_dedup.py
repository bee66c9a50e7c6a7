"""Find and remove long passages duplicated from an earlier document, exactly or with sparse edits.

Uses the seed-chain-align approach of long-read aligners (Li, "Minimap2", 2018): documents are joined
on shared word k-mers, each pair's matches are chained in order, and the words along each chain are
aligned. Seeds are minimizers (the lowest-hash k-mer in each window), so any sufficiently long shared
run produces the same seeds in both documents.

One earlier source is enough to remove a passage, so seed occurrences are not compared all-pairs.
Each is matched with the first occurrence in the corpus, the first with the same context, and the
previous one. The cost is therefore linear rather than quadratic in the number of copies.

All three may be only partial copies, so exact duplicates have a separate pass: every minimum-length
window not covered by the aligned chains is looked up by hash among the windows of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from termgrid.llm.chaining import align_chain, collinear_chains
from termgrid.llm.corpus import (
    SPACE_PATTERN,
    WORD_PATTERN,
    join_findings,
    deduplicate_by_doc_id,
    select_texts,
    remove_at_positions,
)
from termgrid.llm.words import (
    GOLDEN_RATIO_64,
    NGrams,
    mix64,
    ngrams,
    run_start_mask,
    slice_batches,
    split_words,
)
from termgrid.operators.partitioning import (
    join_lookup,
    materialize_join_keys,
    with_group_row_numbers,
)
from termgrid.runtime import Materializer, materialize, scratch_tables

_OCCURRENCES_PER_TASK = 4096
_EXCERPTS_PER_ROW = 1024

_PASSAGE_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "score",
)


@dataclass(frozen=True)
class SeedConfig:
    """Settings for seed selection and chaining.

    Seeds are ``words`` words long, and one is selected from every ``window`` consecutive k-mers.
    ``reach`` is the maximum gap in words between chained seeds, and the extension at each chain end.
    """

    words: int = 6
    window: int = 10
    reach: int = 64


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return passages of at least ``min_words`` words duplicated from a document with a lower id.

    A passage spans the zero-based word range [``start_word``, ``end_word``) of ``doc_id``; the
    ``source_`` columns locate the earlier copy. Its ``score`` is the number of matching words minus
    twice the number of edits, and no prefix or suffix scores below 0. Matching ignores case and
    punctuation. Passages with different sources may overlap; repeats within a document are ignored.
    The result covers every run of ``min_words`` words that appears unchanged in an earlier document.

    Null and empty texts have no passages. Rows with a null id are dropped, duplicate ids are
    counted once (see ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    if min_words < 2 * (config.words + config.window):
        raise ValueError("min_words is too short to be sure of two separate seeds.")
    texts = select_texts(deduplicate_by_doc_id(docs))
    with scratch_tables(docs.sparkSession) as keep:
        with scratch_tables(docs.sparkSession) as materialize_shared:
            with scratch_tables(docs.sparkSession) as materialize_seeds:
                shared = materialize_shared(
                    _find_shared_seeds(materialize_seeds(_extract_seeds(texts, config)))
                )
            chains = keep(_chain_anchors(_build_anchors(shared), config))
            candidate_spans = keep(_find_candidate_spans(shared, config, min_words))
        aligned = keep(
            _align(
                _extract_chain_excerpts(texts, chains, config.reach),
                config.reach,
                min_words,
            )
        )
        passages = aligned.unionByName(
            _find_exact_repeats(texts, candidate_spans, aligned, min_words, keep)
        )
        return materialize(
            passages.groupBy(*_PASSAGE_COLUMNS[:-1]).agg(F.max("score").alias("score"))
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages, returning ``doc_id``, a ``repeats`` flag, ``n_cut_words`` and the new ``text``.

    Words are removed with their trailing whitespace. Texts with no passages, including nulls, are
    unchanged.
    """
    spans_to_remove = (
        _trim_overlapping_passages(passages)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    )
    positions = F.flatten(
        F.transform(
            "spans", lambda span: F.sequence(span["start_word"], span["end_word"] - 1)
        )
    ).cast("array<int>")
    words = F.regexp_extract_all(
        "text", F.lit(f"{SPACE_PATTERN}*{WORD_PATTERN}{SPACE_PATTERN}*"), 0
    )
    has_repeats = F.col("spans").isNotNull()
    return (
        deduplicate_by_doc_id(docs)
        .select("doc_id", "text")
        .transform(join_findings, spans_to_remove, "left")
        .select(
            "doc_id",
            has_repeats.alias("repeats"),
            F.when(has_repeats, F.size(positions))
            .otherwise(0)
            .cast("long")
            .alias("n_cut_words"),
            F.when(has_repeats, F.array_join(remove_at_positions(words, positions), ""))
            .otherwise(F.col("text"))
            .alias("text"),
        )
    )


def _trim_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Trim each passage to the words not covered by a preceding passage in the same document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return passages.select(
        "doc_id",
        F.greatest("start_word", max_previous_end).alias("start_word"),
        "end_word",
    ).filter("start_word < end_word")


def _extract_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"]).folded()
            hashes = words.hashes()
            seeds, run_extents = _select_minimizers(
                ngrams(hashes, words.offsets, config.words), config
            )
            yield pa.record_batch(
                {
                    "seed": seeds.hashes.view(np.int64),
                    "doc_id": batch["doc_id"].take(seeds.rows),
                    "at": seeds.positions.astype(np.int32),
                    "stutter": run_extents.astype(np.int32),
                    "context": _context_checksums(hashes, words.offsets, seeds, config),
                }
            )

    return texts.mapInArrow(
        generate_seeds, "seed long, doc_id long, at int, stutter int, context int"
    )


def _context_checksums(
    hashes: np.ndarray, offsets: np.ndarray, seeds: NGrams, config: SeedConfig
) -> np.ndarray:
    """Compute a checksum of the words within two windows of each seed."""
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes))
    seed_starts = offsets[seeds.rows] + seeds.positions
    low = np.maximum(seed_starts - 2 * config.window, offsets[seeds.rows])
    high = np.minimum(
        seed_starts + config.words + 2 * config.window, offsets[seeds.rows + 1]
    )
    return (prefix_sums[high] - prefix_sums[low]).astype(np.int32)


def _select_minimizers(kmers: NGrams, config: SeedConfig) -> tuple[NGrams, np.ndarray]:
    """Select the k-mers that have the minimum hash in at least one window.

    Runs of the same k-mer are downsampled, so each seed is returned with the distance to the last
    occurrence it represents.
    """
    num_windows = max(0, len(kmers.hashes) - config.window + 1)
    shifts = [slice(offset, offset + num_windows) for offset in range(config.window)]
    min_hashes = kmers.hashes[shifts[0]].copy()
    for shift in shifts[1:]:
        np.minimum(min_hashes, kmers.hashes[shift], out=min_hashes)
    in_same_doc = kmers.rows[shifts[0]] == kmers.rows[shifts[-1]]
    is_minimizer = np.zeros(len(kmers.hashes), bool)
    for shift in shifts:
        is_minimizer[shift] |= in_same_doc & (kmers.hashes[shift] == min_hashes)
    hashes, rows, positions = (column[is_minimizer] for column in kmers)
    is_run_start = (
        run_start_mask(hashes)
        | run_start_mask(rows)
        | run_start_mask(2 * positions // config.reach)
    )
    run_extents = positions[np.roll(is_run_start, -1)] - positions[is_run_start]
    return (
        NGrams(hashes[is_run_start], rows[is_run_start], positions[is_run_start]),
        run_extents,
    )


def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Return occurrences of seeds found in multiple documents, with the lowest id as ``first``.

    A seed is flagged ``hot`` if it has too many occurrences for a single task.
    """
    seed_stats = (
        seeds.groupBy("seed")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("n"),
        )
        .filter("first < last")
    )
    shared = seed_stats.select(
        "seed", "first", (F.col("n") > _OCCURRENCES_PER_TASK).alias("hot")
    )
    return join_lookup(seeds, shared, "seed")


def _build_anchors(shared: DataFrame) -> DataFrame:
    """Match each seed occurrence with the first, first same-context and previous occurrences.

    Hot seeds get the same matches through aggregations and joins, which spread the skewed keys
    across many tasks.
    """
    seed_window = Window.partitionBy("seed").orderBy("doc_id", "at")
    context_window = Window.partitionBy("seed", "context").orderBy("doc_id", "at")
    location = F.struct("doc_id", "at")
    source_columns = {
        "first": F.first(location).over(
            seed_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "alike": F.first(location).over(
            context_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "previous": F.lag(location).over(seed_window),
    }
    occurrence_columns = "seed", "context", "doc_id", "at"
    regular_matches = (
        shared.filter("NOT hot").select(*occurrence_columns).withColumns(source_columns)
    )

    hot_seeds = shared.filter("hot").select(*occurrence_columns)
    ranked = with_group_row_numbers(hot_seeds, "rank", ["seed"], ["doc_id", "at"])
    previous = ranked.select(
        "seed", (F.col("rank") + 1).alias("rank"), location.alias("previous")
    )
    hot_matches = ranked.join(previous, ["seed", "rank"]).drop("rank")
    for name, key in {"first": ["seed"], "alike": ["seed", "context"]}.items():
        hot_matches = join_lookup(
            hot_matches, hot_seeds.groupBy(key).agg(F.min(location).alias(name)), key
        )

    distinct_sources = (
        "array(first, nullif(alike, first), nullif(nullif(previous, first), alike))"
    )
    return (
        regular_matches.unionByName(hot_matches)
        .selectExpr("doc_id", "at", f"explode({distinct_sources}) AS source")
        .filter("source.doc_id < doc_id")
        .selectExpr(
            "doc_id", "at", "source.doc_id AS source_doc_id", "source.at AS source_at"
        )
    )


def _chain_anchors(anchors: DataFrame, config: SeedConfig) -> DataFrame:
    """Return each document pair's chains that span two non-overlapping seeds, with unique ids."""

    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, source_positions = [], [], []
            position_lists = zip(
                _iter_lists(batch["places"]), _iter_lists(batch["source_places"])
            )
            for row, pair in enumerate(position_lists):
                for chain in collinear_chains(
                    list(zip(*pair)), config.reach, config.reach
                ):
                    if chain[-1][0] - chain[0][0] >= config.words:
                        rows.append(row)
                        positions.append([x for x, _ in chain])
                        source_positions.append([y for _, y in chain])
            yield (
                batch.select(["doc_id", "source_doc_id"])
                .take(pa.array(rows, pa.int64()))
                .append_column("places", pa.array(positions, pa.list_(pa.int32())))
                .append_column(
                    "source_places", pa.array(source_positions, pa.list_(pa.int32()))
                )
            )

    doc_pairs = (
        anchors.groupBy("doc_id", "source_doc_id")
        .agg(F.collect_list(F.struct("at", "source_at")).alias("anchors"))
        .selectExpr(
            "doc_id",
            "source_doc_id",
            "anchors.at AS places",
            "anchors.source_at AS source_places",
        )
        .filter(F.array_max("places") - F.array_min("places") >= config.words)
    )
    return doc_pairs.mapInArrow(
        build_chains,
        "doc_id long, source_doc_id long, places array<int>, source_places array<int>",
    ).withColumn("chain", F.monotonically_increasing_id())


def _extract_chain_excerpts(
    texts: DataFrame, chains: DataFrame, reach: int
) -> DataFrame:
    """Extract the hashed ``words`` around each chain in both documents, starting at ``first_word``.

    Each text is split into words once and reused across chains. Texts referenced by very many
    chains are salted and replicated to spread the work across tasks.
    """
    chain_sides = chains.selectExpr(
        "chain",
        "stack(2, doc_id, places, source_doc_id, source_places) AS (doc_id, places)",
    )
    hot_docs = materialize_join_keys(
        chain_sides.groupBy("doc_id")
        .agg(F.ceil(F.count("*") / _EXCERPTS_PER_ROW).alias("copies"))
        .filter("copies > 1")
    )
    num_salts = F.coalesce("copies", F.lit(1))
    salted_sides = (
        chain_sides.join(hot_docs, "doc_id", "left")
        .groupBy("doc_id", F.pmod(F.xxhash64("chain"), num_salts).alias("copy"))
        .agg(F.collect_list(F.struct("chain", "places")).alias("sides"))
    )
    salted_texts = texts.join(hot_docs, "doc_id", "left").select(
        "doc_id", "text", F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("copy")
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"]).folded()
            hashes_by_row = np.split(
                words.hashes().astype(np.uint32), words.offsets[1:-1]
            )
            flat_sides = pa.Table.from_struct_array(batch["sides"].flatten())
            flat_sides = flat_sides.append_column(
                "row", batch["sides"].value_parent_indices()
            )
            for chunk in flat_sides.to_batches(_EXCERPTS_PER_ROW):
                position_lists = _iter_lists(chunk["places"])
                spans = [
                    slice(max(0, positions[0] - reach), positions[-1] + reach)
                    for positions in position_lists
                ]
                rows = chunk["row"].to_pylist()
                yield pa.record_batch(
                    {
                        "chain": chunk["chain"],
                        "doc_id": batch["doc_id"].take(chunk["row"]),
                        "places": chunk["places"],
                        "first_word": [span.start for span in spans],
                        "words": [
                            hashes_by_row[row][span].tobytes()
                            for row, span in zip(rows, spans)
                        ],
                    }
                )

    return salted_texts.join(salted_sides, ["doc_id", "copy"]).mapInArrow(
        extract_excerpts,
        "chain long, doc_id long, places array<int>, first_word long, words binary",
    )


def _align(excerpts: DataFrame, reach: int, min_words: int) -> DataFrame:
    def align_pair(target: dict, source: dict) -> Iterator[tuple[int, ...]]:
        a, b = (np.frombuffer(side["words"], np.uint32) for side in (target, source))
        a_offset = target["first_word"]
        b_offset = source["first_word"]
        chain = [
            (x - a_offset, y - b_offset)
            for x, y in zip(target["places"], source["places"])
        ]
        for a_start, a_end, b_start, b_end, score in align_chain(a, b, chain, reach):
            if a_end - a_start >= min_words:
                target_span = target["doc_id"], a_offset + a_start, a_offset + a_end
                yield *target_span, source[
                    "doc_id"
                ], b_offset + b_start, b_offset + b_end, score

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["later"], batch["source"], strict=True)
            passages = [
                row
                for pair in pairs
                for row in align_pair(*(side.as_py() for side in pair))
            ]
            if passages:
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*passages)],
                    list(_PASSAGE_COLUMNS),
                )

    excerpt = F.struct("doc_id", "places", "first_word", "words")
    return (
        excerpts.repartition("chain")
        .groupBy("chain")
        .agg(
            F.max_by(excerpt, "doc_id").alias("later"),
            F.min_by(excerpt, "doc_id").alias("source"),
        )
        .mapInArrow(
            align_batches, ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
        )
    )


def _find_candidate_spans(
    shared: DataFrame, config: SeedConfig, min_words: int
) -> DataFrame:
    """Find spans that may also occur in another document (``shared``) or an ``earlier`` one.

    Identical text has identical minimizers, so an exact repeat has a shared seed in every k-mer
    window in both documents. All exact repeats and their sources therefore lie within these spans.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("at")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    position = F.col("at")
    run_end = F.col("at") + F.col("stutter")
    conditions = {"shared": F.lit(True), "earlier": F.col("first") < F.col("doc_id")}
    span_starts = {}
    for kind, condition in conditions.items():
        extends_span = (
            position - F.max(F.when(condition, run_end)).over(preceding_window)
            <= config.window
        )
        shared = shared.withColumn(
            kind, F.when(condition & ~extends_span.eqNullSafe(True), position)
        )
        span_starts[kind] = F.when(condition, F.max(kind).over(running_window))
    span = F.struct("start_word", "end_word")
    return (
        shared.withColumns(span_starts | {"until": run_end})
        .unpivot(["doc_id", "until"], list(conditions), "kind", "start")
        .filter("start IS NOT NULL")
        .groupBy("doc_id", "kind", "start")
        .agg((F.max("until") + config.words + config.window - 1).alias("end_word"))
        .withColumn(
            "start_word", F.greatest(F.col("start") - config.window + 1, F.lit(0))
        )
        .filter(F.col("end_word") - F.col("start_word") >= min_words)
        .groupBy("doc_id")
        .agg(
            *(
                F.collect_list(F.when(F.col("kind") == kind, span)).alias(kind)
                for kind in conditions
            )
        )
    )


def _find_exact_repeats(
    texts: DataFrame,
    candidate_spans: DataFrame,
    found: DataFrame,
    length: int,
    keep: Materializer,
) -> DataFrame:
    """Find ``length``-word windows that occur in an earlier document and are not covered by ``found``.

    A window's source is its first occurrence. Windows that are consecutive in both documents are
    merged into one passage. Periodic text repeats the same window many times, so each distinct
    window is looked up once per document, with only the positions (``places``) needed to cover the
    words of all its occurrences.
    """

    def to_record_batch(
        batch: pa.RecordBatch, windows: NGrams, indices: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "hash": windows.hashes[indices].view(np.int64),
                "doc_id": batch["doc_id"].take(windows.rows[indices]),
                "at": windows.positions[indices],
            }
        )

    def extract_uncovered_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = _hash_windows(batch["text"], length)
            is_candidate, is_covered = (
                _is_covered_by_spans(windows, batch[name], length)
                for name in ("earlier", "cut")
            )
            indices = np.flatnonzero(is_candidate & ~is_covered)
            indices = indices[
                np.lexsort((windows.hashes[indices], windows.rows[indices]))
            ]
            is_run_start = run_start_mask(windows.hashes[indices]) | run_start_mask(
                windows.rows[indices]
            )
            is_needed = _mark_covering_positions(
                windows.positions[indices], is_run_start, length
            )
            indices = indices[is_needed]
            is_run_start = is_run_start[is_needed]
            offsets = np.append(np.flatnonzero(is_run_start), len(indices)).astype(
                np.int32
            )
            positions = pa.ListArray.from_arrays(offsets, windows.positions[indices])
            distinct_windows = to_record_batch(
                batch, windows, indices[is_run_start]
            ).drop_columns("at")
            yield distinct_windows.append_column("places", positions)

    def extract_source_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = _hash_windows(batch["text"], length)
            shared = np.flatnonzero(
                _is_covered_by_spans(windows, batch["shared"], length)
            )
            yield to_record_batch(
                batch,
                windows,
                shared[probe_bloom_filter(bloom_filter.value, windows.hashes[shared])],
            )

    covered_spans = F.collect_list(F.struct("start_word", "end_word")).alias("cut")
    candidate_spans = candidate_spans.join(
        _trim_overlapping_passages(found).groupBy("doc_id").agg(covered_spans),
        "doc_id",
        "left",
    )
    candidate_docs = keep(join_findings(texts, candidate_spans))
    target_docs = candidate_docs.filter("size(earlier) > 0")
    uncovered_windows = keep(
        target_docs.mapInArrow(
            extract_uncovered_windows, "hash long, doc_id long, places array<long>"
        )
    )
    bloom_filter = broadcast_bloom_filter(uncovered_windows.select("hash"))
    sources = (
        candidate_docs.mapInArrow(
            extract_source_windows, "hash long, doc_id long, at long"
        )
        .groupBy("hash")
        .agg(F.min(F.struct("doc_id", "at")).alias("source"))
    )
    diagonal_keys = "doc_id", "source_doc_id", "shift"
    rank = F.row_number().over(Window.partitionBy(*diagonal_keys).orderBy("at"))
    return (
        join_lookup(uncovered_windows, sources, "hash")
        .filter("source.doc_id < doc_id")
        .withColumn("at", F.explode("places"))
        .selectExpr(
            "doc_id", "at", "source.doc_id AS source_doc_id", "source.at - at AS shift"
        )
        .withColumn("run", F.col("at") - rank)
        .groupBy(*diagonal_keys, "run")
        .agg(F.min("at").alias("start_word"), (F.max("at") + length).alias("end_word"))
        .selectExpr(
            *_PASSAGE_COLUMNS[:4],
            "start_word + shift AS source_start_word",
            "end_word + shift AS source_end_word",
            "end_word - start_word AS score",
        )
    )


def _mark_covering_positions(
    places: np.ndarray, is_run_start: np.ndarray, length: int
) -> np.ndarray:
    """Mark a subset of each ``length``-word window's positions that covers the same words.

    ``places`` holds each window's positions in ascending order, with ``is_run_start`` flagging the
    first. For evenly spaced positions, both endpoints are marked, along with each farthest position
    in between that leaves no gap after the previously marked one.
    """
    gaps = np.where(np.roll(is_run_start, -1), length, np.roll(places, -1) - places)
    gap_changed = run_start_mask(gaps)
    steps = (
        np.arange(len(places)) - np.flatnonzero(gap_changed)[np.cumsum(gap_changed) - 1]
    )
    return steps % np.maximum(length // gaps, 1) == 0


def _hash_windows(texts: pa.Array, length: int) -> NGrams:
    """Hash every sliding window of ``length`` words by repeatedly doubling the window width."""
    words = split_words(texts).folded()
    hashes, width = words.hashes(), 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    rows = words.rows()
    starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
    return NGrams(hashes[starts], rows[starts], starts - words.offsets[rows[starts]])


def _is_covered_by_spans(
    windows: NGrams, spans: pa.ListArray, length: int
) -> np.ndarray:
    """Return a mask of the windows fully covered by the union of their document's ``spans``."""
    is_covered = np.zeros(len(windows.rows), bool)
    masks_by_row = np.split(
        is_covered, np.searchsorted(windows.rows, np.arange(1, len(spans)))
    )
    for row_mask, row_spans in zip(masks_by_row, spans.to_pylist(), strict=True):
        start = end = 0
        for low, high in sorted(
            (span["start_word"], span["end_word"]) for span in row_spans or ()
        ):
            start = low if low > end else max(start, end - length)
            end = max(end, high)
            row_mask[start : max(start, end - length + 1)] = True
    return is_covered


def _iter_lists(column: pa.ListArray) -> Iterator[list[int]]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy().tolist()
    return (values[start:end].tolist() for start, end in zip(offsets, offsets[1:]))
