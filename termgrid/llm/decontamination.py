"""Detect training documents that contain a benchmark item, including edited or paraphrased copies.

Each item's rare word n-grams are used as seeds. Corpus passages are joined to benchmark items on
these seeds, and each candidate pair is scored with word-level Smith-Waterman alignment.

An n-gram's rarity is based on the corpus frequencies of its words. Its own frequency is ignored,
because an item that leaked a million times must still be detected, as must text shared by many
items. The corpus is scanned twice, and only passages containing seeds are shuffled. The benchmark
can be any size, since only two Bloom filters are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.alignment import local_alignment
from termgrid.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from termgrid.llm.corpus import (
    join_findings,
    let,
    deduplicate_by_doc_id,
    select_texts,
    text_or_empty,
)
from termgrid.llm.words import (
    EncodedWords,
    hash_strings,
    list_array,
    ngrams,
    slice_batches,
    split_words,
)
from termgrid.operators.partitioning import join_lookup
from termgrid.runtime import materialize, scratch_tables

_MATCH, _EDIT = 2, 1
_MIN_SEEDS = 2

# Sentinel hash for item words that do not appear in the passage.
_ABSENT_WORD = 0


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Seed selection settings and alignment score thresholds for leak detection.

    A seed is an n-gram of ``seed_words`` words with a total surprisal of at least ``seed_bits``
    bits, regardless of how many items contain it. Each item keeps its rarest n-grams even if they
    fall below that threshold. A passage extends ``reach`` words beyond its seeds and needs two
    seed hits to become a candidate for an item.

    A matching word scores 2 and an edit scores -1. An alignment is a leak if it reaches
    ``min_similarity`` times the item's maximum score, or the score of ``sure_words`` matching
    words. It must also reach the score of ``least_words`` matching words, unless the entire item
    matches.
    """

    seed_words: int = 3
    seed_bits: float = 28.0
    reach: int = 32
    min_similarity: float = 0.5
    sure_words: int = 13
    least_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return the best alignment for each leaked (``doc_id``, ``item_id``) pair.

    Each row has the alignment's ``score``, its ``similarity`` (1 for an exact copy of the item)
    and its span from ``start_word`` up to ``end_word``. Ties between passages go to the earliest.
    Matching ignores case and punctuation, and skips words with no letters or digits.

    Null and empty texts never match, nor do items too short for two seeds. Benchmark items are
    deduplicated, and a null ``item_id`` is reported as null. Documents with a null id are dropped,
    duplicate ids count once (see ``deduplicate_by_doc_id``), and other columns are ignored.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    with scratch_tables(docs.sparkSession) as persist:
        items = persist(_prepare_benchmark_items(benchmark, config.seed_words))
        vocabulary_filter = broadcast_bloom_filter(
            items.select(F.explode("item_words"))
        )
        seeds = persist(
            _select_rare_seeds(
                items, persist(_count_benchmark_words(texts, vocabulary_filter)), config
            )
        )
        passages = persist(
            _extract_candidate_passages(
                texts, broadcast_bloom_filter(seeds.select("seed")), config
            )
        )
        aligned = _align(
            _find_candidate_pairs(passages, seeds, config).join(items, "item")
        )

        max_score = _MATCH * F.col("item_length")
        min_score = F.lit(_MATCH * config.least_words)
        score_threshold = F.least(
            F.greatest(config.min_similarity * max_score, min_score),
            F.lit(_MATCH * config.sure_words),
            max_score,
        )
        leak = F.struct(
            "score",
            (F.col("score") / max_score).alias("similarity"),
            "start_word",
            "end_word",
        )
        sort_key = F.struct(-F.col("score"), "start_word", "item_length", "end_word")
        return materialize(
            aligned.filter(F.col("score") >= score_threshold)
            .groupBy("doc_id", "item_id")
            .agg(F.min_by(leak, sort_key).alias("leak"))
            .select("doc_id", "item_id", "leak.*")
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the number of leaked items for each ``doc_id``.

    ``item_id`` and ``similarity`` describe the best match, with ties going to the lowest id.
    """
    best_matches = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(best_matches, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents with no leaks, preserving all columns."""
    return join_findings(
        deduplicate_by_doc_id(docs), leaks.select("doc_id"), "left_anti"
    )


def _normalize_words(texts: pa.Array) -> EncodedWords:
    return split_words(texts).folded().non_empty()


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate the items, hash their words and n-grams, and assign each a surrogate key."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = words.hashes()
            item_ngrams = ngrams(hashes, words.offsets, seed_words)
            ngram_offsets = np.searchsorted(item_ngrams.rows, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": list_array(words.offsets, hashes.view(np.int64)),
                    "grams": list_array(
                        ngram_offsets, item_ngrams.hashes.view(np.int64)
                    ),
                }
            )

    return (
        benchmark.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
        .distinct()
        .mapInArrow(
            hash_items, "item_id long, item_words array<long>, grams array<long>"
        )
        .withColumn("item", F.monotonically_increasing_id())
    )


def _count_benchmark_words(texts: DataFrame, vocabulary_filter: Broadcast) -> DataFrame:
    """Count each benchmark ``word`` in the corpus. The null row holds the total word count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = hash_strings(words.vocabulary).view(np.int64)
            hits = probe_bloom_filter(vocabulary_filter.value, hashes)
            counts = np.bincount(words.codes, minlength=len(hashes))
            yield pa.record_batch({"word": hashes[hits], "count": counts[hits]})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(words.codes)]}
            )

    partial_counts = texts.mapInArrow(count_words, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_rare_seeds(
    items: DataFrame, word_counts: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    total_words = word_counts.filter("word IS NULL").agg(F.sum("count")).first()[0] or 0
    item_window = Window.partitionBy("item")
    word_surprisal = F.log2((total_words + 1) / (F.coalesce("count", F.lit(0)) + 1))
    ngram_surprisal = F.sum(word_surprisal).over(
        item_window.orderBy("at").rowsBetween(0, config.seed_words - 1)
    )
    item_ngrams = (
        items.select("item", "grams", F.posexplode("item_words").alias("at", "word"))
        .select("item", "at", "word", F.get("grams", F.col("at")).alias("seed"))
        .join(word_counts, "word", "left")
        .select("item", "seed", ngram_surprisal.alias("bits"))
        .filter("seed IS NOT NULL")
        .dropDuplicates(["item", "seed"])
    )
    items_per_seed = item_ngrams.groupBy("seed").agg(F.count("*").alias("holders"))
    min_surprisal = F.least(F.lit(config.seed_bits), F.median("bits").over(item_window))
    rank = F.row_number().over(item_window.orderBy("holders", F.desc("bits"), "seed"))
    is_rare = F.col("bits") >= min_surprisal
    return (
        join_lookup(item_ngrams, items_per_seed, "seed")
        .withColumn("chosen", is_rare | (rank <= _MIN_SEEDS))
        .filter("chosen")
        .select("seed", "item")
    )


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: Broadcast, config: LeakDetectionConfig
) -> DataFrame:
    """Extract the words around each cluster of Bloom filter hits, with its seeds and positions."""
    seed_words = config.seed_words
    context_words = config.reach

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = words.hashes()
            doc_ids = batch["doc_id"].to_numpy()
            doc_ngrams = ngrams(hashes, words.offsets, seed_words)
            hits = probe_bloom_filter(seed_filter.value, doc_ngrams.hashes)
            rows = doc_ngrams.rows[hits]
            positions = doc_ngrams.positions[hits]
            boundaries = (
                np.flatnonzero(
                    (np.diff(rows) != 0) | (np.diff(positions) > context_words)
                )
                + 1
            )
            passages = []
            for start, end in pairwise([0, *boundaries.tolist(), len(hits)]):
                if end - start >= _MIN_SEEDS:
                    row = rows[start]
                    first_word = max(0, int(positions[start]) - context_words)
                    doc_hashes = hashes[
                        words.offsets[row] : words.offsets[row + 1]
                    ].view(np.int64)
                    passages.append(
                        {
                            "doc_id": doc_ids[row],
                            "first_word": first_word,
                            "words": doc_hashes[
                                first_word : positions[end - 1]
                                + seed_words
                                + context_words
                            ],
                            "seeds": doc_ngrams.hashes[hits[start:end]].view(np.int64),
                            "places": positions[start:end] - first_word,
                        }
                    )
            if passages:
                yield pa.RecordBatch.from_pylist(passages)

    return texts.mapInArrow(
        extract_passages,
        "doc_id long, first_word long, words array<long>, seeds array<long>, places array<long>",
    )


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Return the passage-item pairs with enough seed hits, along with the words around the hits."""
    spans = (
        passages.select(
            "doc_id",
            "first_word",
            F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place"),
        )
        .join(seeds, "seed")
        .groupBy("doc_id", "first_word", "item")
        .agg(
            F.count("*").alias("hits"),
            F.greatest(F.min("place") - config.reach, F.lit(0)).alias("start"),
            (F.max("place") + config.seed_words + config.reach).alias("end"),
        )
        .filter(F.col("hits") >= _MIN_SEEDS)
    )
    return spans.join(passages, ["doc_id", "first_word"]).selectExpr(
        "doc_id",
        "item",
        "first_word + start AS first_word",
        "slice(words, int(start + 1), int(end - start)) AS words",
    )


def _alignment_pattern() -> Column:
    """Mask the ``item_words`` missing from the passage's ``words`` and trim the masked ends.

    This preserves the alignment: a missing word is always an edit, and leading or trailing ones
    do not affect the score.
    """

    def trim_absent_words(masked: Column) -> Column:
        is_present = F.transform(masked, lambda word: word != _ABSENT_WORD)
        first_pos, pos_from_end = (
            F.array_position(flags, True)
            for flags in (is_present, F.reverse(is_present))
        )
        return F.slice(
            masked,
            F.greatest(first_pos, F.lit(1)),
            F.size(masked) - pos_from_end - first_pos + 2,
        )

    def mask_if_absent(word: Column) -> Column:
        return F.when(F.array_contains("words", word), word).otherwise(_ABSENT_WORD)

    return let(F.transform("item_words", mask_if_absent), trim_absent_words)


def _align(pairs: DataFrame) -> DataFrame:
    """Align the candidate pairs, computing one alignment per passage and masked item pattern."""

    @F.arrow_udf("array<long>")
    def align(patterns: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            local_alignment(
                pattern.values.to_numpy(), passage.values.to_numpy(), _MATCH, _EDIT
            )
            for pattern, passage in zip(patterns, passages, strict=True)
        ]
        return pa.array(alignments, pa.list_(pa.int64()))

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the score filter.
    alignment = align.asNondeterministic()("pattern", "words")
    item = F.struct("item_id", F.size("item_words").alias("item_length"))
    pattern_groups = (
        pairs.withColumn("pattern", _alignment_pattern())
        .groupBy("doc_id", "first_word", "words", "pattern")
        .agg(F.collect_list(item).alias("items"))
    )
    return pattern_groups.withColumn("alignment", alignment).selectExpr(
        "doc_id",
        "inline(items)",
        "alignment[0] AS score",
        "first_word + alignment[1] AS start_word",
        "first_word + alignment[2] AS end_word",
    )
