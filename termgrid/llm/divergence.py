"""Quality filters that reject texts whose distributions diverge from their language's reference.

Each text is summarized by two histograms: one over character classes and one over the language's
most frequent words. Both are compared with the language's reference using Jensen-Shannon distance.
The first detects all-caps text and symbol noise; the second detects menus and keyword lists, which
lack function words. All logic uses Spark SQL expressions, and document text is never shuffled.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.corpus import let, text_or_empty
from termgrid.operators.partitioning import with_costly_columns
from termgrid.runtime import materialize, scratch_tables

# The characters counted as ``n_symbols``.
SYMBOLS = "#*$%&|<>"

_CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"

# Matches the bulk of a text: whitespace, lowercase ASCII letters, and digits that follow a digit.
_PLAIN_CHARS_PATTERN = (
    f"[ {_CONTROL_WHITESPACE}{string.ascii_lowercase}]+|(?<=[0-9])[0-9]+"
)

# Regex character classes, without the brackets. All other characters fall into a symbol class.
_CHAR_CLASSES = {
    "lower case": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "white space": r"\p{Z}",
    "upper case": r"\p{Lu}\p{Lt}",
    "numbers": r"\p{N}",
    "punctuation": r""".,;:'"…、。，：；\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}""",
    "exclamation": "!?¡¿！？",
}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)

_LETTER_PATTERN = r"[\p{L}\p{M}]"

_WINDOW_WORDS = 5

_COMMON_WORDS = 16
_MIN_DOCUMENTS = 8
_MAX_BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    The character distance requires at least ``min_chars`` characters, and the word distance at
    least ``min_tokens`` words. Short texts diverge from the reference through sampling noise
    alone, so ``chance_factor`` times the expected divergence at the text's length is added to the
    squared threshold.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.16
    max_word_distance: float = 0.28
    min_chars: int = 80
    min_tokens: int = 40
    chance_factor: float = 2.0


def fit_reference_distributions(
    docs: DataFrame,
    n_common_words: int = _COMMON_WORDS,
    min_documents: int = _MIN_DOCUMENTS,
) -> DataFrame:
    """Fit ``char_shares``, ``common_words`` and ``word_shares`` per ``lang`` from all texts.

    The character shares are medians across texts, making them robust to a minority of outliers.
    Languages with fewer than ``min_documents`` non-empty texts get no reference. Texts without a
    language share a character-only reference.
    """
    texts = _prepare_texts(docs).filter("text != ''")
    n_spaces = _count_occurrences(_normalize_whitespace(), F.lit(" ")) - 1
    features = with_costly_columns(
        texts, marks=_extract_special_chars(), n_spaces=n_spaces
    )
    char_references = _fit_char_references(
        with_costly_columns(features, shares=_char_distribution()), min_documents
    )
    with scratch_tables(docs.sparkSession):
        return materialize(
            char_references.join(
                _fit_word_references(texts, n_common_words), "lang", "left"
            )
        )


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``METRIC_COLUMNS`` computed over its full text.

    ``base_failed`` flags texts with too few words, or too many words in repeated 5-grams. ``kept``
    is false for those and for texts that strictly exceed a distance threshold. If a text is too
    short or its language has no reference, the distance is null and does not cause a rejection.
    Null and empty texts have no words and fail. Rows are evaluated independently, so null and
    duplicate ids pass through. Other columns are ignored.
    """
    return _evaluate_rows(docs, references, thresholds).select(
        "row.doc_id", *METRIC_COLUMNS
    )


def evaluate_corpus(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate documents as ``evaluate_documents`` does, using references fitted on this corpus.

    Saves one scan by fitting the character references on the computed histograms, not the texts.
    """
    with scratch_tables(docs.sparkSession) as persist:
        texts = _prepare_texts(docs).withColumn("row", F.struct("row.doc_id"))
        word_references = persist(_fit_word_references(texts, _COMMON_WORDS))
        metrics = persist(
            _compute_text_metrics(_with_references(texts, word_references), thresholds)
        )
        char_references = persist(
            _fit_char_references(metrics.filter("n_chars > 0"), _MIN_DOCUMENTS)
        )
        results = _apply_thresholds(
            _with_references(metrics, char_references), thresholds
        )
        return materialize(results.select("row.doc_id", *METRIC_COLUMNS))


def drop_outlier_documents(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, preserving all columns."""
    return _evaluate_rows(docs, references, thresholds).filter("kept").select("row.*")


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(
            F.zip_with(
                distribution, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
            )
        )
        / 2
    )
    return F.sqrt(F.abs(divergence))


def _evaluate_rows(
    docs: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    return _apply_thresholds(
        _compute_text_metrics(
            _with_references(_prepare_texts(docs), references), thresholds
        ),
        thresholds,
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    raw_language = (
        F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    )
    language = F.coalesce(raw_language, F.lit("")).alias("lang")
    return docs.select(
        F.struct("*").alias("row"), language, text_or_empty().alias("text")
    )


def _with_references(df: DataFrame, references: DataFrame) -> DataFrame:
    if references.count() <= _MAX_BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    return df.join(references, "lang", "left")


def _compute_text_metrics(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Replace ``text`` with its count metrics, character ``shares`` and ``word_distance``."""
    df = with_costly_columns(
        texts, spaced=_normalize_whitespace(), marks=_extract_special_chars()
    )
    df = with_costly_columns(
        df, pieces=F.split("spaced", " "), n_chars=F.length("text")
    )
    words = F.array_remove("pieces", "")
    df = with_costly_columns(df, words=words, n_spaces=F.size("pieces") - 2)
    lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.btrim(line, F.lit(f" {_CONTROL_WHITESPACE}")) != "",
    )
    return with_costly_columns(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=(F.col("n_chars") - F.col("n_spaces")).cast("long"),
        n_symbols=F.length(F.regexp_replace("marks", f"[^{SYMBOLS}]+", "")).cast(
            "long"
        ),
        n_dup_lines=let(lines, _count_duplicates).cast("long"),
        n_repeat_words=_count_repeated_words(F.col("words")).cast("long"),
        shares=_char_distribution(),
        word_distance=F.when(
            F.size("words") >= max(thresholds.min_tokens, 1),
            jensen_shannon_distance(_word_distribution(), F.col("word_shares")),
        ),
    ).drop("text", "spaced", "marks", "pieces", "words", "common_words")


def _apply_thresholds(metrics: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    char_distance = F.when(
        F.col("n_chars") >= max(thresholds.min_chars, 1),
        jensen_shannon_distance(F.col("shares"), F.col("char_shares")),
    )
    df = with_costly_columns(metrics, char_distance=char_distance).withColumn(
        "word_distance",
        F.when(F.col("char_shares").isNotNull(), F.col("word_distance")),
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, reference_col: str, sample_size_col: str
    ) -> Column:
        expected_divergence = F.try_divide(
            F.size(reference_col) - 1, 8 * math.log(2) * F.col(sample_size_col)
        )
        max_divergence = threshold**2 + thresholds.chance_factor * expected_divergence
        return F.coalesce(F.col(distance_col) ** 2 > max_divergence, F.lit(False))

    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    is_char_outlier = exceeds_threshold(
        "char_distance", thresholds.max_char_distance, "char_shares", "n_chars"
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, "word_shares", "n_words"
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def _fit_char_references(histograms: DataFrame, min_documents: int) -> DataFrame:
    # Rounding leaves at most 1,001 distinct values, bounding the exact median's aggregation state.
    medians = [
        F.median(F.round(F.col("shares")[i], 3)) for i in range(len(_CHAR_CLASSES) + 1)
    ]
    return (
        histograms.groupBy("lang")
        .agg(F.count("*").alias("texts"), F.array(*medians).alias("medians"))
        .filter(F.col("texts") >= min_documents)
        .select(
            "lang",
            _divide_by_total(F.col("medians"), _array_sum(F.col("medians"))).alias(
                "char_shares"
            ),
        )
    )


def _fit_word_references(texts: DataFrame, n_common_words: int) -> DataFrame:
    """Fit each language's word distribution, normalizing tokens to their lowercase leading letters.

    Raw tokens are aggregated first, so each distinct token is normalized only once.
    """
    normalized_word = F.regexp_extract(F.lower("spelling"), f"^{_LETTER_PATTERN}*", 0)
    word_counts = (
        texts.filter("lang != ''")
        .select(
            "lang", F.explode(F.split(_normalize_whitespace(), " ")).alias("spelling")
        )
        .filter("spelling != ''")
        .groupBy("lang", "spelling")
        .count()
        .groupBy("lang", normalized_word.alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    is_word = F.col("word") != ""
    frequency_window = Window.partitionBy("lang").orderBy(
        is_word.desc(), F.desc("count"), "word"
    )
    entry = F.when(is_word, F.struct("rank", "word", "count"))
    top_words = (
        word_counts.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    return top_words.join(totals, "lang").select(
        "lang",
        F.col("top.word").alias("common_words"),
        _distribution_with_remainder(F.col("top.count"), F.col("total")).alias(
            "word_shares"
        ),
    )


def _normalize_whitespace() -> Column:
    """Replace control whitespace in ``text`` with spaces and prepend a space."""
    return F.concat(
        F.lit(" "), F.regexp_replace("text", f"[{_CONTROL_WHITESPACE}]", " ")
    )


def _extract_special_chars() -> Column:
    """Strip plain characters from ``text``, leaving the few that need to be classified."""
    return F.regexp_replace("text", _PLAIN_CHARS_PATTERN, "")


def _char_distribution() -> Column:
    """Compute character class shares, using a lookup table for Latin-1 and regexes for the rest."""
    latin1_chars = "".join(map(chr, range(1, 256)))
    patterns = [*(f"[{char_class}]" for char_class in _CHAR_CLASSES.values()), "(?s)."]
    class_ids = (
        next(i for i, pattern in enumerate(patterns) if regex.match(pattern, c))
        for c in latin1_chars
    )

    def count_by_class(encoded: Column, unmapped_chars: Column) -> Column:
        lowercase_count, whitespace_count, *other_counts = (
            _count_occurrences(encoded, F.lit(str(class_id)))
            + F.length(F.regexp_replace(unmapped_chars, f"[^{char_class}]+", ""))
            for class_id, char_class in enumerate(_CHAR_CLASSES.values())
        )
        plain_count = F.length("text") - F.length("marks") - F.col("n_spaces")
        return F.array(
            plain_count + lowercase_count,
            F.col("n_spaces") + whitespace_count,
            *other_counts,
        )

    class_counts = let(
        F.translate("marks", latin1_chars, "".join(map(str, class_ids))),
        lambda encoded: let(
            F.regexp_replace(encoded, r"\d+", ""),
            lambda unmapped: count_by_class(encoded, unmapped),
        ),
    )
    return _distribution_with_remainder(class_counts, F.length("text"))


def _word_distribution() -> Column:
    """Compute word shares by extracting common words in one pass and counting only the matches."""
    pattern = F.concat(
        F.lit(" (?:"),
        F.array_join("common_words", "|"),
        F.lit(f")(?!{_LETTER_PATTERN})"),
    )
    matches = F.array_join(F.regexp_extract_all(F.lower("spaced"), pattern, 0), " ")
    space = F.lit(" ")
    counts = let(
        F.concat(matches, space),
        lambda matched_text: F.transform(
            "common_words",
            lambda word: _count_occurrences(matched_text, F.concat(space, word, space)),
        ),
    )
    return _distribution_with_remainder(counts, F.size("words"))


def _count_occurrences(text: Column, substring: Column) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, substring, F.lit(""))
    )
    return (removed_bytes / F.octet_length(substring)).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated 5-grams, sorting their hashes to find duplicates in O(n log n).

    N-grams that extend past either end of the text are each padded differently, so never match.
    """

    def count_words_in_duplicates(hashes: Column) -> Column:
        n_repeated = let(_repeated_positions(hashes), _count_covered_words)
        return F.when(_count_duplicates(hashes) > 0, n_repeated).otherwise(0)

    def extend_ngrams(ngrams: Column, padding: list) -> Column:
        def hash_with_lagged(values: Column) -> Column:
            return F.zip_with(
                F.concat(F.lit(padding), values), values, lambda a, b: F.xxhash64(a, b)
            )

        return let(ngrams, hash_with_lagged)

    # Hashing each n-gram with the one len(padding) positions earlier builds 2-, 4- and 5-grams.
    ngram_hashes = reduce(extend_ngrams, ([""], [0, 0], [0]), words)
    return F.when(
        F.size(words) > _WINDOW_WORDS, let(ngram_hashes, count_words_in_duplicates)
    ).otherwise(0)


def _repeated_positions(hashes: Column) -> Column:
    """Return the sorted positions of hashes that occur more than once.

    Positions are packed into the low bits of the hashes, since integers sort faster than structs.
    """

    def find_adjacent_duplicates(keys: Column, position_mask: Column) -> Column:
        def hashes_match(key: Column, other_key: Column) -> Column:
            key_hash, other_hash = (
                hashes[k.bitwiseAND(position_mask)] for k in (key, other_key)
            )
            return (
                key.bitwiseOR(position_mask) == other_key.bitwiseOR(position_mask)
            ) & (key_hash == other_hash)

        duplicate_keys = F.filter(
            keys,
            lambda key, i: hashes_match(key, F.get(keys, i - 1))
            | hashes_match(key, F.get(keys, i + 1)),
        )
        return F.sort_array(
            F.transform(duplicate_keys, lambda key: key.bitwiseAND(position_mask))
        )

    def sort_and_find_duplicates(position_mask: Column) -> Column:
        keys = F.transform(
            hashes,
            lambda hash_value, pos: hash_value.bitwiseOR(position_mask)
            - position_mask
            + pos,
        )
        return let(
            F.sort_array(keys),
            lambda sorted_keys: find_adjacent_duplicates(sorted_keys, position_mask),
        )

    return let(
        F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long") - 1,
        sort_and_find_duplicates,
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    return _array_sum(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _distribution_with_remainder(counts: Column, total: Column) -> Column:
    return _divide_by_total(
        let(
            counts, lambda values: F.concat(values, F.array(total - _array_sum(values)))
        ),
        total,
    )


def _divide_by_total(values: Column, total: Column) -> Column:
    return let(
        total,
        lambda denominator: F.transform(
            values, lambda value: F.try_divide(value, denominator)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
