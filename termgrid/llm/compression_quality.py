"""Score text quality by comparing compression with dictionaries trained on good and bad text.

Zstandard dictionaries are trained on labeled texts. A text's margin is the number of bytes the good
dictionary saves over the bad one, per input byte, and logistic regression maps it to a probability.
Highly repetitive text compresses well with either dictionary, so the model also uses the
compression ratio as a feature.

Texts are compressed in short, independent frames. In a single long frame the compressor quickly
adapts to the text itself, after which both dictionaries perform equally well.

The regression must be fitted on held-out texts, so training uses two-fold cross-fitting: each fold
trains a dictionary pair and is scored with the other fold's pair. New texts use the mean of both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.corpus import select_texts
from termgrid.llm.words import slice_batches
from termgrid.runtime import scratch_tables

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 2048
_FRAME_BYTES = 256

# A dictionary large enough to hold its entire training sample would overfit its entropy tables.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 4
_MIN_TRAINED_BYTES = 1024


class DictionaryPair(NamedTuple):
    """Zstandard dictionaries for bad and good text."""

    bad: bytes
    good: bytes


class CompressionModel(NamedTuple):
    """Dictionary pairs and logistic regression coefficients (margin, log ratio, intercept)."""

    pairs: Sequence[DictionaryPair]
    coefficients: Sequence[float]


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_chunks: int = 2000,
    dictionary_bytes: int = 1 << 19,
) -> CompressionModel:
    """Fit the model on documents whose ``label`` is 1 (good) or 0 (bad).

    Up to ``max_examples`` labeled documents are sampled by id hash and deduplicated by label and
    text. They are split into 2 kB chunks, and at most ``max_chunks`` chunks are collected to train
    each dictionary.

    Other label values, null labels and labels with no matching document are ignored; conflicting
    labels resolve to bad. If either class has no examples, every text gets the same score.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            select_texts(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .select("label", "text")
            .distinct()
        )
        folds = [
            examples.filter(F.pmod(F.xxhash64("text"), 2) == fold_idx)
            for fold_idx in (0, 1)
        ]
        pairs = [
            _train_dictionaries(fold, max_chunks, dictionary_bytes) for fold in folds
        ]
        held_out = (
            _compute_compression_features(folds[0], pairs[1:])
            .union(_compute_compression_features(folds[1], pairs[:1]))
            .toArrow()
        )
    held_out = held_out.sort_by([(name, "ascending") for name in held_out.column_names])
    features = np.column_stack(
        [held_out["margin"].to_numpy(), np.log(held_out["ratio"].to_numpy())]
    )
    return CompressionModel(
        pairs, fit_platt_scaling(features, held_out["label"].to_numpy()).tolist()
    )


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``margin`` and ``ratio``, and quality ``score``.

    The score ranges from 0 to 1 and depends only on the text, so identical texts score the same.
    Null and empty texts have a margin of 0 and a ratio of 1. Rows are scored independently, so null
    and duplicate ids pass through; other columns are ignored.
    """
    margin_coef, log_ratio_coef, intercept = model.coefficients
    log_odds = (
        margin_coef * F.col("margin") + log_ratio_coef * F.log("ratio") + intercept
    )
    return _compute_compression_features(select_texts(docs), model.pairs).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit one weight per feature and an intercept. Platt's label smoothing keeps them finite."""
    num_good = int(labels.sum())
    num_bad = int((1 - labels).sum())
    weights = np.append(
        np.zeros(features.shape[1]), np.log((num_good + 1) / (num_bad + 1))
    )
    if not num_good or not num_bad:
        return weights
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([features, np.ones(len(features))])

    def log_loss(candidate: np.ndarray) -> float:
        return float(
            (
                np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
            ).sum()
        )

    for _ in range(40):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        newton_step = np.linalg.pinv(hessian) @ (features.T @ (probabilities - targets))
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)),
            key=log_loss,
        )
    return weights


def _train_dictionaries(
    examples: DataFrame, max_chunks: int, max_bytes: int
) -> DictionaryPair:
    """Train equally sized dictionaries so that vocabulary size does not favor the majority class.

    Falls back to raw-content dictionaries when the samples are too small or too few to train on.
    """
    samples = [
        _chunks(examples.filter(F.col("label") == label), max_chunks)
        for label in (0, 1)
    ]
    sample_bytes = min(sum(map(len, chunks)) for chunks in samples)
    trained_size = min(max_bytes, sample_bytes // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)

    def train(chunks: list[bytes]) -> bytes:
        frames = [frame for chunk in chunks for frame in _split_into_frames(chunk)]
        return zstandard.train_dictionary(
            trained_size, frames, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()

    if trained_size >= _MIN_TRAINED_BYTES:
        with suppress(zstandard.ZstdError):
            return DictionaryPair(*map(train, samples))
    return DictionaryPair(
        *(b"".join(chunks)[: min(max_bytes, sample_bytes)] for chunks in samples)
    )


def _chunks(examples: DataFrame, max_chunks: int) -> list[bytes]:
    content = F.col("content")
    starts = F.sequence(F.lit(1), F.length(content), F.lit(_CHUNK_BYTES))
    return (
        examples.filter("text != ''")
        .select(F.col("text").cast("binary").alias("content"))
        .select(content, F.explode(starts).alias("start"))
        .select(
            F.substring(content, F.col("start"), F.lit(_CHUNK_BYTES)).alias("chunk")
        )
        .orderBy(F.xxhash64("chunk"))
        .limit(max_chunks)
        .toArrow()["chunk"]
        .to_pylist()
    )


def _compute_compression_features(
    df: DataFrame, pairs: Sequence[DictionaryPair]
) -> DataFrame:
    """Replace ``text`` with its ``margin`` and ``ratio``, averaged over the dictionary pairs."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors_by_class = [
            [_build_compressor(content) for content in dictionaries]
            for dictionaries in zip(*pairs)
        ]
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            lengths = np.maximum([len(text) for text in texts], 1)
            text_frames = [_split_into_frames(text) for text in texts]
            bad_sizes, good_sizes = (
                np.mean(
                    [
                        _compressed_sizes(compressor, text_frames)
                        for compressor in compressors
                    ],
                    axis=0,
                )
                for compressors in compressors_by_class
            )
            yield (
                batch.drop_columns("text")
                .append_column("margin", (bad_sizes - good_sizes) / lengths)
                .append_column(
                    "ratio", np.minimum(np.minimum(bad_sizes, good_sizes) / lengths, 1)
                )
            )

    output_template = df.drop("text").selectExpr("*", "0D AS margin", "0D AS ratio")
    return df.mapInArrow(compute_features, output_template.schema)


def _split_into_frames(text: bytes) -> list[bytes]:
    """Split the full text into frames. Empty input returns one empty frame."""
    return [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text) or 1, _FRAME_BYTES)
    ]


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, text_frames: list[list[bytes]]
) -> list[int]:
    return [sum(map(len, map(compressor.compress, frames))) for frames in text_frames]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )
