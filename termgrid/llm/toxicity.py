"""Train a toxicity classifier with positive-unlabelled (PU) learning, without labelled negatives.

The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). The loss on non-toxic text is estimated as the loss on unlabelled text minus the
share explained by the toxic class prior. That difference is clamped at zero, which stops the model
from overfitting to its few positives.

The model is linear in the densities of selected words and word stems. The whole corpus serves as
the unlabelled set: one classifier is trained per block against the same positives, and their
weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.corpus import select_texts
from termgrid.llm.words import (
    hash_strings,
    list_array,
    run_start_mask,
    slice_batches,
    split_words,
)
from termgrid.runtime import scratch_tables

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_CANDIDATES = 1 << 18
_TEXTS_PER_BLOCK = 20_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_WEIGHT_PENALTY = 1e-4


class ToxicityModel(NamedTuple):
    """Linear model: sorted hashes of the selected words and stems, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class SparseMatrix(NamedTuple):
    """Text-by-feature matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def fit_toxicity_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    max_positives: int = 4000,
    max_features: int = 1024,
) -> ToxicityModel:
    """Fit a model with the documents in ``positive_ids`` as positives and ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic texts in ``docs``. At most ``max_positives`` positives are
    sampled by a hash of their ``doc_id``, then deduplicated by text. The model keeps the
    ``max_features`` words and stems that are most overrepresented in them relative to the whole
    corpus. Null, duplicate and unmatched ids in ``positive_ids`` are ignored. If no feature is
    selected, for example when there are no positives, every text gets the prior as its score.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1.")
    texts = select_texts(docs)
    sampled_ids = (
        positive_ids.select("doc_id")
        .join(texts, "doc_id", "left_semi")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        positives = materialize(
            texts.join(F.broadcast(sampled_ids), "doc_id").select("text").distinct()
        )
        corpus_size = texts.count()
        features = _select_overrepresented_features(
            positives, texts, corpus_size, max_features
        )
        if not len(features):
            return ToxicityModel(features, np.zeros(0), math.log(prior / (1 - prior)))
        positive_matrix = _to_sparse_matrix(
            _featurize_texts(positives, features).toArrow()
        )

    def train_block(block: pa.Table) -> pa.Table:
        params = minimise_pu_risk(
            positive_matrix, _to_sparse_matrix(block), len(features), prior
        )
        return pa.table({"position": np.arange(len(params)), "value": params})

    # Hash on both id and text so that neither duplicate texts nor null ids skew the blocks.
    num_blocks = math.ceil(corpus_size / _TEXTS_PER_BLOCK)
    bucketed = texts.select(
        "text", F.pmod(F.xxhash64("doc_id", "text"), num_blocks).alias("block")
    )
    mean_params = (
        _featurize_texts(bucketed, features)
        .groupBy("block")
        .applyInArrow(train_block, "position long, value double")
        .groupBy("position")
        .agg(
            F.avg(F.col("value").cast("decimal(20, 10)")).cast("double").alias("value")
        )
        .toArrow()
        .sort_by("position")["value"]
        .to_numpy()
    )
    return ToxicityModel(features, mean_params[:-1], float(mean_params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

    The score depends only on the text, so identical texts score the same. Null and empty texts get
    the model's minimum score. Rows are scored independently, so null and duplicate ids pass
    through; other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, matrix = _feature_densities(batch["text"], model.features)
            scores = _sigmoid(matrix.times(model.weights) + model.bias)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def minimise_pu_risk(
    positives: SparseMatrix, unlabelled: SparseMatrix, num_features: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk and return the weights followed by the bias.

    Uses the sigmoid loss and the Adam optimiser. Weights are constrained to be non-negative.
    """
    params = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, _TRAINING_STEPS + 1):
        positive_scores, unlabelled_scores = (
            _sigmoid(matrix.times(params[:-1]) + params[-1])
            for matrix in (positives, unlabelled)
        )
        negative_class_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        clamp_grad = float(negative_class_risk > 0)
        positive_grad = (
            -prior
            * (1 + clamp_grad)
            * positive_scores
            * (1 - positive_scores)
            / positives.height
        )
        unlabelled_grad = (
            clamp_grad * unlabelled_scores * (1 - unlabelled_scores) / unlabelled.height
        )
        gradient = np.append(
            positives.column_sums(positive_grad, num_features)
            + unlabelled.column_sums(unlabelled_grad, num_features)
            + _WEIGHT_PENALTY,
            positive_grad.sum() + unlabelled_grad.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        params -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
        np.maximum(params[:-1], 0, out=params[:-1])
    return params


def _select_overrepresented_features(
    positives: DataFrame, texts: DataFrame, corpus_size: int, max_features: int
) -> np.ndarray:
    """Select the features most overrepresented in the positives relative to the corpus."""
    candidates = (
        _aggregate_feature_stats(positives, None)
        .filter("texts > 1")
        .orderBy(F.desc("density"), "feature")
        .limit(_MAX_CANDIDATES)
        .toArrow()
        .sort_by("feature")
    )
    features = candidates["feature"].to_numpy()
    observed = candidates["density"].to_numpy()
    if not len(features):
        return features
    corpus_density = (
        _aggregate_feature_stats(texts, features)
        .toArrow()
        .sort_by("feature")["density"]
        .to_numpy()
    )
    expected = corpus_density * positives.count() / corpus_size
    log_likelihood_ratio = observed * np.log(observed / expected) - observed + expected
    (overrepresented,) = np.nonzero(observed > 1.5 * expected)
    top_indices = overrepresented[
        np.argsort(-log_likelihood_ratio[overrepresented], kind="stable")[:max_features]
    ]
    return np.sort(features[top_indices])


def _aggregate_feature_stats(
    texts: DataFrame, features: np.ndarray | None
) -> DataFrame:
    """Compute the document frequency (``texts``) and total ``density`` of each ``feature``."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, matrix = _feature_densities(batch["text"], features)
            counts = np.bincount(matrix.columns, minlength=len(hashes))
            sums = np.bincount(matrix.columns, matrix.values, len(hashes))
            (present,) = counts.nonzero()
            if len(present):
                yield pa.record_batch(
                    {
                        "feature": hashes[present],
                        "texts": counts[present],
                        "density": sums[present],
                    }
                )

    return (
        texts.select("text")
        .mapInArrow(aggregate_batches, "feature long, texts long, density double")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("density").alias("density"))
    )


def _featurize_texts(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Replace ``text`` with its ``digest`` and sparse feature vector (``columns``, ``values``)."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, matrix = _feature_densities(batch["text"], features)
            offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
            yield (
                batch.drop_columns("text")
                .append_column(
                    "columns", list_array(offsets, matrix.columns.astype(np.int32))
                )
                .append_column(
                    "values", list_array(offsets, matrix.values.astype(np.float32))
                )
            )

    texts = texts.withColumn("digest", F.xxhash64("text"))
    output_template = texts.drop("text").selectExpr(
        "*",
        "cast(NULL AS array<int>) AS columns",
        "cast(NULL AS array<float>) AS `values`",
    )
    return texts.mapInArrow(featurize_batches, output_template.schema)


def _to_sparse_matrix(feature_rows: pa.Table) -> SparseMatrix:
    """Build a sparse matrix, sorting rows by ``digest`` so that their order is deterministic."""
    sorted_rows = feature_rows.sort_by("digest")
    return SparseMatrix(
        pc.list_parent_indices(sorted_rows["columns"].combine_chunks()).to_numpy(),
        pc.list_flatten(sorted_rows["columns"]).to_numpy().astype(np.int64),
        pc.list_flatten(sorted_rows["values"]).to_numpy(),
        len(sorted_rows),
    )


def _feature_densities(
    texts: pa.Array, features: np.ndarray | None
) -> tuple[np.ndarray, SparseMatrix]:
    """Return ``features`` (all observed features if None) and their densities in each text.

    Density is a term frequency that saturates from 0 towards 1, more slowly for longer texts. It is
    rounded up to a multiple of 2 ** -16, so sums of densities are exact in any order.
    """
    words = split_words(texts).folded().non_empty()
    vocab_indices, hashes = _word_features(words.vocabulary)
    if features is None:
        features = np.sort(hashes)
        features = features[run_start_mask(features)]
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    vocab_indices = vocab_indices[columns >= 0]
    columns = columns[columns >= 0]
    vocab_columns = list_array(
        np.searchsorted(vocab_indices, np.arange(len(words.vocabulary) + 1)), columns
    )
    word_columns = vocab_columns.take(words.codes)
    rows = words.rows()[word_columns.value_parent_indices().to_numpy()]
    packed_coords = np.sort(rows << 32 | word_columns.flatten().to_numpy())
    (starts,) = run_start_mask(packed_coords).nonzero()
    counts = np.diff(starts, append=len(packed_coords))
    rows = packed_coords[starts] >> 32
    columns = packed_coords[starts] & 0xFFFFFFFF
    density = counts / (counts + 1 + np.diff(words.offsets)[rows] / 100)
    return features, SparseMatrix(
        rows, columns, np.ceil(density * 2**16) / 2**16, len(texts)
    )


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of ascending vocabulary indices and their word and stem hashes."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    hashes = [hash_strings(vocabulary)]
    valid_masks = [lengths > 0]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(pc.utf8_slice_codeunits(vocabulary, 0, length))
        hashes.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(1)
        )
        valid_masks.append(lengths >= length)
    vocab_indices, feature_types = np.column_stack(valid_masks).nonzero()
    return vocab_indices, np.column_stack(hashes)[vocab_indices, feature_types].view(
        np.int64
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
