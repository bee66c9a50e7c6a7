"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm.compression_quality import fit_compression_model, score_quality
from termgrid.llm.corpus import (
    deduplicate_by_doc_id,
    read_documents,
    read_table,
    resolve_tokenizer_path,
    text_or_empty,
)
from termgrid.llm.decontamination import find_leaks, flag_contaminated
from termgrid.llm.divergence import evaluate_corpus
from termgrid.llm.line_dedup import dedup_lines
from termgrid.llm.near_dedup import find_near_duplicates
from termgrid.llm.packing import pack_documents
from termgrid.llm.passage_dedup import remove_passages, find_repeated_passages
from termgrid.llm.sharding import assign_shards
from termgrid.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from termgrid.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

_RECORD_OVERHEAD_BYTES = 16


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each document and check whether it fits its language's distribution."""
    return evaluate_corpus(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, fitting on the positive ``labels`` in the training split.

    The remaining training labels are used only to estimate the class prior.
    """
    docs = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "toxic")
    prior = labels.selectExpr(
        "(count_if(label = 1) + 0.5D) / (count(label) + 2)"
    ).first()[0]
    model = fit_toxicity_model(docs, labels.filter("label = 1"), prior)
    return _scores_to_predictions(score_toxicity(docs, model), 0.5)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    counter = WordPieceCounter(
        *read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir))
    )
    return count_tokens(read_documents(spark, data_dir), counter)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with 4-word shingle Jaccard similarity >= 0.8, keeping one per cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a ``benchmark`` item, and report which."""
    docs = read_documents(spark, data_dir)
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a compression model fitted on the training ``labels``."""
    docs = read_documents(spark, data_dir)
    model = fit_compression_model(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _scores_to_predictions(score_quality(docs, model), 0.3)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are duplicated from an earlier document."""
    docs = read_documents(spark, data_dir)
    return remove_passages(docs, find_repeated_passages(docs))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shard_places(spark: SparkSession, data_dir: str, num_shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    ``law`` names the balancing criterion. ``grown_shard`` is null because balancing by bytes does
    not determine a document's assignment after a shard is added.
    """
    text_bytes = text_or_empty().cast("binary")
    records = deduplicate_by_doc_id(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.unhex(F.md5(text_bytes)).alias("group"),
    )
    assignments = assign_shards(records, num_shards).drop("group")
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
