"""Turn raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the previous stage's output, materialized as Parquet in the shared directory. All
stages but the last preserve their input columns, regardless of name, and all accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from termgrid.llm.corpus import ensure_parallelism, read_table, resolve_tokenizer_path
from termgrid.llm.decontamination import drop_contaminated, find_leaks
from termgrid.llm.divergence import fit_reference_distributions, drop_outlier_documents
from termgrid.llm.line_dedup import drop_repeated_lines
from termgrid.llm.near_dedup import drop_near_duplicates
from termgrid.llm.packing import pack_documents
from termgrid.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, TOKENIZER_FILENAME
from termgrid.runtime import materialize_to_parquet
from termgrid.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or outliers for their language."""
    docs = ensure_parallelism(docs)
    return drop_outlier_documents(docs, fit_reference_distributions(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no words.

    From this stage on, rows with a null id are dropped and rows are deduplicated by id.
    """
    return drop_repeated_lines(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest id."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=5, threshold=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` table item."""
    leaks = find_leaks(ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a training sequence."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    return pack_documents(
        ensure_parallelism(docs), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
