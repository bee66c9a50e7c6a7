"""Document readers and column expressions shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir`` with at least one partition per core."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition documents by ``doc_id`` if there are fewer partitions than cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= cores
        else docs.repartition(cores, "doc_id")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (nulls as empty) to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` for operators that use it as a unique key.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept, with the other columns as a tiebreaker. The duplicate check reads only the ids, so
    texts are not shuffled when the ids are already unique.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    text = text_or_empty() if "text" in docs.columns else F.lit("")
    return (
        docs_with_id.select("doc_id", text.alias("text"), F.struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to ``findings``, which has a few narrow rows per ``doc_id``.

    Findings grow with the corpus, so this uses a shuffle hash join instead of a broadcast join.
    That also avoids sorting the texts.
    """
    return docs.join(findings.hint("shuffle_hash"), "doc_id", how)


def with_rewritten_text(df: DataFrame, text: Column) -> DataFrame:
    """Set ``text`` in the ``row`` struct and recompute its ``n_chars`` field if present."""
    df = df.withColumn("row", F.col("row").withField("text", text))
    if "n_chars" not in df.schema["row"].dataType.names:
        return df
    length = F.coalesce(F.length("row.text"), F.lit(0)).cast("long")
    return df.withColumn("row", F.col("row").withField("n_chars", length))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at zero-based ``positions`` from a non-empty array in linear time."""

    def select_remaining(array: Column) -> Column:
        all_positions = F.sequence(F.lit(0), F.size(array) - 1)
        return F.transform(
            F.array_except(all_positions, positions), lambda pos: array[pos]
        )

    return let(items, select_remaining)
