"""Helpers for generating text and small document DataFrames. All text here is synthetic."""

import random
import re

import pyarrow as pa

from tests.tables import read_table

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_FUNCTION_WORDS = "the of and to a in is that it for was on".split()

# All column names that operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "row kept score words tokens line line_no length digest gone count node weight item item_id "
    "seed at chain spans piece start offset rank shard slot label margin block n_words base_failed"
).split()


def words(rng, count):
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_prose(rng, word_count):
    return format_sentences(words(rng, word_count))


def format_sentences(tokens):
    starts = range(0, len(tokens), 9)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "." for start in starts
    )


def apply_random_edits(rng, original, num_edits):
    """Return a copy of a word list with random substitutions, insertions and deletions."""
    result = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        new_word = "".join(rng.choices(_SYLLABLES, k=4))
        result[pos : pos + 1] = rng.choice([[new_word], [result[pos], new_word], []])
    return result


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, partitions=3, id_column="doc_id", **columns):
    """Build a document DataFrame from a list of texts or ``(id, text)`` pairs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    table = {
        id_column: pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(table | columns)).repartition(partitions)


def make_edge_case_documents(spark):
    """Build documents with null/duplicate ids, null/blank/long texts and conflicting columns."""
    rng = random.Random(7)
    duplicate_text = generate_prose(rng, 60)
    rows = [
        (None, generate_prose(rng, 60)),
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\r\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, "A " + generate_prose(rng, 60)),
        (5, "Z " + generate_prose(rng, 60)),
        (6, "\n".join(generate_prose(rng, 90) for _ in range(600))),
        (-(2**63), "ção 漢字 \U0001f600 \x00 " + generate_prose(rng, 60)),
        (2**63 - 1, duplicate_text),
    ]
    extra_columns = {
        name: [f"own {name}"] * len(rows)
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return documents(
        spark, rows, lang=["en"] * (len(rows) - 1) + [None], **extra_columns
    )


EDGE_CASE_IDS = [-(2**63), 1, 2, 3, 4, 5, 6, 2**63 - 1]


def read_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
