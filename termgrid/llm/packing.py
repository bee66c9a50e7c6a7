"""Pack tokenized documents into fixed-length training sequences using bounded-space best fit.

A document that fits in one sequence is never split. A longer document is split into full-length
pieces, with any remainder in the first piece. Only the partial pieces need bin packing, which uses
only their lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.corpus import deduplicate_by_doc_id, select_texts
from termgrid.llm.tokenizing import Encoder
from termgrid.llm.words import offsets_to_row_indices, slice_batches
from termgrid.runtime import materialize_to_parquet

_ID_TYPE = np.dtype("<u4")
_WAVES_PER_STREAM = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign its pieces to sequences.

    Returns one row per piece with its ``doc_id``, ``piece`` index, ``start`` in the document,
    ``length``, token ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` in the sequence.
    Sequences have no gaps and hold at most ``capacity`` tokens.

    Null and empty texts produce a single piece containing ``end_id``. Ties in length are broken by
    ``doc_id``, and the grouping of pieces into sequences is independent of input partitioning. Rows
    with a null id are dropped, duplicate ids are counted once (see ``deduplicate_by_doc_id``), and
    other columns are ignored.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive.")
    pieces = _tokenize_into_pieces(
        select_texts(deduplicate_by_doc_id(docs)), tokenizer_path, capacity, end_id
    )
    pieces = materialize_to_parquet(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )
    partial_pieces = pieces.filter(F.col("length") < capacity)
    full_piece_columns = {
        "sequence_id": F.col("piece_id"),
        "offset": F.lit(0).cast("long"),
    }
    return (
        pieces.filter(F.col("length") == capacity)
        .withColumns(full_piece_columns)
        .unionByName(
            partial_pieces.join(
                _assign_pieces_to_bins(partial_pieces, capacity, open_bins), "piece_id"
            )
        )
        .drop("piece_id")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    piece_struct = F.struct("offset", "doc_id", "length", "ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("parts"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts.ids, X'', (ids, more) -> ids || more) AS ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: Iterable[int], capacity: int, open_bins: int
) -> Iterator[tuple[int, int]]:
    """Pack items with online best fit, yielding ``(bin_id, offset)`` for each.

    A bin's id is the index of its first item. Each item goes into the fullest open bin it fits in.
    If none fits and ``open_bins`` bins are already open, the fullest is closed permanently. Bit
    ``n`` of a bitset is set when some open bin has ``n`` free slots, so both searches reduce to
    finding the lowest set bit.
    """
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    free_space_mask = open_count = 0

    def pop_fullest_bin(min_free_space: int) -> tuple[int, int]:
        nonlocal free_space_mask, open_count
        candidate_mask = free_space_mask >> min_free_space
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bin_id = bins_by_free_space[free_space].pop()
        if not bins_by_free_space[free_space]:
            free_space_mask ^= 1 << free_space
        open_count -= 1
        return bin_id, free_space

    for index, length in enumerate(lengths):
        bin_id, free_space = (
            pop_fullest_bin(length) if free_space_mask >> length else (index, capacity)
        )
        yield bin_id, capacity - free_space
        if free_space > length:
            if open_count == open_bins:
                pop_fullest_bin(0)
            bins_by_free_space[free_space - length].append(bin_id)
            free_space_mask |= 1 << (free_space - length)
            open_count += 1


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(_ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = np.cumsum(np.append(0, -(-doc_lengths // capacity)))
            rows = offsets_to_row_indices(piece_offsets)
            piece_index = np.arange(len(rows)) - piece_offsets[rows]
            first_length = (doc_lengths[rows] - 1) % capacity + 1
            length = np.where(piece_index == 0, first_length, capacity)
            byte_offsets = np.cumsum(np.append(0, length)) * _ID_TYPE.itemsize
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_index.astype(np.int32),
                    "start": first_length + piece_index * capacity - length,
                    "length": length,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _assign_pieces_to_bins(
    pieces: DataFrame, capacity: int, open_bins: int
) -> DataFrame:
    """Hash-partition the pieces into bounded-size streams and bin-pack each independently.

    Each stream is processed in batches (``wave``) of roughly as many pieces as the open bins can
    hold. A batch is sorted longest first, so its short pieces fill the gaps left by its long ones.
    """
    num_waves = max(1, math.ceil(pieces.count() / (2 * open_bins)))

    def pack_stream(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by(
            [("wave", "ascending"), ("length", "descending"), ("doc_id", "ascending")]
        )
        bin_ids, offsets = zip(
            *pack_best_fit(stream["length"].to_pylist(), capacity, open_bins)
        )
        piece_ids = stream["piece_id"]
        return pa.table(
            {
                "piece_id": piece_ids,
                "sequence_id": piece_ids.take(list(bin_ids)),
                "offset": offsets,
            }
        )

    return (
        pieces.select("piece_id", "doc_id", "length")
        .withColumn("wave", F.pmod(F.xxhash64("doc_id"), num_waves))
        .withColumn("stream", F.floor(F.col("wave") / _WAVES_PER_STREAM))
        .groupBy("stream")
        .applyInArrow(pack_stream, "piece_id long, sequence_id long, offset long")
    )
