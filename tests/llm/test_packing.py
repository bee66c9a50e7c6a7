import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termgrid.llm import tokenizing
from termgrid.llm.corpus import resolve_tokenizer_path
from termgrid.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from termgrid.llm.queries import TOKENIZER_FILENAME, packed_pieces
from tests.llm.prose import EDGE_CASE_IDS, documents, generate_prose, read_sample_texts


def encode_texts(texts, tokenizer_name=TOKENIZER_FILENAME):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_and_check_sequences(pieces, capacity):
    """Group pieces by sequence in offset order; assert they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_best_fit_matches_linear_scan_of_open_bins(lengths, open_bins):
    bin_loads, expected = {}, []
    for index, length in enumerate(lengths):
        candidate_bins = [
            key for key in reversed(bin_loads) if bin_loads[key] + length <= 12
        ]
        best_bin = max(candidate_bins, key=bin_loads.get, default=index)
        offset = bin_loads.pop(best_bin, 0)
        expected.append((best_bin, offset))
        if offset + length < 12:
            if len(bin_loads) == open_bins:
                del bin_loads[max(reversed(bin_loads), key=bin_loads.get)]
            bin_loads[best_bin] = offset + length
    assert list(pack_best_fit(lengths, 12, open_bins)) == expected


def test_closes_fullest_bin_first():
    assert list(pack_best_fit([8, 6, 7, 2], 10, open_bins=2)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]
    assert list(pack_best_fit([8, 6, 7, 2], 10, open_bins=3))[-1] == (0, 8)


@pytest.mark.parametrize(
    "further", [[], [*"\u2003\u3000\ufeff漢\U0001f600", "<|endoftext|>"]]
)
@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(rng, name, further, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_CHUNKS", 500)
    parts = [*"     \n\t\r\x00\x1c\x85\xa0'<.7²éǅ", "'s", "the", *further]
    with open(resolve_tokenizer_path(name), encoding="utf-8") as tokenizer_file:
        encoder = tokenizing.Encoder(tokenizer_file.read())
    for size in (1, 300, 300, 1, 300):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(size - 1)
        ] + [""]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            texts, name
        )


def test_encoder_handles_very_long_runs():
    texts = [" " * 300_000 + "x", "a" * 300_000, "7 " * 100_000]
    with open(
        resolve_tokenizer_path(TOKENIZER_FILENAME), encoding="utf-8"
    ) as tokenizer_file:
        ids, offsets = tokenizing.Encoder(tokenizer_file.read()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
        texts
    )


def test_packing_round_trips_and_is_independent_of_partitioning(spark, rng):
    texts = [generate_prose(rng, rng.randrange(1, 50)) for _ in range(400)] + [
        " a" * 31,
        " a" * 32,
    ]
    packings = []
    for partitions in (1, 5):
        docs = documents(spark, texts, partitions)
        packed = pack_documents(
            docs, resolve_tokenizer_path(TOKENIZER_FILENAME), 32, end_id=9, open_bins=8
        )
        pieces = packed.collect()
        packings.append(
            {
                tuple(p[:2] for p in sequence)
                for sequence in group_and_check_sequences(pieces, 32).values()
            }
        )
    assert packings[0] == packings[1]

    tokens = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 32 or piece.piece == 0
        restored[piece.doc_id] += tokens[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert list(restored.values()) == [ids + [9] for ids in encode_texts(texts)]


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    pieces = pack_documents(
        odd, resolve_tokenizer_path(TOKENIZER_FILENAME), 1024, 2
    ).collect()
    group_and_check_sequences(pieces, 1024)
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == EDGE_CASE_IDS
    assert [piece.ids for piece in pieces if piece.doc_id in (1, 2)] == [
        b"\2\0\0\0"
    ] * 2
    assert (
        pack_documents(
            empty, resolve_tokenizer_path(TOKENIZER_FILENAME), 1024, 2
        ).count()
        == 0
    )


def test_sample_corpus_packs_efficiently_with_valid_checksums(spark, small_dir):
    texts = read_sample_texts(small_dir)
    token_ids = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(texts, encode_texts(texts.values()))
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_and_check_sequences(pieces, 1024)) <= 1.03 * total_tokens / 1024
