import json

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from termgrid.llm.corpus import resolve_tokenizer_path
from termgrid.llm.queries import TOKENIZER_FILENAME, word_piece_counts
from termgrid.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.llm.prose import collect_by_id, documents

PIECES = st.sets(st.text("abc", min_size=1, max_size=4).map(str.encode), max_size=14)


def longest_match_first(word, initial_pieces, continuation_pieces):
    num_pieces = 0
    while word:
        candidates = continuation_pieces if num_pieces else initial_pieces
        match_length = next(
            (n for n in range(len(word), 0, -1) if word[:n] in candidates), None
        )
        if match_length is None:
            return 0
        word, num_pieces = word[match_length:], num_pieces + 1
    return num_pieces


@settings(max_examples=400, deadline=None, database=None)
@given(
    PIECES, PIECES, st.lists(st.text("abc", max_size=12).map(str.encode), max_size=10)
)
def test_automaton_agrees_with_longest_match_first(
    initial_pieces, continuation_pieces, words
):
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    for word in words:
        assert counter.count(word) == longest_match_first(
            word, initial_pieces, continuation_pieces
        )


def test_wordpiece_counts_match_tokenizers_library(spark, rng, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "ab",
        "abcd",
        "é",
        "##b",
        "##c",
        "##cd",
        "##bca",
        "##é",
        "##a",
    ]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = {
        "type": "WordPiece",
        "continuing_subword_prefix": "##",
        "vocab": vocabulary,
    }
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    (tmp_path / "tokenizer.json").write_text(json.dumps({"model": model}))
    loaded_vocab = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert loaded_vocab == read_vocabulary(str(tmp_path / "tokenizer.json"))

    words = ["".join(rng.choices("aabcdé", k=rng.randint(1, 7))) for _ in range(300)]
    counts = collect_by_id(
        count_tokens(documents(spark, words), WordPieceCounter(*loaded_vocab))
    )
    reference_tokenizer = WordPiece(vocabulary, unk_token="[UNK]")
    for doc_id, word in enumerate(words):
        tokens = [token.value for token in reference_tokenizer.tokenize(word)]
        assert counts[doc_id][1:] == (1, len(tokens), tokens.count("[UNK]"))


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_counts_tokens_in_very_long_word():
    assert (
        WordPieceCounter([b"a"], [b"a", b"aa", b"a" * 50 + b"b"]).count(b"a" * 400_001)
        == 200_001
    )


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    counter = WordPieceCounter([b"the"], [])
    counts = count_tokens(odd, counter).collect()
    assert len(counts) == odd.count()
    assert {row.doc_id for row in counts if row[1:] == (0, 0, 0)} == {1, 2, 3}
    assert count_tokens(empty, counter).count() == 0


def test_sample_corpus_counts_match_brute_force(spark, small_dir):
    initial_pieces, continuation_pieces = map(
        set, read_vocabulary(resolve_tokenizer_path(TOKENIZER_FILENAME))
    )
    counts = collect_by_id(word_piece_counts(spark, small_dir))
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+|\S", row.text)
        num_pieces = sum(
            longest_match_first(word.encode(), initial_pieces, continuation_pieces)
            for word in words
        )
        assert counts[row.doc_id][1:] == (len(words), num_pieces, 0)
