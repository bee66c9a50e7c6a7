"""Count greedy WordPiece tokens in linear time, without building the pieces.

The automaton follows Song et al., "Fast WordPiece Tokenization" (2021). It is a vocabulary trie in
which each node stores a failure link, followed when the next byte matches no edge, and the number
of tokens emitted by following that link. Each byte is read only once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.corpus import select_texts
from termgrid.llm.tokenizing import decode_byte_level_vocabulary
from termgrid.llm.words import encode_words

# A word is a run of letters and digits, or any other single non-whitespace character.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{Z}]"

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


class WordPieceCounter:
    """Token-counting automaton built from word-initial and continuation pieces."""

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_WORD_START, initial), (_INSIDE_WORD, continuing)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_NO_LINK] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            node = queue.popleft()
            for byte, child in children[node].items():
                if child in terminal_nodes:
                    self._links[child], self._popped[child] = _INSIDE_WORD, 1
                else:
                    self._links[child], num_popped = self._step(self._links[node], byte)
                    self._popped[child] = self._popped[node] + num_popped
                queue.append(child)

    def count(self, word: bytes) -> int:
        """Count the longest-match-first pieces in ``word``; return 0 if it cannot be tokenized."""
        node = _WORD_START
        num_pieces = 0
        edges = self._edges
        for byte in word:
            child = edges.get(node << 8 | byte)
            if child is None:
                child, num_popped = self._step(node, byte)
                num_pieces += num_popped
            node = child
        while node not in (_INSIDE_WORD, _NO_LINK):
            num_pieces += self._popped[node]
            node = self._links[node]
        return num_pieces if node == _INSIDE_WORD else 0

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the pop count."""
        num_popped = 0
        while node != _NO_LINK and node << 8 | byte not in self._edges:
            num_popped += self._popped[node]
            node = self._links[node]
        return self._edges.get(node << 8 | byte, _NO_LINK), num_popped


def read_vocabulary(path: str) -> tuple[list[bytes], list[bytes]]:
    """Read the word-initial and continuation pieces from a vocabulary file.

    A WordPiece list (``vocab.txt``) or tokenizer JSON prefixes continuation pieces with ``##``. In
    the JSON of a byte-level tokenizer, pieces with a leading space begin a word and the others
    continue one; any single byte may do both, so no word is out of vocabulary.
    """
    content = Path(path).read_text(encoding="utf-8")
    if not str(path).endswith(".json"):
        return _split_by_marker(
            [piece.encode() for piece in content.split("\n")], b"##"
        )
    config = json.loads(content)
    model = config["model"]
    if model["type"] == "WordPiece":
        prefix = model["continuing_subword_prefix"].encode()
        return _split_by_marker([piece.encode() for piece in model["vocab"]], prefix)
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{path} holds neither a word-piece nor a byte-level vocabulary."
        )
    continuing, initial = _split_by_marker(
        list(decode_byte_level_vocabulary(model["vocab"])), b" "
    )
    return initial + [bytes([byte]) for byte in range(256)], continuing


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a word. There is no limit on word
    length; a word that cannot be tokenized counts as one unknown token. Null and empty texts
    count 0. Rows are processed independently, so null and duplicate ids pass through; other columns
    are ignored. Each task gets a copy of the automaton, whose size scales with the vocabulary.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = encode_words(batch["words"])
            unique_words = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            piece_counts = np.fromiter(map(counter.count, unique_words), np.int32)[
                words.codes
            ]
            unknown_counts = _segment_sums(piece_counts == 0, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "n_tokens": _segment_sums(piece_counts, words.offsets)
                    + unknown_counts,
                    "n_unknown": unknown_counts,
                }
            )

    return (
        select_texts(docs)
        .select(
            "doc_id",
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .mapInArrow(
            count_batch_tokens,
            "doc_id long, n_words long, n_tokens long, n_unknown long",
        )
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _split_by_marker(
    pieces: list[bytes], prefix: bytes
) -> tuple[list[bytes], list[bytes]]:
    """Return the unprefixed pieces and the prefixed pieces, with ``prefix`` stripped."""
    return (
        [piece for piece in pieces if not piece.startswith(prefix)],
        [piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)],
    )
