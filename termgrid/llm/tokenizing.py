"""Token ids of many texts at once, for use inside tasks."""

from __future__ import annotations

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from termgrid.llm.words import list_array

# The bytes that a white-space character can begin with in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# How byte-level tokenizers split a text before they merge its bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MOST_REMEMBERED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 256

# tiktoken runs out of stack on very long runs of one kind of character.
_MAX_MERGE_LENGTH = 20_000


class Encoder:
    """Gives the ids that a tokenizer's JSON ``definition`` gives, without added special tokens.

    A plain byte-level tokenizer always begins a new token at the space before a word. Texts are
    then cut there into chunks, and each distinct chunk is encoded once, which is several times
    faster. Chunks in Latin script, where no two versions of Unicode disagree, are merged by
    tiktoken from the same vocabulary, which is faster again. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._in_chunks = _splits_at_spaces(settings)
        self._merger = _build_tiktoken_encoding(settings) if self._in_chunks else None
        added = (re.escape(token["content"]) for token in settings["added_tokens"])
        self._beyond_latin = re.compile("|".join([r"[^\x00-\u024f]", *added]))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.ones(256, bool)
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        for token in settings["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            self._begins_word[content[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each text's ids begin and end."""
        if not self._in_chunks:
            return self._encode_whole(texts)
        data, offsets = _strings_to_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[self._spaces_before_words(data, offsets)] = True
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        chunks = pc.dictionary_encode(_buffers_to_strings(data, cuts))
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        text_offsets = ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        return ids.flatten().to_numpy(), text_offsets.astype(np.int64)

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if len(self._chunks) > _MOST_REMEMBERED_CHUNKS:
            self._forget()
        places = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._chunks) + np.arange(len(new))
        new_chunks = chunks.take(new)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
        return self._ids.take(places)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode many chunks as one text, and tell their ids apart by the bytes that they cover."""
        data, offsets = _strings_to_buffers(chunks)
        begins_call = ~np.isin(
            offsets, self._spaces_before_words(data, offsets), kind="table"
        )
        begins_call[::_CHUNKS_PER_CALL] = True
        ids, _ = self._encode_whole(_buffers_to_strings(data, offsets[begins_call]))
        covered = np.cumsum(self._token_bytes[ids])
        return list_array(np.searchsorted(covered, offsets, side="right"), ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode_one(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            [0, *map(len, ids)]
        )

    def _encode_one(self, text: str) -> list[int]:
        if (
            self._merger
            and len(text) <= _MAX_MERGE_LENGTH
            and not self._beyond_latin.search(text)
        ):
            return self._merger.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spaces_before_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_inner_space = data == ord(" ")
        is_inner_space[offsets[offsets > 0] - 1] = False
        spaces = np.flatnonzero(is_inner_space)
        return spaces[self._begins_word[data[spaces + 1]]]

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def decode_byte_level_vocabulary(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as the bytes that they stand for.

    Visible Latin-1 characters stand for their own byte; the other bytes follow from U+0100.
    """
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    table = dict(enumerate(hidden, 256))
    return {
        token.translate(table).encode("latin-1"): id_
        for token, id_ in vocabulary.items()
    }


def _build_tiktoken_encoding(settings: dict) -> tiktoken.Encoding | None:
    """tiktoken merges by rising id, so it only stands in if the merges are numbered that way."""
    vocabulary = settings["model"]["vocab"]
    merged = ["".join(merge).replace(" ", "") for merge in settings["model"]["merges"]]
    if not all(vocabulary[a] < vocabulary[b] for a, b in pairwise(merged)):
        return None
    tokens = chain(merged, (token for token in vocabulary if len(token) == 1))
    ranks = decode_byte_level_vocabulary({token: vocabulary[token] for token in tokens})
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _splits_at_spaces(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and settings["model"]["type"] == "BPE"
        and sum(len(token) == 1 for token in settings["model"]["vocab"]) == 256
        and not any(
            settings["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


def _strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offsets at which each begins and ends."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
