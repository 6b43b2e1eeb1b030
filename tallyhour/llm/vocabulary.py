"""A byte-level BPE vocabulary, and the pre-tokenizer that splits texts into independently encoded pre-tokens."""

from __future__ import annotations

import base64
import os
import sys
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallyhour.llm.batches import flatten_texts

# Public vocabularies: one English and one multilingual.
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex, and the contraction suffixes that it splits off after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _to_code_points(data: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


@cache
def _get_character_classes() -> np.ndarray:
    """Classify every code point using tiktoken itself, since other libraries use different Unicode versions."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        classes[
            _to_code_points(
                bytes(_build_encoding(pattern, byte_ranks).encode_ordinary(all_chars))
            )
        ] = char_class
    return classes


class Vocabulary:
    """A BPE vocabulary whose merge ``ranks`` are also the token ids. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self.ranks, self._classes = ranks, classes

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_classes": self._classes}

    @cached_property
    def size(self) -> int:
        """The next available token id."""
        return max(self.ranks.values()) + 1

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by id, followed by a null entry."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(self.size + 1)), pa.binary())

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return _build_encoding("(?s).+", self.ranks)

    def encode_word(self, word: str) -> list[int]:
        """Encode one pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair."""
        return self._unsplit.encode_ordinary(word)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a few texts as token ids, for jobs that cannot afford the shuffle ``bpe`` uses for a corpus."""
        words = self.pre_tokens(texts)
        encoded = words.values.dictionary_encode()
        ids = pa.array(
            map(self.encode_word, encoded.dictionary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.int32()),
        )
        ids_per_word = ids.take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into the matches of ``SPLIT_PATTERN``.

        The matches cover the text without gaps, and each boundary depends only on a few neighbouring characters.
        Boundary detection is therefore vectorized, and the pre-tokens are just new offsets into the same buffer.
        """
        data, offsets = flatten_texts(texts)
        code_points = _to_code_points(data)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_starts = np.searchsorted(byte_offsets, offsets)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_starts] = True

        classes = self._classes.take(code_points)
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. If it is a plain space, it joins the next pre-token.
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(byte_offsets[bounds]), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(np.searchsorted(bounds, text_starts), words)


def read_vocabulary(ranks_file: str = DEFAULT_RANKS_FILE) -> Vocabulary:
    """Read a local tiktoken rank file. A bare file name is resolved against the ``TOKENIZER_DIR`` directory."""
    path = (
        Path(ranks_file)
        if os.path.dirname(ranks_file)
        else Path(os.environ.get("TOKENIZER_DIR", ""), ranks_file)
    )
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines},
        _get_character_classes(),
    )
