"""Batched byte-level BPE tokenisation with a public vocabulary."""

import base64
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column

from adtally.llm.arrays import to_binary_array, lengths_to_offsets, sum_segments
from adtally.llm.tasks import map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation pattern that GPT-2-style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead is slow and overflows the stack on a million spaces. It only splits a whitespace
# run before its last character, so that split is done in a preprocessing step instead.
PLAIN_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
BEFORE_LAST_WHITESPACE = regex.compile(
    r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})"
)
# A space followed by printable characters, with only single newlines between, needs no such split.
PLAIN_WORD = r"^ [^\pZ\pC]+(\n[^\pZ\pC]+)*$"
# Each distinct word is encoded once per chunk, so chunks are larger than the default.
TOKENIZER_CHUNK_BYTES = 4 << 20


def _to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([strings]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words, with leading spaces, and the word offsets of each text.

    No token crosses the boundary before a space that is adjacent to a visible ASCII character, so
    the words can be encoded independently.
    """
    data, text_offsets = _to_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_starts).dictionary_encode(), np.searchsorted(
        word_starts, text_offsets
    )


class Tokenizer:
    """BPE tokenizer loaded from a tiktoken rank file, by default from ``TOKENIZER_DIR``.

    The end-of-text id is the highest rank plus one; its literal string is encoded as ordinary text.
    The file is read on the driver, so executors do not need access to it.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = (line.split() for line in vocab_path.read_bytes().splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self.ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._token_bytes = np.zeros(self.end_of_text, np.int32)
        self._token_bytes[list(self.ranks.values())] = list(map(len, self.ranks))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_plain"}

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a ``tiktoken.Encoding`` for this vocabulary, which also supports decoding."""
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _plain(self) -> tiktoken.Encoding:
        return self.encoding(PLAIN_SPLIT_PATTERN)

    def _pack_together(self, plain_words: pa.Array) -> pa.BinaryArray:
        """Encode the concatenated words in one call, then split the tokens by word byte offsets."""
        data, byte_offsets = _to_bytes_and_offsets(plain_words)
        tokens = self._plain.encode_to_numpy(str(data, "utf-8"))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[tokens]), byte_offsets
        )
        return to_binary_array(tokens.astype(self.dtype), token_offsets)

    def _pack_singly(self, words: pa.Array) -> pa.BinaryArray:
        encoded = [
            [token for part in parts for token in self._plain.encode_ordinary(part)]
            for parts in map(BEFORE_LAST_WHITESPACE.split, words.to_pylist())
        ]
        tokens = np.fromiter(chain.from_iterable(encoded), self.dtype)
        return to_binary_array(tokens, lengths_to_offsets(list(map(len, encoded))))

    def _pack(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the packed tokens of each word and the token count of each text."""
        words, word_offsets = _split_at_spaces(texts)
        distinct_words = words.dictionary.view(pa.string())
        is_plain = pc.match_substring_regex(distinct_words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = distinct_words.filter(is_plain)
        other_words = distinct_words.filter(~is_plain)
        packed = pa.concat_arrays(
            [self._pack_together(plain_words), self._pack_singly(other_words)]
        )
        index_map = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        indices = index_map[words.indices.to_numpy()]
        token_counts = (
            pc.binary_length(packed).to_numpy()[indices] // self.dtype.itemsize
        )
        return pa.DictionaryArray.from_arrays(indices, packed), sum_segments(
            token_counts, word_offsets
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, including the trailing end-of-text token."""
        return self._pack(texts)[1] + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens, with end-of-text after each text, and per-text counts."""
        words, counts = self._pack(texts)
        tokens = np.frombuffer(
            words.dictionary_decode().buffers()[2], self.dtype, counts.sum()
        )
        return np.insert(tokens, np.cumsum(counts), self.end_of_text), counts + 1


def token_count(tokenizer: Broadcast) -> Column:
    """Compute ``n_tokens`` for ``text`` with a broadcast ``Tokenizer``. Null counts as one token."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(texts))

    return map_texts(count_tokens, "LONG", TOKENIZER_CHUNK_BYTES).alias("n_tokens")
