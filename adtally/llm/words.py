"""Tokenisation of text batches. String operations run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Tokens:
    """Tokens in text order: ``row`` is each token's row, ``entry`` its ``vocabulary`` index."""

    row: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array


def _drop_empty_tokens(
    row_ids: np.ndarray, token_ids: np.ndarray, vocabulary: pa.Array
) -> Tokens:
    non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
    return Tokens(row_ids[non_empty], token_ids[non_empty], vocabulary)


def split_tokens(texts: pa.Array) -> Tokens:
    """Split texts on whitespace without normalising the tokens."""
    token_lists = pc.utf8_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).to_numpy()
    return _drop_empty_tokens(row_ids, encoded.indices.to_numpy(), encoded.dictionary)


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase tokens, strip non-alphanumeric characters and drop empty ones."""
    tokens = split_tokens(texts)
    words = pc.utf8_lower(tokens.vocabulary)
    non_alnum = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(words.filter(non_alnum), r"[^\pL\pM\pN]+", "")
    return _drop_empty_tokens(
        tokens.row, tokens.entry, pc.replace_with_mask(words, non_alnum, stripped)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))
