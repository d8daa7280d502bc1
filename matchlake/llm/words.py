"""Word tokenization and character n-gram hashing with NumPy arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchlake.llm.batches import to_python_strings

SPACE = ord(" ")

# An odd multiplier whose bits look random: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """A batch's words in order, with text indices (``rows``) and ``vocabulary`` indices (``ids``)."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, word ids and counts of distinct (text, word) pairs, sorted by text."""
        pairs, counts = np.unique(self.rows << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array, tokenizer=pc.utf8_split_whitespace) -> Words:
    """Split on whitespace and dictionary-encode, so each distinct word can be processed once."""
    token_lists = tokenizer(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    rows = pc.list_parent_indices(token_lists).to_numpy()[non_empty]
    return Words(
        encoded.dictionary,
        ids[non_empty],
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def hash_strings(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(texts)), np.uint64, len(texts)
    )


def to_code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points, padded with a space at each end."""
    return np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)


def collapse_separators(
    code_points: np.ndarray, is_word_char
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of non-word characters to one space. Also return a mask of kept positions."""
    word_mask = is_word_char(code_points.view("U1"))
    keep_mask = word_mask | np.concatenate([[True], word_mask[:-1]])
    return np.where(word_mask, code_points, SPACE)[keep_mask], keep_mask


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 32-bit values without introducing collisions."""
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> 15)


def hash_char_ngrams(
    code_points: np.ndarray, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the n-gram hash at every position and a mask of within-word n-grams.

    ``code_points`` must be single-spaced. The spaces around a word count as part of it.
    """
    hashes = mix_hashes(code_points)
    within_word = np.ones(len(code_points), dtype=bool)
    for size in range(1, sizes.stop):
        if size > 1:
            hashes = mix_hashes(hashes[:-1] ^ code_points[size - 1 :])
            within_word = within_word[:-1]
        if size > 2:
            within_word = within_word & (code_points[size - 2 : -1] != SPACE)
        if size in sizes:
            yield hashes, within_word
