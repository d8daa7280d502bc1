"""Word n-gram shingling, MinHash LSH banding, and pairwise set intersection sizes."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.batches import sizes_to_offsets, ranges
from matchlake.llm.words import hash_strings, split_words

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Limit on the number of set-by-shingle incidence matrix cells in memory at once.
_MAX_MATRIX_CELLS = 2**22


class Banding(NamedTuple):
    """LSH parameters: candidate pairs match on all ``rows`` MinHashes in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, min_recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that reaches ``min_recall`` at the similarity threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= min_recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {min_recall} at {threshold}"
    )


def shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    Words are split on whitespace and lowercased. A text with fewer words yields a single shingle.
    """
    words = split_words(texts)
    # Zero-pad between texts so that a short text still forms a full shingle.
    padded = np.zeros(len(words.ids) + size * (len(texts) + 1), dtype=np.uint64)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded[np.arange(len(words.ids)) + size * words.rows] = word_hashes[words.ids]
    hashes = np.zeros(len(padded) - size, dtype=np.uint64)
    for shift in range(size):
        hashes = _mix_hashes(hashes ^ padded[shift : shift + len(hashes)])

    starts = sizes_to_offsets(words.per_text + size)[:-1]
    counts = np.where(words.per_text > 0, (words.per_text - size + 1).clip(min=1), 0)
    shingles = hashes[ranges(starts, counts)].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), dtype=bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_first)[offsets].astype(np.int32), shingles[is_first]
    )


def compute_minhash_signatures(sets: pa.ListArray, banding: Banding) -> pa.StructArray:
    """Return each set's content hash (``set_id``), ``size`` and LSH band hashes (``bands``)."""
    sizes = pc.list_value_length(sets).to_numpy()
    shingles = sets.flatten().to_numpy().view(np.uint64)
    starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
    set_ids = np.zeros(len(sets), dtype=np.uint64)
    set_ids[sizes > 0] = np.add.reduceat(shingles, starts)

    # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        np.random.RandomState(0).randint(2**32, size=banding, dtype=np.uint32) | 1
    )
    low_bits = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(low_bits)
    bands = np.zeros((len(sets), banding.bands), dtype=np.uint64)
    for band, row_multipliers in enumerate(multipliers):
        hashes = _mix_hashes(np.full(len(starts), band, dtype=np.uint64))
        for multiplier in row_multipliers:
            np.multiply(low_bits, multiplier, out=permuted)
            hashes = _mix_hashes(hashes ^ np.minimum.reduceat(permuted, starts))
        bands[sizes > 0, band] = hashes
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * banding.bands
    band_lists = pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())
    return pa.StructArray.from_arrays(
        [set_ids.view(np.int64), sizes, band_lists], ["set_id", "size", "bands"]
    )


def count_shared_shingles(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

    Counts are only valid for pairs of different indices.
    """
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    _, frequencies = np.unique(shingles[order], return_counts=True)
    # Skip shingles that occur in only one set, since they cannot be in an intersection.
    set_indices = pc.list_parent_indices(sets).to_numpy()[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = sizes_to_offsets(frequencies)
    batch_size = math.ceil(_MAX_MATRIX_CELLS / len(sets))

    shared_counts = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(frequencies), batch_size):
        batch_frequencies = frequencies[start : start + batch_size]
        incidence = np.zeros((len(sets), len(batch_frequencies)), dtype=np.float32)
        rows = set_indices[offsets[start] : offsets[start + len(batch_frequencies)]]
        incidence[
            rows, np.repeat(np.arange(len(batch_frequencies)), batch_frequencies)
        ] = 1
        shared_counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return shared_counts


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> 32)
