"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from matchlake.llm.batches import (
    sizes_to_offsets,
    ranges,
    sanitize_text,
    release_memory,
    iter_slices,
    to_python_strings,
)
from matchlake.llm.words import split_words

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 64
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    most_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of up to ``most_tokens``.

    Each chunk has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one chunk containing
    the EOS token. Duplicate rows and rows with null ids are kept. Other columns are ignored.

    ``tokenizer_path`` points to a ``tokenizers`` file and only needs to be readable on the driver.
    It defaults to ``TOKENIZER_NAME`` under the ``TOKENIZER_DIR`` environment variable's directory.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
    tokenizer_json = path.read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            release_memory()
            for rows in iter_slices(batch["text"]):
                ids, counts = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_token_id)
                yield _split_into_chunks(
                    batch["doc_id"][rows], ids_with_eos, counts + 1, most_tokens
                )
        del encoder
        release_memory()

    texts = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    The encoding methods return a flat array of token ids and the token count of each input.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The BPE cache is not freed with its model, so a worker would leak one cache per task.
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or " "
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(suffix)
        full_text_ids = self._each([" a\tb.\r\n\n c "])[0]
        per_word_ids = self._each(["a", "b", ".", "c"])[0]
        self._goes_by_words = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._goes_by_words:
            return self._each(to_python_strings(texts))
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts, pc.ascii_split_whitespace)
        cache_indices = self._remember(words.vocabulary.cast(pa.string()))[words.ids]
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - starts
        return self._ids[ranges(starts, counts)], np.diff(
            sizes_to_offsets(counts)[sizes_to_offsets(words.per_text)]
        )

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Tokenize and cache any new words, then return the cache index of each word."""
        # Build the hash table on the small batch vocabulary rather than on the whole cache.
        vocab_indices = pc.index_in(self._words, value_set=vocabulary).combine_chunks()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_words = vocabulary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))

        new_ids, new_counts = self._words_in_bulk(new_words)
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids = np.concatenate([self._ids, new_ids])
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(new_counts)]
        )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.zeros(0, dtype=np.uint32), np.zeros(
            1, dtype=np.int64
        )

    def _each(self, texts) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()),
            counts,
        )

    def _words_in_bulk(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_each``, but batch alphabetic words and split at end-of-word tokens.

        An alphabetic word yields at least one end-of-word token, and a trailing full stop or comma
        adds another. If the total equals this minimum, tokens map back to words unambiguously.
        """
        stripped = pc.utf8_rtrim(words, ".,")
        is_alpha = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)
        expected_ends = (
            1 + pc.not_equal(stripped, words).to_numpy(zero_copy_only=False)[is_alpha]
        )
        words = to_python_strings(words)
        alpha_words = words[is_alpha].tolist()
        starts = range(0, len(alpha_words), _WORDS_PER_CALL)
        alpha_ids, _ = self._each(
            " ".join(alpha_words[start : start + _WORDS_PER_CALL]) for start in starts
        )
        word_ends = np.flatnonzero(self._ends_word[alpha_ids])
        if len(word_ends) != expected_ends.sum():
            return self._each(words)

        counts = np.zeros(len(words), dtype=np.int64)
        counts[is_alpha] = np.diff(word_ends[np.cumsum(expected_ends) - 1], prepend=-1)
        other_ids, counts[~is_alpha] = self._each(words[~is_alpha])
        ids = np.zeros(counts.sum(), dtype=np.uint32)
        alpha_token_mask = np.repeat(is_alpha, counts)
        ids[alpha_token_mask], ids[~alpha_token_mask] = alpha_ids, other_ids
        return ids, counts


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    num_chunks = -(-counts // max_tokens)
    rows = np.repeat(np.arange(len(counts)), num_chunks)
    chunk_indices = ranges(np.zeros_like(num_chunks), num_chunks)
    lengths = (counts[rows] - chunk_indices * max_tokens).clip(max=max_tokens)
    byte_offsets = (4 * sizes_to_offsets(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
    )
