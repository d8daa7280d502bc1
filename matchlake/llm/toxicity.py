"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A word
vector is the sum of its character n-gram and whole-word embeddings, and a text vector is the mean
of its word vectors. An unseen misspelling shares most n-grams with the correctly spelled word.
Toxicity depends on only a few words, so only subwords overrepresented in toxic texts get a nonzero
embedding; the rest would only add noise.
"""

from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from matchlake.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    ranges,
    iter_slices,
    to_python_strings,
)
from matchlake.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    fit_on_executor,
    sample_labelled_docs,
)
from matchlake.llm.words import (
    SPACE,
    hash_char_ngrams,
    to_code_points,
    mix_hashes,
    collapse_separators,
    split_words,
)

THRESHOLD = 0.3
GRAM_SIZES = range(3, 7)
EMBEDDING_DIM = 16
MAX_SUBWORDS = 20_000
TRAINING_STEPS = 200

_BUCKET_BITS = 22
_NUM_CLASSES = 2
# Feature selection thresholds: a subword's minimum toxic to non-toxic frequency ratio, and its
# minimum log-likelihood ratio against chance.
_LEAST_RATIO, _LEAST_EVIDENCE = 6.0, 4.0
# Scale up the mean so that one word in a hundred contributes its full vector.
_GAIN = 100
_RATE, _DECAY = 0.03, 2e-4


class _SubwordBags(NamedTuple):
    """Sparse matrix of weights (``shares``) indexed by text (``rows``) and subword (``slots``)."""

    texts: int
    rows: np.ndarray
    slots: np.ndarray
    shares: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Pool subword vectors into one vector per text."""
        return _weighted_sums_by_group(
            self.rows, self.texts, vectors, self.slots, self.shares
        )

    def spread(self, vectors: np.ndarray, num_subwords: int) -> np.ndarray:
        """Aggregate text vectors into one vector per subword (the transpose of ``average``)."""
        return _weighted_sums_by_group(
            self.slots, num_subwords, vectors, self.rows, self.shares
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The hash ``buckets`` of the known subwords, their embeddings, and the output layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: _SubwordBags) -> np.ndarray:
        # The output layer is linear, so it can be applied before averaging, which is cheaper.
        logits = bags.average(self.embeddings @ self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = EMBEDDING_DIM,
    most_subwords: int = MAX_SUBWORDS,
    steps: int = TRAINING_STEPS,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_rows`` documents from ``sample_labelled_docs``.

    Label 1 means toxic. With no labelled documents, the model scores every text 0.5.
    """

    def fit(sample: pa.Table) -> tuple:
        texts = sample["text"]
        targets = (sample["label"].to_numpy() == 1).astype(int)
        buckets = _select_discriminative_buckets(texts, targets, most_subwords)
        bags = _build_subword_bags(texts, buckets)
        return astuple(
            _train(bags, targets, buckets, dimensions, steps if len(texts) else 0)
        )

    sample = sample_labelled_docs(docs, labels, sample_rows, sample_bytes)
    return ToxicityModel(*fit_on_executor(sample, fit))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, based on all of its words.

    Null texts and texts with no known subwords are scored from the biases alone. Rows are scored
    independently, so identical texts get the same score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = _build_subword_bags(pa.chunked_array([texts]), model.buckets)
        return pa.array(model.probabilities(bags)[:, 1])

    return map_text_batches(score_batch, "double", text)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each subword in the vocabulary."""
    joined = to_code_points("\n".join(to_python_strings(vocabulary)).lower())
    code_points, retained = collapse_separators(joined, np.strings.isalnum)
    char_word_ids = np.cumsum(joined == ord("\n"), dtype=np.int32)[retained]
    space_indices = np.flatnonzero(code_points == SPACE)
    # Assign each leading space to the word that follows it.
    char_word_ids[space_indices[:-1]] = char_word_ids[space_indices[:-1] + 1]
    char_positions = ranges(
        np.ones(len(space_indices) - 1, dtype=int), np.diff(space_indices)
    ).astype(np.uint32)
    word_hashes = np.add.reduceat(
        mix_hashes(mix_hashes(mix_hashes(char_positions) ^ code_points[:-1])),
        space_indices[:-1],
        dtype=np.uint32,
    )
    parts = [(char_word_ids[space_indices[:-1]], word_hashes)]
    for hashes, within_word in hash_char_ngrams(code_points, GRAM_SIZES):
        parts.append(
            (char_word_ids[: len(within_word)][within_word], hashes[within_word])
        )
    word_ids, hashes = map(np.concatenate, zip(*parts))
    return word_ids, hashes >> (32 - _BUCKET_BITS)


def _select_discriminative_buckets(
    texts: pa.ChunkedArray, targets: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Select the buckets overrepresented in toxic texts, counting each word once per text."""
    counts = np.zeros((_NUM_CLASSES, 2**_BUCKET_BITS), dtype=np.float32)
    for batch_slice in iter_slices(texts):
        words = split_words(texts[batch_slice].combine_chunks())
        word_rows, word_ids, _ = words.counted()
        subword_word_ids, buckets = _hash_subwords(words.vocabulary)
        for label, class_counts in enumerate(counts):
            in_class = targets[batch_slice][word_rows] == label
            doc_freqs = np.bincount(word_ids[in_class], minlength=len(words.vocabulary))
            np.add.at(
                class_counts, buckets, doc_freqs.astype(np.float32)[subword_word_ids]
            )
    class_priors = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    candidate_buckets = np.flatnonzero(counts.max(axis=0) > 1)
    counts = counts[:, candidate_buckets]
    lifts = np.divide(
        counts,
        class_priors * counts.sum(axis=0),
        np.zeros_like(counts),
        where=counts > 0,
    )
    llr = (counts * np.log(lifts, np.zeros_like(lifts), where=lifts > 0)).sum(axis=0)
    selected = np.flatnonzero(
        (lifts[1] >= _LEAST_RATIO * lifts[0]) & (llr >= _LEAST_EVIDENCE)
    )
    return candidate_buckets[
        selected[np.argsort(-llr[selected], kind="stable")[:max_buckets]]
    ]


def _build_subword_bags(
    texts: pa.ChunkedArray, known_buckets: np.ndarray
) -> _SubwordBags:
    bucket_to_slot = np.full(2**_BUCKET_BITS, -1, dtype=np.int32)
    bucket_to_slot[known_buckets] = np.arange(len(known_buckets))
    parts = []
    for batch_slice in iter_slices(texts):
        words = split_words(texts[batch_slice].combine_chunks())
        subword_word_ids, buckets = _hash_subwords(words.vocabulary)
        known_indices = np.flatnonzero(bucket_to_slot[buckets] >= 0)
        slots_by_word = bucket_to_slot[
            buckets[
                known_indices[
                    np.argsort(subword_word_ids[known_indices], kind="stable")
                ]
            ]
        ]
        subwords_per_word = np.bincount(
            subword_word_ids[known_indices], minlength=len(words.vocabulary)
        )

        word_rows, word_ids, word_counts = words.counted()
        slots = slots_by_word[
            ranges(
                sizes_to_offsets(subwords_per_word)[word_ids],
                subwords_per_word[word_ids],
            )
        ]
        packed_keys, inverse = np.unique(
            np.repeat(word_rows, subwords_per_word[word_ids]) << 32 | slots,
            return_inverse=True,
        )
        subword_counts = np.bincount(
            inverse, np.repeat(word_counts, subwords_per_word[word_ids])
        )
        weights = _GAIN * subword_counts / words.per_text[packed_keys >> 32]
        parts.append(
            (batch_slice.start + (packed_keys >> 32), packed_keys & 0xFFFFFFFF, weights)
        )
    return _SubwordBags(len(texts), *map(np.concatenate, zip(*parts)))


def _weighted_sums_by_group(
    group_ids, size: int, vectors: np.ndarray, indices, weights
) -> np.ndarray:
    columns = [
        np.bincount(group_ids, column[indices] * weights, size) for column in vectors.T
    ]
    return np.column_stack(columns)


def _train(
    bags: _SubwordBags,
    targets: np.ndarray,
    buckets: np.ndarray,
    dimensions: int,
    steps: int,
) -> ToxicityModel:
    """Jointly train the embeddings and output layer with Adam to minimise cross-entropy."""
    weights = np.random.default_rng(0).normal(
        0, dimensions**-0.5, (dimensions, _NUM_CLASSES)
    )
    embeddings = np.zeros((len(buckets), dimensions))
    biases = np.zeros(_NUM_CLASSES)
    model = ToxicityModel(buckets, embeddings, weights, biases)
    parameters = (embeddings, weights, biases)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        logit_grads = (model.probabilities(bags) - np.eye(_NUM_CLASSES)[targets]) / len(
            targets
        )
        subword_logit_grads = bags.spread(logit_grads, len(buckets))
        gradients = (
            subword_logit_grads @ weights.T + _DECAY * embeddings,
            embeddings.T @ subword_logit_grads + _DECAY * weights,
            logit_grads.sum(axis=0),
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            parameter -= _RATE * first_moment / (1 - 0.9**step) / denominator
    return model
