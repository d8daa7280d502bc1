"""Score document quality with a factorisation machine.

The features are hashed words, text statistics and metadata. The model weights individual features
and their pairwise interactions, so it can learn, for instance, that repeated words are normal in a
long text but indicate low quality in a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import sizes_to_offsets, map_text_batches, iter_slices
from matchlake.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from matchlake.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    fit_on_executor,
    sample_labelled_docs,
)
from matchlake.llm.words import Words, hash_strings, split_words

THRESHOLD = 0.5
RANK = 8
STEPS = 400

_NUM_STATISTICS = 13
_NUM_HASHED_FEATURES = 2**17
_PUNCTUATION = ".,;:!?'\"()«»“”‘’¿¡"
# Minimum standard deviation and maximum absolute z-score used to standardise the statistics.
_LEAST_DEVIATION, _MOST_DEVIATIONS = 0.05, 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with each statistic's mean and standard deviation, and its metadata inputs."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    steps: int = STEPS,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Fit a quality model on up to ``sample_rows`` documents from ``sample_labelled_docs``.

    Label 1 means high quality. ``metadata`` lists columns or SQL expressions to use as categorical
    features, with null as its own category. With no labelled documents, every score is 0.5.
    """

    def fit(sample: pa.Table) -> tuple:
        rows, is_high_quality = _collect_training_examples(sample)
        stat_indices = _statistic_indices(rows)
        statistics = (
            rows.values[stat_indices]
            if len(stat_indices)
            else np.zeros((1, _NUM_STATISTICS))
        )
        means = statistics.mean(axis=0)
        std_devs = statistics.std(axis=0).clip(_LEAST_DEVIATION)
        _standardise(rows, means, std_devs)
        machine = fit_machine(
            rows,
            is_high_quality,
            _NUM_STATISTICS + 1 + _NUM_HASHED_FEATURES,
            rank,
            steps,
        )
        return machine.weights, machine.factors, means, std_devs

    sample = sample_labelled_docs(
        docs, labels, sample_rows, sample_bytes, [_build_metadata_tags(metadata)]
    )
    weights, factors, means, std_devs = fit_on_executor(sample, fit)
    return QualityModel(
        FactorisationMachine(weights, factors), means, std_devs, tuple(metadata)
    )


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Return the probability that a document is high quality, based on its full text.

    Null is treated as empty. Rows are independent, so identical text and metadata score the same.
    """

    def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
        rows = _extract_features(texts, tags)
        _standardise(rows, model.means, model.deviations)
        return pa.array(model.machine.probabilities(rows))

    return map_text_batches(
        score_batch, "double", text, _build_metadata_tags(model.metadata)
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, keeping all columns."""
    return docs.filter(quality_score("text", model) >= threshold)


def _collect_training_examples(sample: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Return the sample's features and boolean labels, sorted by ``doc_id``."""
    batches = [
        _extract_features(
            sample["text"][rows].combine_chunks(), sample["tags"][rows].combine_chunks()
        )
        for rows in iter_slices(sample["text"])
    ]
    rows = SparseRows(
        sizes_to_offsets(np.concatenate([np.diff(batch.bounds) for batch in batches])),
        np.concatenate([batch.features for batch in batches]),
        np.concatenate([batch.values for batch in batches]),
    )
    order = np.argsort(sample["doc_id"].to_numpy())
    labels = sample["label"].to_numpy() == 1
    del batches
    return rows.take(order), labels[order]


def _build_metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (
        f"concat_ws('=', '{index}', string({expr}))"
        for index, expr in enumerate(metadata)
    )
    return F.expr(f"CAST(array({', '.join(tags)}) AS array<string>) AS tags")


def _extract_features(texts: pa.Array, tags: pa.Array) -> SparseRows:
    """Build one sparse feature row per text: statistics, a bias term, and hashed words and tags."""
    words = split_words(texts)
    word_rows, word_ids, counts = words.counted()
    weights = np.log1p(counts)
    weights /= np.bincount(word_rows, weights)[word_rows]
    tag_rows = pc.list_parent_indices(tags).to_numpy()
    dense = np.column_stack(
        [*_compute_text_statistics(texts, words), np.ones(len(texts))]
    )
    dense_rows, dense_features = np.indices(dense.shape).reshape(2, -1)

    rows = np.concatenate([dense_rows, word_rows, tag_rows])
    features = np.concatenate(
        [
            dense_features,
            _hashed_feature_indices(words.vocabulary)[word_ids],
            _hashed_feature_indices(tags.flatten()),
        ]
    )
    values = np.concatenate([dense.ravel(), weights, np.ones(len(tag_rows))])
    entry_keys, inverse_indices = np.unique(rows << 32 | features, return_inverse=True)
    return SparseRows(
        sizes_to_offsets(np.bincount(entry_keys >> 32, minlength=len(texts))),
        entry_keys.astype(np.int32),
        np.bincount(inverse_indices, values).astype(np.float32),
    )


def _hashed_feature_indices(names: pa.Array) -> np.ndarray:
    return (
        (hash_strings(names) % _NUM_HASHED_FEATURES).astype(np.int64)
        + _NUM_STATISTICS
        + 1
    )


def _compute_text_statistics(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute length, word shape and repetition statistics for each text."""
    lines = split_words(texts, lambda batch: pc.split_pattern(batch, "\n"))

    def mean_per_word(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / words.per_text.clip(min=1)

    def average_feature(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_word(
            words.rows, vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    vocabulary = words.vocabulary
    stripped = pc.utf8_trim(vocabulary, _PUNCTUATION)
    same_row = words.rows[1:] == words.rows[:-1]
    rows = words.rows[1:][same_row]
    prev_ids = words.ids[:-1][same_row]
    next_ids = words.ids[1:][same_row]
    bigram_keys = np.sort(
        (rows * len(vocabulary) + prev_ids) * len(vocabulary) + next_ids
    )
    distinct_lines = np.bincount(lines.counted()[0], minlength=len(texts))
    return [
        np.log1p(words.per_text),
        np.log1p(words.per_text / lines.per_text.clip(min=1)),
        np.log1p(average_feature(pc.utf8_length(vocabulary))),
        average_feature(pc.utf8_is_alpha(stripped)),
        average_feature(pc.utf8_is_upper(stripped)),
        average_feature(pc.utf8_is_title(stripped)),
        average_feature(pc.utf8_is_numeric(stripped)),
        average_feature(pc.not_equal(stripped, vocabulary)),
        average_feature(pc.ends_with(vocabulary, ".")),
        average_feature(pc.less_equal(pc.utf8_length(vocabulary), 3)),
        mean_per_word(rows[prev_ids == next_ids]),
        mean_per_word(rows[1:][bigram_keys[1:] == bigram_keys[:-1]]),
        (lines.per_text - distinct_lines) / lines.per_text.clip(min=1),
    ]


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.bounds[:-1, None] + np.arange(_NUM_STATISTICS)


def _standardise(rows: SparseRows, means: np.ndarray, std_devs: np.ndarray) -> None:
    stat_indices = _statistic_indices(rows)
    z_scores = (rows.values[stat_indices] - means) / std_devs
    rows.values[stat_indices] = z_scores.clip(-_MOST_DEVIATIONS, _MOST_DEVIATIONS)
