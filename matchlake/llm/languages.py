"""Language identification using rank-order profiles of character n-grams.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists
the most frequent n-grams by rank. The out-of-place distance from a text to a language is the sum of
the absolute differences between each n-gram's rank in the text and in the language's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import (
    map_text_batches,
    sanitize_text,
    iter_slices,
    to_python_strings,
)
from matchlake.llm.words import hash_char_ngrams, to_code_points, collapse_separators

UNDETERMINED = "und"
GRAM_SIZES = range(1, 5)
LANGUAGE_GRAMS = 3000
TEXT_GRAMS = 400

_NUM_SALTS = 64
_COUNT_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of the sorted ``grams``. A rank of ``size`` marks a missing n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str, max_ngrams: int) -> tuple[str, float]:
        ngrams, counts = _count_grams(text)
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        top_ngrams = np.sort(-counts << 32 | ngrams)[
            : min(max_ngrams, self.size)
        ].astype(np.uint32)
        indices = np.searchsorted(self.grams, top_ngrams).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indices]
        in_profile = (self.grams[indices] == top_ngrams)[:, None] & (ranks < self.size)
        rank_diffs = np.where(
            in_profile, abs(ranks - np.arange(len(top_ngrams))[:, None]), self.size
        )
        distances = np.append(rank_diffs.sum(axis=0), self.size * len(top_ngrams))
        best, runner_up = distances.argsort(kind="stable")[:2]
        margin = distances[runner_up] - distances[best]
        return self.languages[best], float(margin / max(distances[runner_up], 1))


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_GRAMS) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted every time
    they occur. Frequency ties are broken by n-gram hash. Other columns are ignored.
    """
    counts = (
        docs.filter("lang IS NOT NULL")
        .select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(_count_by_language, "lang string, gram bigint, occurrences bigint")
        .groupBy("lang", "gram")
        .agg(F.expr("sum(occurrences) AS occurrences"))
    )
    # Rank within salted partitions first so that no task receives all n-grams of a language.
    for partition_keys in (f"lang, gram % {_NUM_SALTS}", "lang"):
        rank = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY occurrences DESC, gram) - 1"
        counts = counts.withColumn("rank", F.expr(rank)).filter(f"rank < {size}")
    top_ngrams = counts.toArrow()
    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(
        top_ngrams["gram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), size, dtype=np.int32)
    ranks[rows, columns] = top_ngrams["rank"].to_numpy()
    return LanguageProfiles(list(languages), ngrams, ranks, size)


def detect_language(
    text: str | Column, profiles: LanguageProfiles, max_ngrams: int = TEXT_GRAMS
) -> Column:
    """Return a struct of the nearest ``lang`` and ``score``, its 0-1 margin over the runner-up.

    Uses the ``max_ngrams`` most frequent n-grams, counted over the whole text. Ties go to the
    language that sorts first. A text that is null or has no letters gets ``und`` with a score of 0,
    as does every text if ``profiles`` has no languages.
    """
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [profiles.nearest(value, max_ngrams) for value in to_python_strings(texts)],
            result_type,
        )

    return map_text_batches(detect_batch, "lang string, score double", text)


def _count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes of the text's alphabetic words, and their counts."""
    code_points, _ = collapse_separators(
        to_code_points(text.lower()), np.strings.isalpha
    )
    if len(code_points) == 1:
        code_points = code_points[:0]
    ngrams = [
        hashes[in_word] for hashes, in_word in hash_char_ngrams(code_points, GRAM_SIZES)
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            joined_texts = (
                " ".join(to_python_strings(texts[rows]))
                for rows in iter_slices(texts, _COUNT_SLICE_BYTES)
            )
            ngrams, counts = map(np.concatenate, zip(*map(_count_grams, joined_texts)))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "occurrences": np.bincount(inverse, counts).astype(np.int64),
                }
            )
