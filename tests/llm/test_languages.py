from collections import Counter

import numpy as np
import pytest

from matchlake.llm.languages import (
    GRAM_SIZES,
    LanguageProfiles,
    detect_language,
    learn_profiles,
)
from matchlake.llm.queries import document_languages
from matchlake.llm.words import hash_char_ngrams, to_code_points, collapse_separators
from tests.llm.texts import documents, make_edge_case_rows
from tests.support.compare import collect_rows
from tests.support.rows import make_df, read_rows

# Synthetic training sentences.
SAMPLES = [
    (
        "en",
        "The weather was fine and they thought that the children should walk through the woods",
    ),
    (
        "de",
        "Das Wetter war schön und sie dachten, dass die Kinder durch den Wald gehen sollten",
    ),
    ("ru", "Погода была хорошая, и они думали, что дети должны гулять по лесу"),
    (None, "zzz zzz"),
    ("xx", None),
    ("xx", "12 34"),
]


def learn_sample_profiles(spark, samples=SAMPLES, **options) -> LanguageProfiles:
    return learn_profiles(
        make_df(spark, "lang string, text string", samples), **options
    )


def verdicts(spark, profiles, *texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        detect_language("text", profiles).alias("found")
    )
    return collect_rows(predictions_df, "found.*")


def compute_ngram_hashes(text: str) -> dict[str, int]:
    code_points, _ = collapse_separators(to_code_points(text), np.strings.isalpha)
    normalised_text = "".join(map(chr, code_points))
    return {
        normalised_text[start : start + size]: int(hashes[start])
        for size, (hashes, valid_mask) in zip(
            GRAM_SIZES, hash_char_ngrams(code_points, GRAM_SIZES)
        )
        for start in np.flatnonzero(valid_mask)
    }


def get_top_ngrams(text: str, size: int) -> list[str]:
    padded = f" {text} "
    hashes = compute_ngram_hashes(text)
    ngrams = (padded[i : i + n] for n in GRAM_SIZES for i in range(len(padded) - n + 1))
    counts = Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])
    return sorted(counts, key=lambda ngram: (-counts[ngram], hashes[ngram]))[:size]


def test_score_is_derived_from_out_of_place_distances(spark):
    samples = {"a": "aba abba cab bab", "b": "cac bca acc cc"}
    text = "abba cabab"
    best_distance, second_best_distance = (
        sum(
            abs(profile.index(ngram) - rank) if ngram in profile else 20
            for rank, ngram in enumerate(get_top_ngrams(text, 20))
        )
        for profile in (get_top_ngrams(sample, 20) for sample in samples.values())
    )
    profiles = learn_sample_profiles(spark, samples.items(), size=20)
    assert verdicts(spark, profiles, text) == [
        ("a", pytest.approx(1 - best_distance / second_best_distance))
    ]


def test_detection_uses_full_text(spark):
    english = "they thought the weather should "
    german = "die Kinder sollten durch "
    predictions = verdicts(
        spark, learn_sample_profiles(spark), english, "ДЕТИ", "12 " * 200_000 + german
    )
    assert [language for language, _ in predictions] == ["en", "ru", "de"]


def test_handles_edge_case_texts(spark):
    profiles = learn_sample_profiles(spark)
    assert profiles.languages == ["de", "en", "ru"]
    assert verdicts(spark, profiles, None, "", "12 + ½ 🦊") == [("und", 0)] * 3
    assert verdicts(spark, profiles) == []
    texts = [text for _, text in make_edge_case_rows() if text and text.strip()]
    predictions = verdicts(spark, profiles, *texts)
    assert all(lang != "und" and 0 <= score <= 1 for lang, score in predictions)


def test_handles_ties_and_empty_profiles(spark):
    assert verdicts(
        spark, learn_sample_profiles(spark, [("b", "same"), ("a", "same")]), "same"
    ) == [("a", 0)]
    assert verdicts(spark, learn_sample_profiles(spark, []), "text") == [("und", 0)]


def test_accuracy_on_held_out_sample_data(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    held_out = collect_rows(document_languages(spark, medium_data).filter("held_out"))
    assert len(held_out) > len(true_labels) / 5
    assert (
        np.mean(
            [true_labels[doc_id] == language for doc_id, _, language, _ in held_out]
        )
        > 0.98
    )
