"""Tests for the quality and toxicity classifiers. All insults and labels here are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from matchlake.llm.factorisation import FactorisationMachine, SparseRows, fit_machine
from matchlake.llm.quality import fit_quality, filter_by_quality_score, quality_score
from matchlake.llm.queries import quality_scores, toxicity_scores
from matchlake.llm.toxicity import fit_toxicity, toxicity_score
from matchlake.llm.training import sample_labelled_docs
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df, read_rows

CLASSIFIERS = [(fit_quality, quality_score), (fit_toxicity, toxicity_score)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, label int", list(rows))


def scores(spark, score_fn, model, *texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(score_fn("text", model))
    return [value for (value,) in collect_rows(scored_df)]


def test_sum_of_squares_formula_matches_pairwise_interactions():
    rng = np.random.default_rng(5)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)) / 3)
    features = np.array([0, 2, 3, 8])
    values = rng.normal(size=4)
    margin = model.weights[features] @ values + sum(
        model.factors[:, features[i]]
        @ model.factors[:, features[j]]
        * values[i]
        * values[j]
        for i, j in combinations(range(4), 2)
    )
    actual = model.probabilities(SparseRows(np.array([0, 4]), features, values))
    assert actual == pytest.approx([1 / (1 + np.exp(-margin))])


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = fit_machine(rows, xor_labels, features=4, rank=4, steps=500)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.1)


def test_metadata_features_are_used_only_when_specified(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(40)])
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    model = fit_quality(docs_df, labels_df, metadata=["nullif(doc_id % 2, 0)"])
    assert_same_rows(
        filter_by_quality_score(docs_df, model), docs_df.filter("doc_id % 2 = 1")
    )
    assert (
        docs_df.select(quality_score("text", fit_quality(docs_df, labels_df)))
        .distinct()
        .count()
        == 1
    )


def test_toxicity_model_generalises_to_unseen_misspellings(spark):
    rng = random.Random(6)
    insults = ["blockheaded", "nincompoop"]
    rows = [
        (n, f"{generate_text(n, 40, 500)} {rng.choice(insults) * (n % 4 == 0)}")
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    model = fit_toxicity(documents(spark, rows), labels_df)
    suffixes = ["", "blockheadded", "NINCOMPOOOP!", "n1ncompoop"]
    texts = [f"{generate_text('unseen', 40, 500)} {suffix}" for suffix in suffixes]
    texts.append(generate_text("long", 200_000, 500) + " nincompoop" * 5000)
    clean_score, *toxic_scores = scores(spark, toxicity_score, model, *texts)
    assert clean_score < 0.1 and min(toxic_scores) > 0.3


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, "x" * 10) for n in range(100)] + [(100, "x" * 10_000)]
    )
    labels_df = labels(
        spark, [(n, 0) for n in range(101)] + [(n, 1) for n in range(200)] + [(1, None)]
    )
    sample = sample_labelled_docs(
        docs_df, labels_df, rows=30, text_bytes=5000
    ).toArrow()
    assert sample["label"].to_pylist() == [1] * 30
    repartitioned_sample = sample_labelled_docs(
        docs_df.repartition(5), labels_df, rows=30, text_bytes=5000
    ).toArrow()
    assert sample.sort_by("doc_id") == repartitioned_sample.sort_by("doc_id")
    assert sample_labelled_docs(docs_df, labels_df, rows=30, text_bytes=55).count() == 5


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fits_and_scores_edge_case_rows(spark, fit, score):
    labels_df = labels(
        spark, [(None, 1), (901, None), *((n, n % 2) for n in range(902, 909))]
    )
    model = fit(documents(spark, make_edge_case_rows()), labels_df, steps=5)
    texts = [text for _, text in make_edge_case_rows()]
    score_by_text = dict(zip(texts, scores(spark, score, model, *texts)))
    assert all(0 <= value <= 1 for value in score_by_text.values())
    assert scores(spark, score, model, None) == pytest.approx([score_by_text[""]])
    assert scores(spark, score, model, generate_text("twice")) == pytest.approx(
        [score_by_text[generate_text("twice")]]
    )
    assert scores(spark, score, model) == []


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    model = fit(documents(spark, []), labels(spark, []))
    assert scores(spark, score, model, "some text", None) == [0.5, 0.5]


@pytest.mark.parametrize(
    ("query", "name"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_per_class_recall_on_held_out_sample_data(spark, large_data, query, name):
    true_labels = {row["doc_id"]: row[name] for row in read_rows(large_data, "labels")}
    held_out = collect_rows(
        query(spark, large_data).filter("held_out"), "doc_id", "predicted"
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, predicted in held_out
            if true_labels.get(doc_id) == label
        ]
        assert len(correct) >= 5 and np.mean(correct) >= 0.85
