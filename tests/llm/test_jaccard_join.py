import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.jaccard_join import keep_one_per_class, find_similarity_classes
from matchlake.llm.queries import near_duplicate_classes
from matchlake.llm.shingles import (
    Banding,
    choose_banding,
    shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import read_rows


def cluster_brute_force(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    link_counts = dict.fromkeys(shingles, 0)
    classes = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            if classes[left_id] is not classes[right_id]:
                merged = classes[left_id] | classes[right_id]
                classes.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingles]


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
    return " ".join(words)


def compute_similarity_classes(spark, rows, **options):
    classes_df = find_similarity_classes(documents(spark, rows), **options)
    return classes_df.select("doc_id", "class_id", "n_links")


def test_banding_maximises_rows_per_band_at_target_recall():
    banding = choose_banding(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [generate_text(n, 104) for n in range(2000)]
    truncated_texts = [text.rsplit(" ", 20)[0] for text in texts]
    full_bands, truncated_bands = (
        np.array(
            compute_minhash_signatures(shingle_sets(pa.array(batch), 5), Banding(8, 6))
            .field("bands")
            .tolist()
        )
        for batch in (texts, truncated_texts)
    )
    assert (full_bands == truncated_bands).mean() == pytest.approx(0.8**6, abs=0.015)
    assert (full_bands == truncated_bands).any(axis=1).mean() == pytest.approx(
        Banding(8, 6).recall(0.8), abs=0.02
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_sets", [512, 6])
def test_classes_and_link_counts_match_brute_force(spark, block_sets):
    rng = random.Random(3)
    passage = generate_text("passage", 100)
    texts = [
        edited(generate_text("template", 150), rng.randrange(6), rng)
        for _ in range(120)
    ]
    texts += [f"{generate_text(n, rng.randrange(40))} {passage}" for n in range(80)]
    texts += [generate_text("chain", 100)]
    for _ in range(20):
        texts.append(edited(texts[-1], 2, rng))
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 84),
        generate_text("edge", 83),
        "a b",
        "A  b",
        "a b c",
    ]
    texts += [generate_text(f"alone {n}") for n in range(30)] + rng.choices(texts, k=60)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        compute_similarity_classes(spark, rows, block_sets=block_sets),
        cluster_brute_force(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = dict(make_edge_case_rows())[906]
    rows = [
        *make_edge_case_rows(),
        (910, f"{long_text} and more"),
        (911, generate_text("no id")),
        (912, ""),
    ]
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (901, 902, 903, None, 905, 905, 907, 908, 912)
    ]
    linked = [(904, 904, 1), (904, 904, 1), (906, 906, 1), (910, 906, 1)]
    assert_same_rows(
        compute_similarity_classes(spark, rows),
        [*singletons, *linked, (None, None, 1), (911, None, 1)],
    )
    deduplicated_df = keep_one_per_class(documents(spark, rows))
    assert_same_rows(
        deduplicated_df, documents(spark, {*make_edge_case_rows(), (912, "")})
    )


def test_handles_empty_input(spark):
    assert compute_similarity_classes(spark, []).isEmpty()


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    expected = cluster_brute_force(rows)
    assert any(n_links for _, _, n_links in expected)
    assert_same_rows(near_duplicate_classes(spark, small_data), expected)
