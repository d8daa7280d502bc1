import math
import random
import re
from fractions import Fraction

import duckdb
import pytest

from matchlake.llm import sql
from matchlake.llm.decontamination import drop_contaminated, find_contamination
from matchlake.llm.queries import benchmark_overlap
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def tokenize_words(text) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(rows, items, containment=Fraction(1)):
    shingles = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := tokenize_words(text))
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for item_id, shingle in shingles:
            for start in range(len(words) - len(shingle) + 1):
                match_count = sum(
                    a == b for a, b in zip(shingle, words[start : start + 10])
                )
                if match_count >= math.ceil(containment * len(shingle)):
                    matched_positions.update(range(start, start + len(shingle)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(
    ("containment", "most_broadcast"), [("1", 9999), ("1", 0), ("0.8", 9999)]
)
def test_finds_all_matches_with_small_vocabulary(spark, containment, most_broadcast):
    rng = random.Random(2)
    items = [
        (n, generate_text(f"item {n}", size, 3))
        for n, size in enumerate([4, 6, 9, 10, 11, 18, 25])
    ]
    rows = [(n, generate_text(n, rng.randrange(150), 3)) for n in range(40)]
    rows += [(40 + n, f"{generate_text(n, n, 3)} {text.upper()}") for n, text in items]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        containment=float(containment),
        most_broadcast_shingles=most_broadcast,
    )
    assert_same_rows(
        result_df.drop("document"),
        find_contamination_brute_force(rows, items, Fraction(containment)),
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    excerpt = " ".join(generate_text("twice").split()[20:30])
    items = [
        (1, excerpt),
        (1, excerpt),
        (None, "ünï"),
        (2, None),
        (3, "?!"),
        (4, "Ünï 🦊"),
        (5, "é"),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "ünï_É"),
        (2, "ÜNï, 🦊!"),
        (3, " ".join(excerpt.split()[:9])),
    ]
    docs_df = documents(spark, rows)
    result_df = find_contamination(docs_df, benchmark(spark, items))
    assert_same_rows(
        result_df.drop("document"), find_contamination_brute_force(rows, items)
    )

    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert_same_rows(
        clean_df, docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 904, 908)")
    )


def test_handles_empty_tables(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_rows(result_df.drop("document")) == [(1, 2, [], [])]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()


def test_matches_sql_reference_on_sample_data(spark, medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'")
        expected = connection.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_data), expected)
