import pytest

from matchlake.llm import corpus
from matchlake.llm.corpus import split_by_bloom_filter, pack_rows_as_structs
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.jaccard_join import keep_one_per_class
from matchlake.llm.line_dedup import remove_repeated_chunks
from tests.llm.texts import documents, lines, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df

ORIGINAL_DOCS = [(n, "\n".join(lines(n, 3))) for n in range(200)]
DUPLICATE_DOCS = [(1000 + n, text) for n, text in ORIGINAL_DOCS[:80]]


@pytest.fixture
def crowded_filter(monkeypatch):
    """Shrink the Bloom filter to 128 bits to simulate false positives on a very large corpus."""
    monkeypatch.setattr(corpus, "_FILTER_WORD_BITS", 1)


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    docs_df = pack_rows_as_structs(
        documents(
            spark,
            [*make_edge_case_rows(), *((n, generate_text(n)) for n in range(500))],
        )
    )
    lookup_df = pack_rows_as_structs(documents(spark, make_edge_case_rows()))
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, lookup_df)
    assert_same_rows(candidates_df.select("row.*"), lookup_df.select("row.*"))
    assert_same_rows(
        candidates_df.union(unmatched_df).select("row.*"), docs_df.select("row.*")
    )


@pytest.mark.usefixtures("crowded_filter")
def test_bloom_filter_false_positives_do_not_change_results(spark):
    docs_df = documents(spark, ORIGINAL_DOCS + DUPLICATE_DOCS)
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_rows_as_structs(docs_df),
        pack_rows_as_structs(documents(spark, DUPLICATE_DOCS)),
    )
    assert (
        candidates_df.count() > 1.5 * len(DUPLICATE_DOCS) and not unmatched_df.isEmpty()
    )

    assert_same_rows(keep_one_per_class(docs_df), documents(spark, ORIGINAL_DOCS))
    assert_same_rows(
        remove_repeated_chunks(docs_df).select("row.doc_id", "text"),
        ORIGINAL_DOCS + [(doc_id, "") for doc_id, _ in DUPLICATE_DOCS],
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", DUPLICATE_DOCS)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), documents(spark, ORIGINAL_DOCS[80:])
    )
