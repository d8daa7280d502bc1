import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm.packing import assemble_sequences, pack_pieces
from matchlake.llm.packing_plan import (
    pack_best_fit_decreasing,
    solve_knapsack,
    plan_sequences,
    solve_lp_relaxation,
)
from matchlake.llm.queries import packed_pieces
from matchlake.llm.tokenization import TOKENIZER_NAME, tokenize_into_chunks
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df, read_rows


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_and_split_reference(
    rows, max_tokens: int, tokenizer_name: str = TOKENIZER_NAME
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def compute_coverage_counts(plan: Counter, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, dtype=object)
    for lengths, num_sequences in plan.items():
        assert sum(lengths) <= capacity
        np.add.at(counts, list(lengths), num_sequences)
    return counts


def get_rss_mb() -> float:
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        * os.sysconf("SC_PAGE_SIZE")
        / 2**20
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, "It's <|endoftext|> 3.14, e.g. so.., DON'T\x1fstop ́a J̌ ,. ¿Qué?"),
        (2, "Plain words, with commas and stops. Only those."),
    ]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), get_tokenizer_path(name), most_tokens=512
    )
    assert_same_rows(chunks_df, tokenize_and_split_reference(rows, 512, name))


def test_handles_alphabetic_word_split_by_tokenizer(spark):
    rows = [(1, "before İstanbul after, and more.")]
    assert_same_rows(
        tokenize_into_chunks(documents(spark, rows), most_tokens=3),
        tokenize_and_split_reference(rows, 3),
    )


@pytest.mark.parametrize("remembered", [50, 1000])
def test_cached_token_ids_are_consistent_across_batches(
    spark, configure, monkeypatch, remembered
):
    monkeypatch.setattr("matchlake.llm.tokenization._REMEMBERED_WORDS", remembered)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = [
        (n, f"Plain, {generate_text(n % 7, 20, 100)} words." if n % 5 else None)
        for n in range(30)
    ]
    assert_same_rows(
        tokenize_into_chunks(documents(spark, rows).coalesce(1)),
        tokenize_and_split_reference(rows, 2048),
    )


def test_worker_does_not_leak_memory_across_tasks(spark, monkeypatch):
    docs_df = documents(spark, [])
    monkeypatch.setattr(type(docs_df), "mapInArrow", lambda df, func, schema: func)
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    tokenize_batches = tokenize_into_chunks(docs_df)
    text = generate_text("many words", 12_000).translate(
        str.maketrans("0123456789", "qjxzkvbfgy")
    )
    rss_mb = []
    for _ in range(24):
        assert list(
            tokenize_batches(iter([pa.record_batch({"doc_id": [1], "text": [text]})]))
        )
        rss_mb.append(get_rss_mb())
    assert min(rss_mb[-4:]) - min(rss_mb[4:8]) < 16


@pytest.mark.parametrize(("own_bound", "most_mb"), [(None, 4), ("1048576", 1)])
def test_packing_limits_arrow_batch_bytes(spark, configure, own_bound, most_mb):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["id"], "size": [batch.nbytes] * len(batch)}
            )

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({conf_key: own_bound} if own_bound else {})
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "repeat('word ', 20000) AS text"
    )
    sizes_df = texts_df.mapInArrow(measure_batch_sizes, "doc_id bigint, size bigint")
    sizes = collect_rows(
        pack_pieces(sizes_df.selectExpr("*", "0 AS piece", "1L AS length"), 8), "size"
    )
    assert len(sizes) == 200
    assert max(sizes)[0] < (most_mb + 0.25) * 2**20
    assert spark.conf.get(conf_key, None) == own_bound


def test_knapsack_finds_optimal_pattern():
    best_values, patterns = solve_knapsack(np.array([0, 0, 0, 4.0, 0, 7.5, 0, 0, 0, 0]))
    assert (best_values[9], patterns[9]) == (12, (3, 3, 3))
    assert (best_values[8], sorted(patterns[8]), patterns[2]) == (11.5, [3, 5], ())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=40)
)
def test_plan_assigns_every_chunk_exactly_once(counts):
    histogram = np.array([0, *counts])
    assert (
        compute_coverage_counts(plan_sequences(histogram), len(counts)).tolist()
        == histogram.tolist()
    )
    lp_coverage = compute_coverage_counts(solve_lp_relaxation(histogram), len(counts))
    assert lp_coverage.tolist() == pytest.approx(histogram.tolist())


def test_lp_plan_beats_best_fit_decreasing_on_adversarial_input():
    histogram = np.zeros(101, dtype=int)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert pack_best_fit_decreasing(histogram, Counter()).total() == 11000
    assert plan_sequences(histogram).total() <= 9000 * 1.01


@pytest.mark.usefixtures("many_partitions")
def test_chunks_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n % 40)) for n in range(200)] + [
        (None, None),
        (7, "twice"),
        (7, "twice"),
    ]
    chunks_df = tokenize_into_chunks(documents(spark, rows), most_tokens=64)
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'old' AS offset", "'kept' AS position"), 64
    )
    count_gapless_sequences(packed_df, 64)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assignments = collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert_same_rows(
        [
            (*chunk, n, sequences[seq_id][4 * offset : 4 * (offset + n)])
            for *chunk, n, seq_id, offset in assignments
        ],
        tokenize_and_split_reference(rows, 64),
    )
    assert collect_rows(packed_df.select("position").distinct()) == [("kept",)]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_into_chunks(documents(spark, []))).isEmpty()
    invalid_df = make_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, None), (2, 0, 9)]
    )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_pieces(invalid_df, 8)


def test_packing_is_near_optimal_on_sample_data(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    expected = [
        (*chunk, zlib.crc32(token_ids))
        for *chunk, token_ids in tokenize_and_split_reference(rows, 2048)
    ]
    packed_df = packed_pieces(spark, medium_data)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert count_gapless_sequences(packed_df, 2048) <= lower_bound + 1
