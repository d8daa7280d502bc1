import corpus_pipeline
from matchlake.llm.corpus import read_table
from matchlake.sources.scratch import materialize
from tests.llm.texts import (
    lines,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import collect_rows


def collect_stage_results(spark, data_dir: str) -> dict:
    docs_df = input_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_removes_expected_content(spark, tmp_path):
    footer = "\n".join(lines("footer", 3))
    question = generate_text("question", 15)
    texts = {n: generate_text(n, 200) for n in range(40)}
    # Synthetic low-quality documents.
    texts |= {n: f"BUY{n}!!! " * 50 for n in range(40, 60)}
    texts |= {n: f"{texts[n]}\n{footer}" for n in (1, 2)}
    texts |= {
        60: texts[1],
        61: f"{texts[3]} edited",
        62: f"{generate_text(62, 200)} {question}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, int(n < 40), 0) for n in range(60)],
        benchmark=[(1, question)],
    )
    results = collect_stage_results(spark, data_dir)
    ids_by_stage = {
        name: {n for (n,) in collect_rows(df, "doc_id")} for name, df in results.items()
    }
    expected_extra_ids = [(60, 61, 62), (61, 62), (62,), (), ()]
    assert list(ids_by_stage.values()) == [
        {*range(40), *ids} for ids in expected_extra_ids
    ]
    clean_rows = collect_rows(results["decontamination"], "doc_id", "text", "n_chars")
    assert all(
        n_chars == len(text) and (n == 2 or text == texts[n])
        for n, text, n_chars in clean_rows
    )


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    labels = [(n, 1, None) for n in range(901, 906)]
    results = collect_stage_results(
        spark, write_corpus(tmp_path, documents=make_edge_case_rows(), labels=labels)
    )
    assert set(collect_rows(results["decontamination"], "doc_id", "text")) == set(
        collect_rows(results["quality"], "doc_id", "text")
    )
    assert (
        results["packing"].filter("piece = 0").count() == results["quality"].count() - 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
