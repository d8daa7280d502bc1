import random
from itertools import pairwise

import pytest

from matchlake.llm.line_dedup import remove_repeated_chunks
from matchlake.llm.queries import deduplicated_lines
from tests.llm.texts import documents, lines, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import read_rows


def cleaned(spark, rows):
    return remove_repeated_chunks(documents(spark, rows)).select("row.doc_id", "text")


def deduplicate_lines_reference(rows) -> list[tuple]:
    """Deduplicate lines in plain Python, without chunking or hashing. Assumes no blank lines."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        input_lines, duplicate_indices = text.split("\n"), set()
        for i, pair in enumerate(pairwise(input_lines)):
            if pair in seen:
                duplicate_indices |= {i, i + 1}
            seen.add(pair)
        for i, line in enumerate(input_lines):
            if line in seen and len(line.split()) > 50:
                duplicate_indices.add(i)
            seen.add(line)
        output_lines = [
            line for i, line in enumerate(input_lines) if i not in duplicate_indices
        ]
        results.append((doc_id, "\n".join(output_lines)))
    return results


@pytest.mark.usefixtures("many_partitions")
def test_matches_reference_on_overlapping_excerpts(spark):
    rng = random.Random(4)
    source_lines = lines("book", 60)
    rows = []
    for doc_id in range(80):
        doc_lines = []
        for start in rng.sample(range(60), 3):
            doc_lines += source_lines[start : start + rng.randrange(1, 25)]
            doc_lines += lines((doc_id, start), start % 2)
        rows.append((doc_id, "\n".join(doc_lines)))
    assert_same_rows(cleaned(spark, rows), deduplicate_lines_reference(rows))


def test_removes_duplicate_passage_at_any_offset_but_keeps_single_line(spark):
    passage = lines("passage", 9)

    def build_text(doc_id: int, body_lines: list[str]) -> str:
        return "\n".join(
            [*lines(doc_id, doc_id), *body_lines, f"own {doc_id}", "shared line"]
        )

    assert_same_rows(
        cleaned(spark, [(n, build_text(n, passage)) for n in range(6)]),
        [(0, build_text(0, passage)), *((n, build_text(n, [])) for n in range(1, 6))],
    )


def test_chunk_boundaries_are_shift_invariant(spark):
    source_lines = lines("book", 200)
    rows = [
        (1, "\n".join(source_lines)),
        (2, "\n".join(source_lines)),
        (3, "\n".join(source_lines[7:150])),
    ]
    original, duplicate, excerpt = (
        text for _, text in sorted(collect_rows(cleaned(spark, rows)))
    )
    assert (original, duplicate) == ("\n".join(source_lines), "")
    assert excerpt == ""


def test_removes_entire_passage_adjacent_to_other_repeated_lines(spark):
    rows, expected = [(0, "header\nown\nfooter")], []
    for size in range(2, 9):
        source_text = "\n".join([f"before {size}", *lines(size, size), f"after {size}"])
        quoting_text = "\n".join(["header", *lines(size, size), "footer"])
        rows += [
            (size, source_text),
            (10 + size, source_text),
            (20 + size, quoting_text),
        ]
        expected += [
            (size, source_text),
            (10 + size, ""),
            (20 + size, "header\nfooter"),
        ]
    assert_same_rows(cleaned(spark, rows), [rows[0], *expected])


def test_removes_long_duplicate_line_regardless_of_context(spark):
    long_line = generate_text("long", 51)
    short_line = f" {generate_text('short', 50)} "
    mixed_whitespace_line = (
        generate_text("spaced", 51).replace(" ", "\t ", 9).replace(" w", "\u3000w", 20)
    )
    original = f"header\nown\n{long_line}\nmore\n{short_line}\nend\nfooter"
    cases = [
        (original, original),
        (f"one\n{long_line}\ntwo\n{short_line}", f"one\ntwo\n{short_line}"),
        (f"header\n{long_line}\nfooter", "header\nfooter"),
        (f"{long_line}\n\nthree", "three"),
        (long_line, ""),
        (short_line, short_line),
        (
            f"{mixed_whitespace_line}\nfour\n{mixed_whitespace_line}",
            f"{mixed_whitespace_line}\nfour",
        ),
    ]
    inputs, expected = zip(*cases)
    assert_same_rows(cleaned(spark, enumerate(inputs)), list(enumerate(expected)))


def test_duplicate_detection_ignores_blank_lines(spark):
    rows = [(1, "own\na\nb"), (2, "a\nb\n\nend"), (3, "a\n \nb\n")]
    assert_same_rows(cleaned(spark, rows), [rows[0], (2, "end"), (3, "")])


def test_handles_blank_lines_and_duplicates_within_document(spark):
    rows = [(1, "a\n\nb\n\nown\n\na\n\nb\n\nend\n"), (2, "\nx\n\ny"), (3, "\nx\n\nz")]
    assert_same_rows(cleaned(spark, rows), [(1, "a\n\nb\n\nown\n\nend\n"), *rows[1:]])


def test_handles_edge_case_rows(spark):
    long_text = dict(make_edge_case_rows())[906]
    unchanged_rows = [*make_edge_case_rows(), (None, "a\nb"), (5, "c\nd"), (5, "c\nd")]
    docs_df = documents(spark, [*unchanged_rows, (910, long_text), (1, "a\nb")])
    result_df = remove_repeated_chunks(docs_df)
    assert_same_rows(
        result_df.select("row.doc_id", "text", "n_removed_lines"),
        [*((*row, 0) for row in unchanged_rows), (910, "", 20_000), (1, "", 2)],
    )
    assert_same_rows(result_df.select("row.*"), docs_df)
    assert cleaned(spark, []).isEmpty()


def test_matches_reference_on_sample_data(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    expected = deduplicate_lines_reference(rows)
    assert expected != sorted(rows)
    assert_same_rows(
        deduplicated_lines(spark, medium_data).select("doc_id", "text"), expected
    )
