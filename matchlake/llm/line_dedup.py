"""Corpus-wide deduplication of multi-line passages and long single lines.

Only line numbers and hashes are shuffled to find repeated lines. A unique line cannot be part of a
duplicate passage, so it ends a run of repeated lines. Each run is split by content-defined
chunking, with boundaries at the local minima of a rolling hash over its line hashes. A boundary
depends only on nearby lines, so the interior of a passage is chunked the same way wherever it
occurs. Chunks are then compared byte for byte.

The edges of a passage can fall into chunks that differ between occurrences. A second pass finds
them by comparing sliding two-line windows wherever the rolling hash shows that another line may be
removable. A long line is also its own window, so it is found regardless of the surrounding lines.
Texts with no chunks or candidate windows are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.corpus import (
    DOCUMENT_KEY,
    split_by_bloom_filter,
    pack_rows_as_structs,
    with_texts,
)
from matchlake.llm.expressions import let
from matchlake.operators.keyed import semi_join
from matchlake.sources.scratch import materialize

ROLLING_LINES = 2
CUT_RADIUS = 1
# Longer lines count as passages on their own. Shorter ones, like headings, may legitimately repeat.
SHORT_LINE_WORDS = 50

# Blank lines attach to the preceding line, so they neither form nor split a passage.
_LINE_BREAK = r"r'\n(?![ \t\r]*+(?:\n|\z))'"
_LONG_LINE = rf"r'(?U)^\s*+(?:\S++\s++){{{SHORT_LINE_WORDS}}}\S'"
_RUN_WINDOW = "(PARTITION BY document, run ORDER BY number)"


def remove_repeated_chunks(
    docs: DataFrame, rolling_lines: int = ROLLING_LINES, cut_radius: int = CUT_RADIUS
) -> DataFrame:
    """Return each input ``row`` as a struct, its deduplicated ``text``, and ``n_removed_lines``.

    A passage is two or more lines, or one line of more than ``SHORT_LINE_WORDS`` words. A line is
    removed if it is part of a passage that occurs earlier, either under a lower ``doc_id`` (nulls
    first, ties broken by text hash) or in the same text. All other lines keep their bytes and their
    order. Chunks average ``2 * cut_radius + 1`` lines; chunking only affects how work is divided
    between the two passes, not the result.

    Null and empty texts are unchanged, and a later duplicate of a text that qualifies as a passage
    becomes empty. Rows with the same id and text count as one document and get the same result.
    Texts are not truncated, and other columns are only passed through in ``row``.
    """
    lines = materialize(_find_repeated_lines(docs))
    chunk_duplicates = materialize(
        _find_duplicate_passage_lines(
            _split_into_chunks(lines, rolling_lines, cut_radius), docs
        )
    )
    window_duplicates = _find_duplicate_passage_lines(
        _find_pending_windows(lines, chunk_duplicates), docs
    )
    removals = materialize(
        chunk_duplicates.unionByName(window_duplicates)
        .groupBy("document")
        .agg(F.expr("collect_set(number) AS removed"))
    )
    deduplicated_text = let(
        "lines",
        f"split(row.text, {_LINE_BREAK})",
        _join_lines("array_except(sequence(0, size(lines) - 1), removed)"),
    )
    candidates, unaffected = split_by_bloom_filter(pack_rows_as_structs(docs), removals)
    return (
        candidates.join(removals.hint("shuffle_hash"), "document", "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .selectExpr(
            "row",
            f"if(removed IS NULL, row.text, {deduplicated_text}) AS text",
            "bigint(zeroifnull(array_size(removed))) AS n_removed_lines",
        )
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return each repeated line's ``number``, ``line_hash``, ``is_long`` and contiguous ``run``."""
    lines = materialize(
        docs.selectExpr(DOCUMENT_KEY, "text")
        .selectExpr(
            "document", f"posexplode(split(text, {_LINE_BREAK})) AS (number, line)"
        )
        .filter(r"btrim(line, ' \t\r\n') <> ''")
        .selectExpr(
            "document",
            "number",
            f"xxhash64({_strip_trailing_blank_lines('line')}) AS line_hash",
            f"line RLIKE {_LONG_LINE} AS is_long",
        )
    )
    repeated_hashes = (
        lines.groupBy("line_hash").count().filter("count > 1").hint("shuffle_hash")
    )
    return (
        semi_join(lines, repeated_hashes, ["line_hash"])
        .groupBy("document")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(number, line_hash, is_long))) AS lines"
            )
        )
        .selectExpr("document", "posexplode(lines) AS (place, line)")
        .selectExpr("document", "line.*", "line.number - place AS run")
    )


def _split_into_chunks(
    lines: DataFrame, rolling_lines: int, cut_radius: int
) -> DataFrame:
    """Return the ``document`` and line ``numbers`` of each multi-line chunk."""
    # Neighbours are null near the ends of a run, so no boundary isolates a single line there.
    is_boundary = " AND ".join(
        f"rolled < {window_fn}(rolled, {offset}) OVER {_RUN_WINDOW}"
        for window_fn in ("lag", "lead")
        for offset in range(1, cut_radius + 1)
    )
    return (
        lines.selectExpr("*", f"{_rolling_hash(rolling_lines)} AS rolled")
        .selectExpr("*", f"{is_boundary} AS is_cut")
        .selectExpr("*", f"count_if(is_cut) OVER {_RUN_WINDOW} AS chunk")
        .groupBy("document", "run", "chunk")
        .agg(F.expr("sequence(min(number), max(number)) AS numbers"))
        .filter("size(numbers) > 1")
    )


def _find_pending_windows(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the ``document`` and line ``numbers`` of each window that still needs comparing.

    All windows sharing a hash are returned if any but the first has a line not yet in ``removed``.
    """
    removed_flags = removed.selectExpr("*", "true AS gone").hint("shuffle_hash")
    pair_fields = f"array(number - 1, number), {_rolling_hash(2)}, gone AND lag(gone) OVER {_RUN_WINDOW}"
    single_fields = "array(number), if(is_long, line_hash, NULL), gone"
    window_type = "struct<numbers: array<int>, rolled: bigint, gone: boolean>"
    window_structs = ", ".join(
        f"cast(struct({fields}) AS {window_type})"
        for fields in (pair_fields, single_fields)
    )
    windows = materialize(
        lines.join(removed_flags, ["document", "number"], "left")
        .selectExpr("document", f"array({window_structs}) AS windows")
        .selectExpr("document", "inline(windows)")
        .filter("rolled IS NOT NULL")
    )
    sort_key = "struct(document, numbers)"
    pending_hashes = (
        windows.groupBy("rolled")
        .agg(
            F.expr(
                f"min({sort_key}) < max({sort_key}) FILTER (WHERE gone IS NULL) AS is_open"
            )
        )
        .filter("is_open")
        .hint("shuffle_hash")
    )
    return semi_join(windows, pending_hashes, ["rolled"])


def _find_duplicate_passage_lines(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``document`` and ``number`` of each line in an exact copy of an earlier passage."""
    doc_passages = materialize(
        passages.groupBy("document").agg(F.expr("collect_list(numbers) AS passages"))
    )
    duplicate_indices = (
        "array_except(sequence(0, size(passages) - 1), coalesce(firsts, array()))"
    )
    line_numbers = f"flatten(transform({duplicate_indices}, place -> passages[place]))"
    return doc_passages.join(
        _find_first_occurrences(doc_passages, docs), "document", "left"
    ).selectExpr("document", f"explode({line_numbers}) AS number")


def _find_first_occurrences(doc_passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each document's ``firsts``: the indices of first occurrences in its ``passages``.

    Each task shuffles only one row per distinct passage, however often the passage occurs.
    """
    passage_texts = let(
        "lines",
        f"transform(split(text, {_LINE_BREAK}), line -> {_strip_trailing_blank_lines('line')})",
        "transform(passages, (numbers, place) -> named_struct('start', numbers[0], 'place', place, "
        f"'passage', {_join_lines('numbers')}))",
    )
    return (
        with_texts(doc_passages, docs)
        .selectExpr("document", f"inline({passage_texts})")
        .groupBy("passage")
        .agg(F.expr("min(struct(document, start, place)) AS first"))
        .select("first.*")
        .groupBy("document")
        .agg(F.expr("collect_list(place) AS firsts"))
    )


def _strip_trailing_blank_lines(line: str) -> str:
    """Build SQL that strips the trailing blank lines attached to a line."""
    return f"substring_index({line}, '\\n', 1)"


def _join_lines(line_numbers: str) -> str:
    return f"array_join(transform({line_numbers}, number -> lines[number]), '\\n')"


def _rolling_hash(num_lines: int) -> str:
    """Build SQL for the hash of the last ``num_lines`` lines, null until the run has that many."""
    lagged_hashes = (
        _rotate_left(f"lag(line_hash, {lag}) OVER {_RUN_WINDOW}", lag)
        for lag in range(1, num_lines)
    )
    return " ^ ".join(["line_hash", *lagged_hashes])


def _rotate_left(value: str, bits: int) -> str:
    return f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, {64 - bits}))"
