"""Text fingerprints for recovering the paragraph-level diff between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT), as in Eppstein et al., "What's the
Difference?" (2011). Each paragraph's digest is inserted into one cell in each of three subtables. A
cell stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables
cancels the shared paragraphs. The difference is decoded by peeling: a pure cell holds exactly one
digest, and removing that digest from its other cells exposes more pure cells. Only non-empty cells
are stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.llm.expressions import let

WIDTH = 16

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**29
_EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def fingerprint(text: str, width: int = WIDTH) -> Column:
    """Return the fingerprint of a text column as a string, using ``width`` cells per subtable.

    A paragraph is a non-blank line, and its digest is its ``xxhash64``. Paragraph order and
    duplicate paragraphs are ignored. A null or blank text has an empty fingerprint.
    """
    return F.expr(
        _serialize_cells(
            _sum_entries(_build_cell_entries(_hash_paragraphs(text), width, 1))
        )
    )


def diff_fingerprints(left: str, right: str, width: int = WIDTH) -> Column:
    """Return the digests ``removed`` from the left fingerprint column and ``added`` in the right.

    ``complete`` is false if the texts differ in too many paragraphs to decode at this width.
    """
    peeled = _peel_cells(
        _subtract_cells(_deserialize_cells(left), _deserialize_cells(right)), str(width)
    )
    return F.expr(
        let(
            "peeled",
            peeled,
            "struct(peeled.removed, peeled.added, size(peeled.cells) = 0)",
        )
    ).cast("struct<removed: array<bigint>, added: array<bigint>, complete: boolean>")


def diff_texts(left: str, right: str, width: int = WIDTH) -> Column:
    """Diff two text columns like ``diff_fingerprints``, widening the table until it decodes.

    Returns a struct of ``removed``, ``added``, the ``width`` that succeeded, and ``likeness``, the
    Jaccard similarity of the paragraph sets. Null is treated as empty, and two texts without
    paragraphs have a similarity of 1. Rows are processed independently and texts are not truncated.
    """
    widths = [width]
    while widths[-1] * _GROWTH_FACTOR <= _MAX_WIDTH:
        widths.append(widths[-1] * _GROWTH_FACTOR)
    cells = _sum_entries(
        f"concat({_build_cell_entries('texts[0]', 'width', 1)}, {_build_cell_entries('texts[1]', 'width', -1)})"
    )
    initial_state = _build_peel_state(
        f"array({_cell(0, 1, '0L', 0)})", _EMPTY_DIGESTS, _EMPTY_DIGESTS, "0", "false"
    )
    decoded = (
        f"aggregate(array({', '.join(map(str, widths))}), {initial_state}, (attempt, width) -> "
        f"if(size(attempt.cells) = 0, attempt, {_peel_cells(cells, 'width')}))"
    )
    intersection_size = "size(texts[0]) - size(solved.removed)"
    union_size = "size(texts[0]) + size(solved.added)"
    result = (
        "named_struct('removed', solved.removed, 'added', solved.added, 'width', solved.width, "
        f"'likeness', coalesce(try_divide({intersection_size}, {union_size}), 1D))"
    )
    digest_sets = f"array({_hash_paragraphs(left)}, {_hash_paragraphs(right)})"
    return F.expr(let("texts", digest_sets, let("solved", decoded, result)))


def _hash_paragraphs(text: str) -> str:
    paragraphs = rf"filter(split(coalesce({text}, ''), '\n'), line -> btrim(line, ' \t\r') <> '')"
    return f"array_distinct(transform({paragraphs}, paragraph -> xxhash64(paragraph)))"


def _cell(index, count, digests, checksums) -> str:
    return f"named_struct('place', {index}, 'n', {count}, 'digests', {digests}, 'checks', {checksums})"


def _build_cell_entries(digests: str, width: int | str, count: int) -> str:
    """Build SQL for the entries that add each digest to its cells with the signed ``count``."""
    indices = (
        f"{subtable} * {width} + pmod(hash({subtable}, digest), {width})"
        for subtable in range(_NUM_SUBTABLES)
    )
    cells = ", ".join(
        _cell(index, count, "digest", "hash(digest)") for index in indices
    )
    return f"flatten(transform({digests}, digest -> array({cells})))"


def _sum_entries(entries: str) -> str:
    """Build SQL that aggregates entries into cells by sorting on index and reducing each run."""
    bounds = (
        "filter(sequence(0, size(sorted)), i -> "
        "i = 0 OR i = size(sorted) OR sorted[i].place <> sorted[i - 1].place)"
    )
    merged_cell = _cell(
        "total.place",
        "total.n + sorted[i].n",
        "total.digests ^ sorted[i].digests",
        "total.checks ^ sorted[i].checks",
    )
    run_total = (
        "if(bounds[k] + 1 = stop, sorted[bounds[k]], "
        f"aggregate(sequence(bounds[k] + 1, stop - 1), sorted[bounds[k]], (total, i) -> {merged_cell}))"
    )
    cells = f"transform(slice(bounds, 2, size(bounds)), (stop, k) -> {run_total})"
    non_empty = f"filter({cells}, cell -> cell.n <> 0 OR cell.digests <> 0L OR cell.checks <> 0)"
    return let("sorted", f"sort_array({entries})", let("bounds", bounds, non_empty))


def _subtract_cells(cells: str, other_cells: str) -> str:
    negated = _cell("cell.place", "-cell.n", "cell.digests", "cell.checks")
    return _sum_entries(f"concat({cells}, transform({other_cells}, cell -> {negated}))")


def _build_peel_state(
    cells: str, removed: str, added: str, width: str, made_progress: str
) -> str:
    return (
        f"named_struct('cells', {cells}, 'removed', {removed}, 'added', {added}, "
        f"'width', {width}, 'moving', {made_progress})"
    )


def _peel_cells(cells: str, width: str) -> str:
    """Build SQL that iteratively peels all pure cells. The cell count bounds the iterations."""
    pure_digests = ", ".join(
        f"array_distinct(filter(state.cells, cell -> "
        f"cell.n = {count} AND cell.checks = hash(cell.digests)).digests)"
        for count in (1, -1)
    )
    cancelling_entries = f"{_build_cell_entries('lone[0]', width, -1)}, {_build_cell_entries('lone[1]', width, 1)}"
    next_state = _build_peel_state(
        _sum_entries(f"concat(state.cells, {cancelling_entries})"),
        "concat(state.removed, lone[0])",
        "concat(state.added, lone[1])",
        width,
        "size(lone[0]) + size(lone[1]) > 0",
    )
    final_state = (
        f"aggregate(difference, {_build_peel_state('difference', _EMPTY_DIGESTS, _EMPTY_DIGESTS, width, 'true')}, "
        "(state, round) -> if(state.moving AND size(state.cells) > 0, "
        f"{let('lone', f'array({pure_digests})', next_state)}, state))"
    )
    return let("difference", cells, final_state)


def _serialize_cells(cells: str) -> str:
    fields = ", ".join(
        f"string(cell.{name})" for name in ("place", "n", "digests", "checks")
    )
    return f"array_join(transform({cells}, cell -> concat_ws(':', {fields})), ',')"


def _deserialize_cells(serialized: str) -> str:
    fields = f"transform(array_remove(split({serialized}, ','), ''), cell -> split(cell, ':'))"
    cell = _cell("int(field[0])", "int(field[1])", "bigint(field[2])", "int(field[3])")
    return f"transform({fields}, field -> {cell})"
