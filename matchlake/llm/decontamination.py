"""Detect benchmark contamination in documents with a prefix-filtered set join.

A *window* is a span of a benchmark item, represented as a set of shingles. The shingles are ordered
by corpus frequency, rarest first. If a passage may lack ``n`` of them, it must contain one of the
``n + 1`` rarest, so only this prefix is joined. A match determines the window's position in the
document. If that span is within bounds, it is verified word by word against the window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.llm.corpus import (
    DOCUMENT_KEY,
    split_by_bloom_filter,
    pack_rows_as_structs,
    with_texts,
)
from matchlake.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
MAX_BROADCAST_SHINGLES = 4_000_000

# Tokenize on non-alphanumeric ASCII characters. Only A to Z are lowercased.
_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
    r"'abcdefghijklmnopqrstuvwxyz'), r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0) AS words"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    most_broadcast_shingles: int = MAX_BROADCAST_SHINGLES,
) -> DataFrame:
    """Return the contaminated word positions and matching benchmark items for each row of ``docs``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches where the fraction of words equal by position is at least ``containment``. The result
    has ``doc_id``, ``document``, ``n_words``, the sorted zero-based positions in ``hit_words``, and
    the sorted ``item_ids``. A benchmark with more than ``most_broadcast_shingles`` distinct shingles
    uses a shuffle join instead of a broadcast join.

    Null and empty texts have no words. An item with a null ID contributes to ``hit_words`` but not
    ``item_ids``, and duplicate IDs are listed once. Duplicate documents each produce a row. Other
    columns are ignored. Texts are never truncated, and an empty benchmark matches nothing.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"containment must be above 0 and at most 1, not {containment}"
        )
    windows, window_metrics = materialize_with_metrics(
        _build_windows(benchmark, window_words, containment),
        sizes="collect_set(shingle_words)",
    )
    shingles = _extract_shingles(windows)
    benchmark_hashes, hash_metrics = materialize_with_metrics(
        shingles.select("shingle").distinct(), size="count(*)"
    )
    if hash_metrics["size"] <= most_broadcast_shingles:
        benchmark_hashes = F.broadcast(benchmark_hashes)
    scanned = materialize(
        _scan(
            docs, benchmark_hashes, sorted(window_metrics["sizes"]) or [SHINGLE_WORDS]
        )
    )

    candidates = materialize(_find_candidates(scanned.filter("is_known"), shingles))
    hits = _verify_candidates(candidates, docs).join(
        windows.select("window", "item_id"), "window"
    )
    hits_by_document = (
        hits.selectExpr(
            "*", "explode(sequence(start, start + size(window) - 1)) AS place"
        )
        .groupBy("document")
        .agg(
            *exprs(
                "collect_set(place) AS hit_words", "collect_set(item_id) AS item_ids"
            )
        )
    )
    return (
        scanned.filter("is_first")
        .join(hits_by_document, "document", "left")
        .selectExpr(
            "document.doc_id",
            "document",
            "bigint(n_words) AS n_words",
            "sort_array(coalesce(hit_words, array())) AS hit_words",
            "sort_array(coalesce(item_ids, array())) AS item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contamination = find_contamination(docs, benchmark, **options)
    contaminated = materialize(
        contamination.filter("size(hit_words) > 0").select("document").distinct()
    )
    candidates, clean = split_by_bloom_filter(pack_rows_as_structs(docs), contaminated)
    false_positives = candidates.join(
        contaminated.hint("shuffle_hash"), "document", "left_anti"
    )
    return false_positives.unionByName(clean).select("row.*")


def _build_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return each item's distinct windows, with their allowed mismatch count and shingle size.

    Shingles are short enough that at least one matches exactly, wherever the mismatches fall.
    """
    last_start = f"greatest(size(words) - {window_words - 1}, 1)"
    return (
        benchmark.selectExpr("item_id", _WORDS)
        .filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(1, {last_start})) AS start")
        .selectExpr("item_id", f"slice(words, start, {window_words}) AS window")
        .distinct()
        .selectExpr(
            "*", f"size(window) - int(ceil(size(window) * {containment}BD)) AS leeway"
        )
        .selectExpr(
            "*",
            f"least({SHINGLE_WORDS}, int(size(window) DIV (leeway + 1))) AS shingle_words",
        )
    )


def _extract_shingles(windows: DataFrame) -> DataFrame:
    """Hash each distinct window's shingles by ``offset``. One mismatched word can affect several."""
    return (
        windows.drop("item_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(window) - shingle_words)) AS offset")
        .selectExpr(
            "window",
            "leeway",
            "offset",
            "xxhash64(slice(window, offset + 1, shingle_words)) AS shingle",
            "leeway * shingle_words + 1 AS prefix_size",
        )
    )


def _scan(
    docs: DataFrame, benchmark_hashes: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Scan the corpus once, keeping every benchmark shingle match and each document's first row."""
    # Hashing the words as separate arguments gives the same hash without building an array.
    hash_exprs = (
        f"if(place + {size} <= size(words), "
        f"xxhash64({', '.join(f'words[place + {offset}]' for offset in range(size))}), NULL)"
        for size in shingle_sizes
    )
    return (
        docs.selectExpr(DOCUMENT_KEY, _WORDS)
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .selectExpr(
            "document",
            "size(words) AS n_words",
            "place",
            f"posexplode(array({', '.join(hash_exprs)})) AS (nth_size, shingle)",
        )
        .join(
            benchmark_hashes.selectExpr("shingle", "true AS is_known"),
            "shingle",
            "left",
        )
        .selectExpr(
            "* EXCEPT (nth_size)", "zeroifnull(place) + nth_size = 0 AS is_first"
        )
        .filter("is_first OR is_known")
    )


def _find_candidates(occurrences: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find each ``start`` where a prefix shingle matches and its ``window`` fits in the document."""
    rarity_rank = "row_number() OVER (PARTITION BY window ORDER BY zeroifnull(count), shingle, offset)"
    prefixes = (
        shingles.join(occurrences.groupBy("shingle").count(), "shingle", "left")
        .selectExpr("*", f"{rarity_rank} AS rarity")
        .filter("rarity <= prefix_size AND count > 0")
    )
    return (
        occurrences.join(prefixes, "shingle")
        .filter(
            "size(window) <= n_words AND place - offset BETWEEN 0 AND n_words - size(window)"
        )
        .selectExpr("document", "place - offset AS start", "window", "leeway")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the candidates whose document span differs from the window by at most ``leeway`` words."""
    spans_by_document = candidates.groupBy("document").agg(
        F.expr("collect_list(struct(start, window, leeway)) AS stretches")
    )
    mismatch_count = (
        "size(filter(stretch.window, (word, i) -> word <> words[stretch.start + i]))"
    )
    return (
        with_texts(spans_by_document, docs)
        .selectExpr("document", "stretches", _WORDS)
        .selectExpr(
            "document",
            f"inline(filter(stretches, stretch -> {mismatch_count} <= stretch.leeway))",
        )
    )
