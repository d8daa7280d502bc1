"""Near-duplicate detection by Jaccard similarity of word shingles, using MinHash LSH.

Documents with identical shingle sets are collapsed into one set. Sets that share a band hash share
a *bucket* and are verified on all their shingles. Candidate pairs are never materialized as rows:
sets are compared in *tiles* of bounded size, each pair in at most one tile, and a tile emits one
row per linked set.

Two exact optimizations avoid quadratic cost in large buckets. Boilerplate shared by many unrelated
texts puts them all in one bucket, so sets in oversized buckets are rebucketed by their rarest
shingles (prefix filtering). Also, sets that are all very close to one central set form a *core*,
whose members are linked to each other by the triangle inequality, without pairwise comparison.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.llm.batches import map_text_batches
from matchlake.llm.corpus import (
    DOCUMENT_KEY,
    split_by_bloom_filter,
    pack_rows_as_structs,
    with_texts,
)
from matchlake.llm.shingles import (
    choose_banding,
    count_shared_shingles,
    shingle_sets,
    compute_minhash_signatures,
)
from matchlake.operators.components import connected_components
from matchlake.operators.keyed import null_safe_join, union_all
from matchlake.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 192
BLOCK_SETS = 512

# A set occupies one extra slot in a block for every this many shingles.
_SHINGLES_PER_SLOT = 2048
_BUCKETED_SET_COLUMNS = ("set_id", "copies", "size", "buckets")


def find_similarity_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``document``, ``class_id``, ``n_links`` and ``is_first`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    LSH finds such a pair with a probability of at least ``recall``, and always finds identical
    sets. A class is a connected component of linked rows. Its first document has the lowest id
    (nulls first, ties broken by text hash), and that id is the ``class_id``.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no
    links. Duplicate rows are linked like any other copies. Other columns are ignored. Shingles and
    sets are identified by 64-bit hashes. ``block_sets`` controls task size without dropping any
    candidates, and texts are not truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    banding = choose_banding(threshold, recall, max_hashes)
    to_sets = partial(shingle_sets, size=shingle_words)
    signature = map_text_batches(
        lambda texts: compute_minhash_signatures(to_sets(texts), banding),
        "set_id bigint, size int, bands array<bigint>",
        "text",
    )
    signatures = materialize(
        docs.select(F.expr(DOCUMENT_KEY), signature.alias("signed")).select(
            "document", "signed.*"
        )
    )
    sets = materialize(
        signatures.filter("size > 0")
        .groupBy("set_id", "bands")
        .agg(*exprs("count(*) AS copies", "min(document) AS document"))
    )
    shingles = map_text_batches(to_sets, "array<bigint>", "text")
    candidates, metrics = materialize_with_metrics(
        with_texts(materialize(_find_colliding_sets(sets, block_sets)), docs)
        .distinct()
        .withColumn("shingles", shingles)
        .selectExpr("* EXCEPT (document, text)", "bigint(size(shingles)) AS size"),
        crowded="count(centrality)",
    )
    bucketed_sets = candidates.filter("centrality IS NULL").selectExpr(
        *_BUCKETED_SET_COLUMNS, _unit("false")
    )
    links = []
    if metrics["crowded"]:
        skewed_sets = candidates.filter("centrality IS NOT NULL")
        skewed_sets = materialize(
            _rebucket_by_prefix(skewed_sets, metrics["crowded"], min_jaccard)
        )
        skewed_sets = materialize(_with_cores(skewed_sets, min_jaccard))
        bucketed_sets = bucketed_sets.unionByName(skewed_sets)
        links.append(_find_core_links(skewed_sets.filter("unit.is_core")))
    links.append(_find_tile_links(bucketed_sets, candidates, min_jaccard, block_sets))
    return _assign_classes(signatures, sets, materialize(union_all(links)))


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each class from ``find_similarity_classes``, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = materialize(
        find_similarity_classes(docs, **options)
        .groupBy("document", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    candidates, unaffected = split_by_bloom_filter(
        pack_rows_as_structs(docs), duplicates
    )
    to_drop = duplicates.filter("NOT is_first")
    deduplicated = candidates.dropDuplicates(["document"]).join(
        to_drop, "document", "left_anti"
    )
    return deduplicated.unionByName(unaffected).select("row.*")


def _find_colliding_sets(sets: DataFrame, block_sets: int) -> DataFrame:
    """Return the sets that collide on a band, with those of their ``buckets`` that fit in a block.

    ``anchor`` is the lowest id in any of a set's buckets, and is usually the same across a group
    of near-duplicates. ``centrality`` is the total size of the set's oversized buckets, or null if
    it has none.
    """
    postings = sets.selectExpr("set_id", "explode(bands) AS bucket")
    return (
        null_safe_join(
            postings, _count_bucket_sizes(postings).filter("holders > 1"), ["bucket"]
        )
        .groupBy("set_id")
        .agg(
            *exprs(
                "min(anchor) AS anchor",
                f"collect_list(bucket) FILTER (WHERE holders <= {block_sets}) AS buckets",
                f"sum(holders) FILTER (WHERE holders > {block_sets}) AS centrality",
            )
        )
        .join(sets.drop("bands"), "set_id")
    )


def _count_bucket_sizes(postings: DataFrame) -> DataFrame:
    return postings.groupBy("bucket").agg(
        *exprs("count(*) AS holders", "min(set_id) AS anchor")
    )


def _rebucket_by_prefix(
    skewed_sets: DataFrame, num_sets: int, min_jaccard: Fraction
) -> DataFrame:
    """Replace each set's oversized buckets with its rarest shingles and recompute its anchor.

    The prefix has one more shingle than a linked set can be missing, and all sets use the same
    shingle order, so two linked sets must share a prefix shingle. Shingles found in most of the
    skewed sets sort last, in hash order, which keeps the hottest keys out of the join output. Sets
    whose prefix includes such shingles all get anchor 0.
    """
    postings = skewed_sets.selectExpr("set_id", "explode(shingles) AS bucket")
    rare_shingles = (
        null_safe_join(
            postings,
            _count_bucket_sizes(postings).filter(f"2 * holders <= {num_sets}"),
            ["bucket"],
        )
        .groupBy("set_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, bucket, anchor))) AS uncommon"
            )
        )
    )
    prefix_length = f"int(size * {min_jaccard.denominator - min_jaccard.numerator} DIV {min_jaccard.denominator} + 1)"
    return (
        skewed_sets.join(rare_shingles, "set_id", "left")
        .selectExpr(
            "*", f"slice(coalesce(uncommon, array()), 1, {prefix_length}) AS rarest"
        )
        .selectExpr(
            "* EXCEPT (uncommon, rarest)",
            "filter(rarest, shingle -> shingle.holders > 1) AS shared",
            f"slice(array_except(shingles, rarest.bucket), 1, {prefix_length} - size(rarest)) AS common",
        )
        .selectExpr(
            "* EXCEPT (anchor, buckets, shared, common)",
            "if(size(common) > 0, 0L, least(array_min(shared.anchor), set_id)) AS anchor",
            "concat(buckets, shared.bucket, common) AS buckets",
        )
    )


def _with_cores(skewed_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Flag as core the sets within half the maximum distance of their anchor's most central set."""
    centres = skewed_sets.groupBy("anchor").agg(
        F.expr("max_by(shingles, struct(centrality, set_id)) AS centre")
    )
    core_threshold = (1 + min_jaccard) / 2
    is_core = (
        f"size(array_intersect(shingles, centre)) * {core_threshold.numerator + core_threshold.denominator}L "
        f">= (size + size(centre)) * {core_threshold.numerator}"
    )
    return null_safe_join(skewed_sets, centres, ["anchor"]).selectExpr(
        *_BUCKETED_SET_COLUMNS, _unit(is_core)
    )


def _unit(is_core: str) -> str:
    return f"struct(anchor, {is_core} AS is_core) AS unit"


def _find_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("unit").agg(
        *exprs("sum(copies) AS total", "min(set_id) AS root")
    )
    return null_safe_join(cores, totals, ["unit"]).selectExpr(
        "set_id", "total - copies AS links", "root"
    )


def _find_tile_links(
    bucketed_sets: DataFrame,
    candidates: DataFrame,
    min_jaccard: Fraction,
    block_sets: int,
) -> DataFrame:
    """Compare the sets that share a bucket, skipping pairs within the same core.

    Every set belongs to one *unit* and is replicated to each unit it shares a bucket with. For each
    pair of units, the sets on both sides are split into blocks, and each pair of blocks is a tile.
    Ids are random and anchors are minima, so larger buckets have fewer possible anchors.
    """
    members = bucketed_sets.selectExpr(
        "set_id", "size", "unit", "explode(buckets) AS bucket"
    )
    bucket_units = members.groupBy("bucket").agg(F.expr("collect_set(unit) AS met"))
    replicas = materialize(
        null_safe_join(members, bucket_units, ["bucket"])
        .groupBy("set_id", "size", "unit")
        .agg(F.expr("explode(array_distinct(flatten(collect_list(met)))) AS other"))
        .filter("NOT (unit = other AND unit.is_core)")
        .selectExpr("*", "sort_array(array(unit, other)) AS pair")
    )
    num_slots = f"1 + size DIV {_SHINGLES_PER_SLOT}"
    block_counts = replicas.groupBy("pair").agg(
        *exprs(
            f"ceil(sum({num_slots}) FILTER (WHERE unit <= other) / {block_sets}) AS low_blocks",
            f"ceil(sum({num_slots}) FILTER (WHERE unit >= other) / {block_sets}) AS high_blocks",
        )
    )
    block_index = "pmod(set_id, if(unit <= other, low_blocks, high_blocks))"
    tile_assignments = (
        null_safe_join(replicas, block_counts, ["pair"])
        .selectExpr(
            "set_id",
            f"struct(unit, {block_index} AS block) AS own",
            "other",
            "explode(sequence(0, if(unit <= other, high_blocks, low_blocks) - 1)) AS block",
        )
        .selectExpr("set_id", "own", "struct(other AS unit, block) AS facing")
        .selectExpr(
            "set_id",
            "least(own, facing) AS low_side",
            "greatest(own, facing) AS high_side",
            "own <= facing AS is_low",
            "own >= facing AS is_high",
        )
    )
    return (
        tile_assignments.join(candidates, "set_id")
        .groupBy("low_side", "high_side")
        .applyInArrow(
            lambda tile: _verify_tile(tile, min_jaccard),
            "set_id bigint, links bigint, root bigint",
        )
    )


def _verify_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return each linked set's count of linked rows and the lowest id in its in-tile component."""
    ids, copies, sizes = (
        tile[name].to_numpy() for name in ("set_id", "copies", "size")
    )
    low, high = (
        pc.indices_nonzero(tile[side]).to_numpy() for side in ("is_low", "is_high")
    )
    intersection_sizes = count_shared_shingles(
        tile["shingles"].combine_chunks(), low, high
    )
    union_sizes = sizes[low, None] + sizes[high] - intersection_sizes
    is_linked = (
        intersection_sizes * min_jaccard.denominator
        >= union_sizes * min_jaccard.numerator
    )
    if len(low) == len(ids):
        is_linked = np.triu(is_linked, 1)
    left, right = (
        side[indices] for side, indices in zip((low, high), np.nonzero(is_linked))
    )

    link_counts = np.zeros_like(ids)
    roots = ids.copy()
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return pa.table({"set_id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _assign_classes(
    signatures: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    link_counts = links.groupBy("set_id").agg(F.expr("sum(links) AS links"))
    linked_sets = materialize(
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .selectExpr(
            "set_id",
            "document",
            "coalesce(root, set_id) AS root",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = linked_sets.groupBy("root").agg(F.expr("min(document) AS first"))
    classes = null_safe_join(linked_sets.drop("document"), representatives, ["root"])
    return signatures.join(classes, "set_id", "left").selectExpr(
        "document.doc_id",
        "document",
        "coalesce(first, document).doc_id AS class_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(first, document) = document AS is_first",
    )
