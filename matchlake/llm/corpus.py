"""Read corpus tables and join narrow intermediate results back to their documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Composite key that handles null or duplicate IDs. Rows with the same ID and text are one document.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash) AS document"

# Caps the filter in ``split_by_bloom_filter`` at 2 ** 20 64-bit words, regardless of corpus size.
_FILTER_WORD_BITS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def pack_rows_as_structs(docs: DataFrame) -> DataFrame:
    """Return each ``document`` key with its columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(DOCUMENT_KEY, "struct(*) AS row")


def split_by_bloom_filter(
    rows: DataFrame, target_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``document`` into possible matches and definite non-matches of ``target_docs``.

    A size-bounded Bloom filter is applied map-side, so only the possible matches need to be
    shuffled. The false positive rate rises as the filter fills up.
    """
    word_index = f"shiftrightunsigned(xxhash64(document), {64 - _FILTER_WORD_BITS})"
    bit_mask = "shiftleft(1L, int(xxhash64(document) & 63))"
    bloom_filter = target_docs.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    might_contain = F.expr(f"{word_index} = word AND bits & {bit_mask} <> 0")
    return (
        rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"),
        rows.join(F.broadcast(bloom_filter), might_contain, "left_anti"),
    )


def with_texts(target_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``target_docs`` by ``document``, once per matching row of ``docs``.

    A Bloom filter keeps most other texts out of the shuffle, and a hash join avoids sorting texts.
    ``target_docs`` is read twice, so it should be cheap to compute.
    """
    candidates, _ = split_by_bloom_filter(
        docs.selectExpr(DOCUMENT_KEY, "text"), target_docs
    )
    return target_docs.hint("shuffle_hash").join(candidates, "document")
