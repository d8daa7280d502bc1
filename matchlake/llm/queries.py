"""Queries that apply each corpus operator to its full input table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import quality, toxicity
from matchlake.llm.corpus import read_table
from matchlake.llm.decontamination import find_contamination
from matchlake.llm.extraction import extract_main_text
from matchlake.llm.jaccard_join import find_similarity_classes
from matchlake.llm.languages import detect_language, learn_profiles
from matchlake.llm.line_dedup import remove_repeated_chunks
from matchlake.llm.packing import build_packing_layout
from matchlake.llm.personal_data import KINDS, find_pii_spans

# Predicates selecting the documents held out from each model's training for evaluation.
_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"
_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"
_TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"

# The quality model's only metadata feature. It must not penalise a text's language or source.
_SIZE_BUCKET = "floor(log2(coalesce(n_chars, length(text))))"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language using profiles trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.filter(f"NOT {_LANGUAGE_HOLDOUT_FILTER}"))
    return docs.select(
        "doc_id", detect_language("text", profiles).alias("nearest")
    ).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "nearest.lang AS lang_pred",
        "nearest.score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of links."""
    classes = find_similarity_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages and long lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", "text", "bigint(length(text)) AS n_chars", "n_removed_lines"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.quality_score("text", train_quality_model(docs, data_dir))
    return _predict_holdout(docs, _QUALITY_HOLDOUT_FILTER, score, quality.THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", find_pii_spans("text").alias("found"))
        .selectExpr("*", "filter(found, span -> NOT span.disguised) AS plain")
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in KINDS
            ),
            f"sha2({format_spans('plain')}, 256) AS base_sha256",
            f"{format_spans('found')} AS spans",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", _TOXICITY_HOLDOUT_FILTER)
    )
    score = toxicity.toxicity_score("text", model)
    return _predict_holdout(docs, _TOXICITY_HOLDOUT_FILTER, score, toxicity.THRESHOLD)


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on ``docs`` using the dataset's labels, excluding the holdout set."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", _QUALITY_HOLDOUT_FILTER
    )
    return quality.fit_quality(docs, labels, metadata=[_SIZE_BUCKET])


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_filter: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {holdout_filter}")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _predict_holdout(
    docs: DataFrame, holdout_filter: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", F.expr(f"{holdout_filter} AS held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
