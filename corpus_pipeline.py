"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory containing
the labels and the benchmark. Every stage except the last preserves its input columns.
All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.corpus import read_table
from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.jaccard_join import keep_one_per_class
from matchlake.llm.line_dedup import remove_repeated_chunks
from matchlake.llm.packing import build_packing_layout
from matchlake.llm.quality import filter_by_quality_score
from matchlake.llm.queries import train_quality_model
from matchlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return filter_by_quality_score(docs, train_quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents that become empty.

    Rows with no lines removed are unchanged, including duplicates and rows with null or empty text.
    """
    cleaned = remove_repeated_chunks(docs).filter("n_removed_lines = 0 OR text <> ''")
    n_chars = F.expr("if(n_removed_lines = 0, row.n_chars, length(text))")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Blank texts are not deduplicated."""
    return keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. Null text yields only an end-of-text token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
