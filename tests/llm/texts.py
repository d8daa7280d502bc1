"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.corpus import TABLE_SCHEMAS
from tests.support.rows import make_arrow_table, make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document row label score size count words place lines chunk position length set_id bucket "
    "removed host paths tags rank n_removed_lines"
).split()


def generate_text(seed, num_words: int = 60, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lines(seed, num_lines: int) -> list[str]:
    return [generate_text(f"{seed}.{i}", 8) for i in range(num_lines)]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", list(rows))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def write_corpus(output_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (None, generate_text("no id")),
        (None, None),
        (904, generate_text("twice")),
        (904, generate_text("twice")),
        (905, generate_text("one of two")),
        (905, generate_text("other of two")),
        (906, "\n".join(lines("long", 20_000))),
        (907, "x" * 200_000),
        (908, "Ünï 🦊 ΟΔΟΣ İ\x00\r\n漢字  é"),
    ]
