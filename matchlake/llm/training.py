"""Helpers for fitting a classifier on a bounded sample of labelled documents."""

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.llm.batches import sanitize_text

MAX_SAMPLE_ROWS = 12_000
MAX_SAMPLE_BYTES = 64 * 2**20


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    rows: int,
    text_bytes: int,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Sample whole documents with ``label`` and ``text``, capped at ``rows`` and ``text_bytes``.

    ``labels`` has ``doc_id`` and an integer ``label``. Documents are sampled in order of their id
    hash, so partitioning affects only the row order of the result. Null ids and null labels are
    skipped. If an id has several labels, the highest is used.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        *exprs("count(*) AS copies", "zeroifnull(sum(octet_length(text))) AS bytes")
    )
    candidates = (
        doc_sizes.filter(f"copies <= {rows} AND bytes <= {text_bytes}")
        .join(doc_labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .toArrow()
    )
    within_limits = (np.cumsum(candidates["copies"]) <= rows) & (
        np.cumsum(candidates["bytes"]) <= text_bytes
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        candidates.filter(within_limits).select(["doc_id", "label"])
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"), *extra_columns)
    return texts.join(F.broadcast(sampled_labels), "doc_id")


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], tuple]) -> tuple:
    """Run ``fit`` on a bounded sample and return its arrays. Texts never leave the executors."""

    def fit_partition(batches):
        if batches := list(batches):
            yield pa.record_batch(
                {"fitted": [pickle.dumps(fit(pa.Table.from_batches(batches)))]}
            )

    fitted = (
        sample.repartition(1)
        .mapInArrow(fit_partition, "fitted binary")
        .toArrow()["fitted"]
    )
    return (
        pickle.loads(fitted[0].as_py())
        if len(fitted)
        else fit(sample.limit(0).toArrow())
    )
