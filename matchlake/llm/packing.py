"""Bin packing of document chunks into as few training sequences as possible, without splitting."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.llm.batches import sizes_to_offsets, small_batches
from matchlake.llm.packing_plan import Configuration, plan_sequences
from matchlake.llm.tokenization import SEQUENCE_TOKENS, tokenize_into_chunks
from matchlake.operators.ordered import with_row_number
from matchlake.sources.scratch import materialize


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` within it, with no gaps.

    Rows need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. All columns pass through, and the two output columns overwrite any with the same
    name. Duplicate rows are placed separately. Only the length histogram is collected to the driver.
    """
    with small_batches(chunks.sparkSession):
        rows = materialize(chunks.selectExpr("length", "struct(*) AS row"))
    by_length = rows.groupBy(
        F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0) AS length")
    )
    counts = by_length.count().toArrow()
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    lengths, first_sequences, num_sequences, first_offsets, chunks_per_sequence = (
        _build_slots(plan_sequences(histogram))
    )
    bounds = sizes_to_offsets(num_sequences * chunks_per_sequence)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def get_placements(row_numbers: pa.Array) -> pa.Array:
        ranks = row_numbers.to_numpy() - 1
        slot = np.searchsorted(bounds, ranks, side="right") - 1
        sequence_index, chunk_index = np.divmod(
            ranks - bounds[slot], chunks_per_sequence[slot]
        )
        placements = [
            first_sequences[slot] + sequence_index,
            first_offsets[slot] + chunk_index * lengths[slot],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    packed = with_row_number(rows, ["length", "row.doc_id", "row.piece"]).select(
        "row", get_placements("position").alias("place")
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col("place")[name])
    return packed.select(row.alias("row")).select("row.*")


def build_packing_layout(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the output of ``tokenize_into_chunks``, replacing the token ids with ``ids_crc32``."""
    chunks = tokenize_into_chunks(docs, tokenizer_file)
    return pack_pieces(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token chunks into each sequence's ``ids``, with the chunk ``offsets``."""
    return packed.groupBy("sequence_id").agg(
        *exprs(
            "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
            "sort_array(collect_list(offset)) AS offsets",
        )
    )


def _build_slots(plan: Counter[Configuration]) -> np.ndarray:
    """Build the slot table for a plan, sorted by length to match the chunk order.

    A slot holds the chunks of one length across all sequences of one configuration. The five rows
    are its length, first sequence id, number of sequences, first offset, and chunks per sequence.
    """
    slots, first_sequence = [], 0
    for lengths, num_sequences in sorted(plan.items()):
        offset = 0
        for length, chunks_per_sequence in Counter(lengths).items():
            slots.append(
                (length, first_sequence, num_sequences, offset, chunks_per_sequence)
            )
            offset += length * chunks_per_sequence
        first_sequence += num_sequences
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T
