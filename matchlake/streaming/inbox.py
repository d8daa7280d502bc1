"""Landing zones for incoming Parquet files, and a runner that processes them incrementally."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchlake.sources.folders import Folder
from matchlake.sources.store import Store
from matchlake.sources.tables import Table


class LandingZone:
    """A directory of incoming files, read recursively."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` as one delivery, whose files become visible to streams atomically."""
        staging_folder = self.folder / f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_folder.path)
        staging_folder.publish_as(self.folder / self.folder.next_number())

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered files, regardless of file age."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


def run_available_now(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    batch_handler: Callable[[DataFrame, str], object],
    tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> None:
    """Pass all data that arrived since the job's last run to ``batch_handler``, then stop.

    Spark retries uncommitted micro-batches. ``batch_handler`` receives a tag that is stable across
    retries, so tagged writes to the store take effect exactly once. The output ``tables`` are
    compacted as needed after each micro-batch.
    """
    checkpoint = store.folder / "checkpoints" / job_name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        batch_handler(batch_df, f"{job_name}_{query_id[:8]}_{batch_id}")
        for table in tables:
            table.compact_if_due()

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
