"""Queries that run the daily job on a dataset folder, using a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.ingest.responses import filter_league_responses
from matchlake.marts.build import MATCH_DETAILS, TEAM_SUMMARY
from matchlake.marts.matches import build_details_mart
from matchlake.plans.daily_runs import process_new_runs, run_log
from matchlake.schemas import MATCH_VALUE_COLUMNS
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store
from matchlake.streaming.replay import compute_split_points


def scheduled_refresh(
    spark: SparkSession, data_dir: str, num_invocations: int = 2
) -> DataFrame:
    """Replay the collector runs over several invocations of the daily job and return the run log."""
    dataset = Dataset(spark, data_dir)
    store_path = Store.copy_of(dataset).folder.path
    responses = dataset.responses
    for max_run_id in compute_split_points(responses, "run_id", num_invocations):
        process_new_runs(
            Store(spark, store_path), responses.filter(f"run_id <= {max_run_id}")
        )
    process_new_runs(Store(spark, store_path), responses)
    return run_log(Store(spark, store_path)).read()
