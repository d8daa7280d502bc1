"""Replay historical data through a streaming job, for backfills and restart testing."""

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame

from matchlake.sources.dataset import TABLE_SCHEMAS, Dataset
from matchlake.sources.scratch import new_scratch_folder
from matchlake.sources.store import Store
from matchlake.streaming.inbox import LandingZone

NUM_DELIVERIES = 3


def compute_split_points(
    df: DataFrame, order_column: str, num_ranges: int
) -> list[int]:
    """Return the approximate quantiles of ``order_column`` that split ``df`` into equal ranges."""
    if num_ranges < 2:
        return []
    percentiles = ", ".join(str(i / num_ranges) for i in range(1, num_ranges))
    split_points = df.selectExpr(
        f"percentile_approx({order_column}, array({percentiles}), 100)"
    ).first()[0]
    return sorted(set(split_points or ()))


def split_into_deliveries(
    df: DataFrame, order_column: str, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``order_column``."""
    delivery_dfs = []
    for split_point in compute_split_points(df, order_column, num_deliveries):
        delivery_dfs.append(df.filter(f"{order_column} <= {split_point}"))
        df = df.filter(f"{order_column} > {split_point}")
    return [*delivery_dfs, df]


def replay(
    job: Callable[..., None],
    store: Store,
    dataset: Dataset,
    *table_names: str,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Deliver each table in ranges of its first column, running the job after each delivery."""
    landing_zones = [
        LandingZone(new_scratch_folder(dataset.spark, "inbox"), TABLE_SCHEMAS[name])
        for name in table_names
    ]
    source_dfs = [dataset.table(name) for name in table_names]
    table_splits = [
        split_into_deliveries(df, df.columns[0], deliveries) for df in source_dfs
    ]
    for delivery in zip_longest(*table_splits):
        for landing_zone, df in zip(landing_zones, delivery):
            if df is not None:
                landing_zone.deliver(df)
        job(store, *(landing_zone.stream() for landing_zone in landing_zones))
