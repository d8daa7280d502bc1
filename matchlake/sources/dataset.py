"""The input tables, each read with its declared schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.sources.folders import Folder
from matchlake.sources.store import Store
from matchlake.sources.tables import (
    Table,
    is_plain_parquet,
    empty_dataframe,
    read_parquet,
)

TABLE_SCHEMAS = {
    "raw_teams": schemas.TEAMS_SCHEMA,
    "raw_matches": schemas.MATCHES_SCHEMA,
    "raw_team_stats": schemas.TEAM_STATS_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "handoff_batches": schemas.HANDOFF_BATCHES_SCHEMA,
    "fixture_records": schemas.FIXTURE_RECORDS_SCHEMA,
    "stat_records": schemas.STAT_RECORDS_SCHEMA,
    "view_requests": schemas.VIEW_REQUESTS_SCHEMA,
}


class FromStore(NamedTuple):
    """A dataset source with the three raw tables in a store and the others in ``data_dir``."""

    store: str
    data_dir: str | None = None


class Dataset:
    """A folder that holds each table as ``<name>.parquet``, either plain Parquet or a ``Table``."""

    def __init__(self, spark: SparkSession, data_dir: str | FromStore):
        self.spark = spark
        self.store = None
        if isinstance(data_dir, FromStore):
            self.store = Store(spark, data_dir.store)
            data_dir = data_dir.data_dir
            if not self.store.folder.exists():
                raise FileNotFoundError(
                    f"there is no store in {self.store.folder.path}"
                )
        self.data_dir = data_dir and str(data_dir).rstrip("/")
        self._stored = self.store.tables_by_name if self.store else {}

    def table(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name].read()
        return read_parquet(self._folder(name), TABLE_SCHEMAS[name])

    def table_or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it is missing. Unreadable tables still raise."""
        if name in self._stored or self._folder(name).exists():
            return self.table(name)
        return empty_dataframe(self.spark, TABLE_SCHEMAS[name])

    def copy_into(self, target: Table, name: str) -> None:
        """Initialize ``target`` from a table. Plain Parquet files are referenced, not copied."""
        if target.exists():
            raise FileExistsError(target.folder.path)
        if name not in self._stored and is_plain_parquet(self._folder(name)):
            target.start_from(self._folder(name).path)
        else:
            target.replace(self.table(name))

    def _folder(self, name: str) -> Folder:
        if not self.data_dir:
            raise FileNotFoundError(
                f"a store has no table {name}, so a dataset is needed too"
            )
        return Folder(self.spark, f"{self.data_dir}/{name}.parquet")

    @property
    def teams(self) -> DataFrame:
        return self.table("raw_teams")

    @property
    def matches(self) -> DataFrame:
        return self.table("raw_matches")

    @property
    def team_stats(self) -> DataFrame:
        return self.table("raw_team_stats")

    @property
    def responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def handoff_batches(self) -> DataFrame:
        return self.table("handoff_batches")

    @property
    def fixture_records(self) -> DataFrame:
        return self.table("fixture_records")

    @property
    def stat_records(self) -> DataFrame:
        return self.table("stat_records")

    @property
    def view_requests(self) -> DataFrame:
        return self.table("view_requests")
