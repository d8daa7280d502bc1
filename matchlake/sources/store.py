"""The data store: three fact tables and their associated marts, reports and job state."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.sources.folders import Folder
from matchlake.sources.reports import Reports
from matchlake.sources.scratch import new_scratch_folder
from matchlake.sources.tables import Table

if TYPE_CHECKING:
    from matchlake.sources.dataset import Dataset

# The source assigns fixture IDs at scheduling time, so a day's fixtures fall in a few ID ranges.
# Ranges map to shards round-robin, which bounds the shard count however widely the IDs are spread.
FIXTURE_SHARD_EXPR = "pmod(zeroifnull(fixture_id) DIV 65536, 256)"

# Marker files in a load's folder, indicating that it is planned and fully written, respectively.
LOAD_OPENED, LOAD_CLOSED = "_opened", "_closed"


class Store:
    """All data persisted between job runs, under one root folder. A missing store is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.loads = self.folder / "loads"
        self.teams = self._facts("teams", schemas.TEAMS_SCHEMA, "team_id")
        self.matches = self._facts(
            "matches", schemas.MATCHES_SCHEMA, "fixture_id", FIXTURE_SHARD_EXPR
        )
        self.team_stats = self._facts(
            "team_stats", schemas.TEAM_STATS_SCHEMA, "stat_id", FIXTURE_SHARD_EXPR
        )
        self.reports = Reports(self.folder / "reports")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Return an empty temporary store that is deleted when the application exits."""
        return cls(spark, new_scratch_folder(spark, "store").path)

    @classmethod
    def copy_of(cls, dataset: Dataset, path: str | None = None) -> Store:
        """Create a store seeded from the dataset's raw tables, without modifying them."""
        store = cls(dataset.spark, path) if path else cls.in_scratch(dataset.spark)
        for name, table in store.tables_by_name.items():
            dataset.copy_into(table, name)
        return store

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        return self.teams, self.matches, self.team_stats

    @property
    def tables_by_name(self) -> dict[str, Table]:
        """The fact tables, keyed by their dataset table names."""
        return dict(zip(("raw_teams", "raw_matches", "raw_team_stats"), self.tables))

    def create(self) -> None:
        """Create any missing fact tables."""
        for table in self.tables:
            table.create()

    def mart(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        shard: str = "",
    ) -> Table:
        """Return a mart table, published for downstream consumers."""
        return Table(self.folder / "marts" / name, schema, key, shard)

    def state(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        shard: str = "",
    ) -> Table:
        """Return a table that persists a job's state between runs."""
        return Table(self.folder / "state" / name, schema, key, shard)

    def highest_stat_id(self) -> int:
        """Return the maximum ``stat_id``, or 0, caching it so later calls scan only newer files."""
        cache_folder = self.folder / "stat_ids"
        version = self.team_stats.version()
        cached_version = max(cache_folder.children("[0-9]*"), default="")
        max_id = int(cache_folder.read_text(cached_version)) if cached_version else 0
        if version > cached_version:
            new_df = self.team_stats.written_since(cached_version).filter(
                f"stat_id > {max_id}"
            )
            (max_id,) = new_df.select("stat_id").orderBy(F.desc("stat_id")).first() or [
                max_id
            ]
            cache_folder.write_text(version, str(max_id))
        return max_id

    def superseded(self) -> list[str]:
        """Return the data paths of all fact, mart and state tables that new reads no longer use."""
        parents = (self.folder / "marts", self.folder / "state")
        derived_tables = [
            Table(parent / name) for parent in parents for name in parent.children()
        ]
        return [
            path
            for table in (*self.tables, *derived_tables)
            for path in table.superseded()
        ]

    def _facts(self, name: str, schema: str, key: str, shard: str = "") -> Table:
        return Table(
            self.folder / name, schema, [key], shard, self._belongs_to_open_load
        )

    def _belongs_to_open_load(self, tag: str) -> bool:
        """Check if a ``<load>.<step>`` tag's load is open. Its writes appear atomically on close."""
        load_folder = self.loads / tag.rpartition(".")[0]
        return (load_folder / LOAD_OPENED).exists() and not (
            load_folder / LOAD_CLOSED
        ).exists()
