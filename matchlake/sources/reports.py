"""Report tables for rejected, quarantined and unparseable records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.folders import Folder
from matchlake.sources.scratch import new_scratch_folder
from matchlake.sources.tables import Table

logger = logging.getLogger(__name__)


class Reports:
    """Data quality reports, with one append-only table per issue type."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Reports":
        return cls(new_scratch_folder(spark, "reports"))

    def add(self, name: str, issues_df: DataFrame, tag: str | None = None) -> None:
        """Append issues to a report and log their count and location. Idempotent per tag."""
        table = Table(self.folder / name)
        if tag and tag in table.tags():
            return
        observation = Observation()
        table.append(
            issues_df.observe(observation, F.expr("count(*) AS findings")), tag
        )
        count = observation.get["findings"]
        level = logging.WARNING if count else logging.INFO
        logger.log(
            level,
            "%s: %d, listed in %s",
            name.replace("_", " "),
            count,
            table.folder.path,
        )

    def read(self, name: str) -> DataFrame:
        return Table(self.folder / name).read()
