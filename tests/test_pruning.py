"""Test that small loads and micro-batches prune the partitions of unrelated fixtures."""

from pathlib import Path

import pytest
from matchlake.schemas import HANDOFF_BATCHES_SCHEMA, RESPONSES_SCHEMA
from matchlake.sources.folders import Folder
from matchlake.sources.store import Store
from matchlake.streaming.inbox import LandingZone
from matchlake.streaming.loads import ingest_arriving_stats
from tests.support.compare import collect_rows
from tests.support.rows import (
    fixture,
    make_df,
    handoff,
    make_api_responses,
    make_fixtures_call,
    statistics,
)

OLD, NEW = 1, 1_000_000


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def corrupt_old_shard_files(store: Store) -> int:
    """Corrupt the files in the old fixture's shard so any read fails, and return the file count."""
    store.highest_stat_id()
    files = list(Path(store.folder.path).rglob("shard=0/*.parquet"))
    for file in files:
        file.write_bytes(b"unreadable")
    return len(files)


def test_micro_batch_prunes_unrelated_fact_and_state_shards(spark, store, tmp_path):
    landing_zone = LandingZone(Folder(spark, tmp_path / "inbox"), RESPONSES_SCHEMA)

    def ingest_fixture(fixture_id: int):
        responses = make_api_responses(
            [make_fixtures_call(fixture(fixture_id)), statistics(fixture_id, (1, []))]
        )
        landing_zone.deliver(
            responses_df := make_df(spark, RESPONSES_SCHEMA, responses)
        )
        ingest_arriving_stats(store, landing_zone.stream())
        return responses_df.filter("fixture_id IS NOT NULL")

    ingest_fixture(OLD)
    assert corrupt_old_shard_files(store) == 3
    assert collect_rows(
        store.team_stats.near(ingest_fixture(NEW)), "stat_id", "fixture_id"
    ) == [(2, NEW)]
