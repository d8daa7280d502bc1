from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchlake.loading.inserts import QUARANTINED_STATS
from matchlake.marts.build import TEAM_SUMMARY, get_mart_table
from matchlake.schemas import (
    FIXTURE_RECORDS_SCHEMA,
    METRIC_NAMES,
    RESPONSES_SCHEMA,
    FIXTURE_TEAM_KEY,
    STAT_RECORDS_SCHEMA,
    TEAMS_SCHEMA,
)
from matchlake.sources.dataset import Dataset
from matchlake.sources.folders import Folder
from matchlake.sources.store import Store
from matchlake.sources.tables import Table
from matchlake.streaming import live, loads, queries
from matchlake.streaming.inbox import LandingZone
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    BASE_TIME,
    arriving,
    fixture,
    make_df,
    make_api_responses,
    make_fixtures_call,
    read_rows,
    statistics,
    make_stored_match,
    write_dataset,
)
from tests.support.serial import SerialStore


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows, if any, to the landing zone for their schema and return its stream."""
    landing_zones = {}

    def deliver(schema, rows=()):
        new_folder = Folder(spark, tmp_path / f"inbox-{len(landing_zones)}")
        landing_zone = landing_zones.setdefault(schema, LandingZone(new_folder, schema))
        if rows:
            landing_zone.deliver(make_df(spark, schema, rows))
        return landing_zone.stream()

    return deliver


@pytest.fixture
def die_after(monkeypatch):
    """Run a job and inject a failure after a table write, before Spark commits the micro-batch."""

    def run_with_failure(method_name, job, *job_args):
        original_write = getattr(Table, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, method_name, write_then_fail)
            job(*job_args)

    return run_with_failure


def test_streaming_batch_load_matches_serial_load(spark, small_data):
    serial_store = SerialStore(small_data)
    serial_store.load_handoff_batches(read_rows(small_data, "handoff_batches"))
    columns = (*FIXTURE_TEAM_KEY, "batch_id", *METRIC_NAMES)
    expected = [
        map(row.get, columns) for row in serial_store.stats if "batch_id" in row
    ]
    assert expected
    assert_same_rows(queries.stream_load_batches(spark, small_data), expected)


def test_stats_are_staged_until_fixture_is_listed(store, feed):
    first_stats, second_stats, listing = make_api_responses(
        [
            statistics(1, (1, [("Fouls", 3)])),
            statistics(1, (2, [("Fouls", 4)])),
            make_fixtures_call(fixture(1)),
        ]
    )
    loads.ingest_arriving_stats(store, feed(RESPONSES_SCHEMA, [first_stats]))
    assert store.team_stats.read().isEmpty()
    loads.ingest_arriving_stats(store, feed(RESPONSES_SCHEMA, [second_stats, listing]))
    assert collect_rows(store.team_stats.read(), "team_id", "fouls") == [(1, 3)]


def test_edge_case_micro_batch_reads_matches_once(
    spark, tmp_path, feed, writes_reading
):
    matches = [
        make_stored_match(1, has_stats=True),
        make_stored_match(1),
        make_stored_match(2),
        make_stored_match(2),
    ]
    store = Store.copy_of(
        Dataset(spark, write_dataset(tmp_path / "data", raw_matches=matches))
    )
    *responses, second_listing, refetched_stats, failed_response = make_api_responses(
        [
            make_fixtures_call(
                fixture(1),
                fixture(2),
                fixture(2),
                fixture(None),
                fixture(3, status="NS"),
            ),
            statistics(1, (1, [("Fouls", 1)])),
            statistics(2),
            statistics(
                2,
                (None, [("Fouls", 2)]),
                (None, [("Fouls", 9)]),
                (1, [("Fouls", "n/a")]),
            ),
            statistics(3, (1, [("Fouls", 3)])),
            statistics(None, (1, [("Fouls", 4)])),
            make_fixtures_call(fixture(1), fixture(2), fixture(3)),
            statistics(2, (2, [("Fouls", 5)])),
            make_fixtures_call(body=None),
        ]
    )
    batches = (responses * 2, [second_listing, refetched_stats], [failed_response])
    for batch in batches:
        loads.ingest_arriving_stats(store, feed(RESPONSES_SCHEMA, batch))

    assert_same_rows(
        store.team_stats.read().select(*FIXTURE_TEAM_KEY, "fouls"),
        [(2, None, 2), (3, 1, 3)],
    )
    assert_same_rows(loads.get_stats_staging_tables(store)[0].read(), [(2,), (3,)])
    assert (
        collect_rows(store.reports.read(QUARANTINED_STATS), "response_id", "pos")
        == [(4, 2)] * 2
    )
    assert writes_reading("raw_matches") == len(batches)


@pytest.mark.parametrize("step", ["first_answers", "load_stat_records"])
def test_stats_ingestion_is_idempotent_on_micro_batch_replay(
    store, feed, monkeypatch, step
):
    responses = make_api_responses(
        [make_fixtures_call(fixture(1)), statistics(1, (1, [("Fouls", 3)]))]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loads, step, lambda *_: 1 / 0)
        loads.ingest_arriving_stats(store, feed(RESPONSES_SCHEMA, responses))
    loads.ingest_arriving_stats(store, feed(RESPONSES_SCHEMA))
    assert collect_rows(store.team_stats.read(), "team_id", "fouls") == [(1, 3)]


def test_restart_without_new_data_writes_nothing(store, feed):
    loads.ingest_arriving_matches(
        store,
        feed(RESPONSES_SCHEMA, make_api_responses([make_fixtures_call(fixture(1))])),
    )
    tags_before = store.matches.tags()
    loads.ingest_arriving_matches(store, feed(RESPONSES_SCHEMA))
    assert store.matches.tags() == tags_before
    assert store.matches.read().count() == 1


def test_micro_batch_writes_one_file_per_scoreboard_shard(store, feed):
    fixture_ids = [*range(50), *range(70_000, 70_050)]
    live.update_scoreboard(
        store, feed(FIXTURE_RECORDS_SCHEMA, arriving(map(fixture, fixture_ids)))
    )
    scoreboard = live.scoreboard(store)
    assert_same_rows(scoreboard.read().select("fixture_id"), zip(fixture_ids))
    files = Path(scoreboard.folder.path).rglob("*.parquet")
    assert sorted(file.parent.name for file in files) == ["shard=0", "shard=1"]


def test_hourly_counts_are_idempotent_on_micro_batch_replay(store, feed, die_after):
    first_response, late_response = make_api_responses(
        [
            make_fixtures_call(body="é"),
            make_fixtures_call(http_status=429, body=None, fetched_at=BASE_TIME),
        ]
    )
    die_after(
        "merge",
        live.update_hourly_calls,
        store,
        feed(RESPONSES_SCHEMA, [first_response]),
    )
    live.update_hourly_calls(store, feed(RESPONSES_SCHEMA, [late_response]))
    assert collect_rows(live.hourly_calls(store).read()) == [
        (BASE_TIME, "fixtures", 2, 1, 1, 2)
    ]


def test_live_summary_is_idempotent_on_micro_batch_replay(
    spark, store, feed, die_after
):
    store.teams.append(make_df(spark, TEAMS_SCHEMA, [(1, "Alder")]))
    first, duplicate, second = arriving(
        {"fixture_id": fixture_id, "team_id": 1, "corners": corners}
        for fixture_id, corners in ((1, "2"), (1, "9"), (2, "3"))
    )
    die_after(
        "replace", live.update_live_summary, store, feed(STAT_RECORDS_SCHEMA, [first])
    )
    live.update_live_summary(store, feed(STAT_RECORDS_SCHEMA, [duplicate, second]))
    summary_df = get_mart_table(store, TEAM_SUMMARY).read()
    assert collect_rows(summary_df, "matches_with_stats", "avg_corners") == [(2, 2.5)]


def test_match_is_emitted_exactly_once_when_complete(store, feed, die_after):
    (result,) = arriving([fixture(1)])
    home_stats, away_stats = arriving(
        {"fixture_id": 1, "team_id": n, "shots_on_target": str(n)} for n in (1, 2)
    )
    job = live.emit_complete_matches
    die_after(
        "append",
        job,
        store,
        feed(FIXTURE_RECORDS_SCHEMA, [result]),
        feed(STAT_RECORDS_SCHEMA, [home_stats]),
    )
    assert live.complete_matches(store).read().isEmpty()
    for _ in range(2):
        job(
            store,
            feed(FIXTURE_RECORDS_SCHEMA, [result]),
            feed(STAT_RECORDS_SCHEMA, [away_stats]),
        )
        emitted_df = live.complete_matches(store).read()
        assert collect_rows(
            emitted_df, "home_shots_on_target", "away_shots_on_target"
        ) == [(1, 2)]
