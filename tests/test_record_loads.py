from datetime import UTC, datetime, timedelta

import pytest

from matchlake.loading import inserts
from matchlake.marts import incremental
from matchlake.marts.build import MATCH_RESULTS, get_mart_table
from matchlake.marts.summary import build_summary_mart
from matchlake.operators.conform import conform_metrics
from matchlake.schemas import FIXTURE_RECORDS_SCHEMA, STAT_RECORDS_SCHEMA
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    BASE_TIME,
    arriving,
    fixture,
    make_df,
    make_stored_match,
    write_dataset,
)


@pytest.fixture
def store(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        raw_teams=[(1, "Alder"), (2, "Birch")],
        raw_matches=[
            make_stored_match(10, status="NS"),
            make_stored_match(11),
            make_stored_match(12, season=2022),
        ],
        raw_team_stats=[
            {"stat_id": 40, "fixture_id": 11, "team_id": 1, "corners": 2, "fouls": 9}
        ],
    )
    return Store.copy_of(Dataset(spark, data_dir), str(tmp_path / "store"))


def fixtures(spark, *records):
    return make_df(spark, FIXTURE_RECORDS_SCHEMA, arriving(records))


def sides(spark, *records):
    rows = (
        {"fixture_id": f, "team_id": t, "corners": corners} for f, t, corners in records
    )
    return make_df(spark, STAT_RECORDS_SCHEMA, arriving(rows))


def test_team_insert_keeps_first_valid_name_and_rejects_duplicate_names(spark, store):
    incoming_df = fixtures(
        spark,
        fixture(1, home=(1, "Alder Renamed"), away=(3, "x" * 151)),
        fixture(2, home=(3, "Cedar"), away=(4, "Cedar")),
        fixture(3, home=(5, "Birch"), away=(4, "Damson")),
    )
    inserts.insert_new_teams(store, incoming_df)
    assert_same_rows(store.teams.read(), [(1, "Alder"), (2, "Birch"), (3, "Cedar")])
    assert_same_rows(
        store.reports.read(inserts.REJECTED_TEAMS).select("team_id", "reason"),
        [(3, "name_too_long"), (4, "name_taken"), (5, "name_taken")],
    )
    assert inserts.insert_new_teams(store, incoming_df).isEmpty()


def test_new_matches_are_timestamped_and_existing_matches_are_unchanged(
    spark, configure, store
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    incoming_df = fixtures(
        spark,
        fixture(10),
        fixture(20, kickoff="TBD"),
        fixture(20, status="NS"),
        fixture(None),
    )
    inserts.load_fixture_records(store, incoming_df)
    matches = collect_rows(store.matches.read(), "fixture_id", "status", "inserted_at")
    matches_by_id = {row[0]: row[1:] for row in matches}
    assert matches_by_id[10] == ("NS", BASE_TIME)
    assert matches_by_id[20][0] == "NS"
    assert abs(
        matches_by_id[20][1].replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=10)
    assert_same_rows(
        store.reports.read(inserts.QUARANTINED_FIXTURES),
        [(2, 20, "unfit_value"), (4, None, "null_fixture_id")],
    )
    assert inserts.load_fixture_records(store, incoming_df).isEmpty()


def test_stat_ids_continue_from_max_and_null_team_is_inserted_once(spark, store):
    raw_df = sides(spark, (11, 1, "5"), (11, None, "6"), (11, 2, "-"), (10, 2, "7"))
    incoming_df = conform_metrics(raw_df)
    inserts.load_stat_records(store, incoming_df)
    assert_same_rows(
        store.reports.read(inserts.QUARANTINED_STATS), [(3, 11, "unfit_value")]
    )
    assert inserts.load_stat_records(store, incoming_df).isEmpty()
    assert_same_rows(
        store.team_stats.read().select("stat_id", "fixture_id", "team_id", "corners"),
        [(40, 11, 1, 2), (41, 11, None, 6), (42, 10, 2, 7)],
    )


def test_any_statistics_row_sets_and_persists_has_stats_flag(spark, store):
    incoming_df = sides(spark, (10, None, "n/a"), (99, 1, "1"))
    assert inserts.update_has_stats_flags(store, incoming_df).count() == 2
    assert inserts.update_has_stats_flags(store, incoming_df).isEmpty()
    reloaded_df = Store(spark, store.folder.path).matches.read()
    assert_same_rows(
        reloaded_df.select("fixture_id", "has_stats"),
        [(10, True), (11, True), (12, False)],
    )


def test_incremental_summary_counts_each_load_exactly_once(spark, store, monkeypatch):
    def load_stat_record(*record):
        inserts.load_stat_records(store, conform_metrics(sides(spark, record)))

    store.team_stats.compact()
    incremental.rebuild_summary(store)
    monkeypatch.delattr(incremental, "rebuild_summary")
    load_stat_record(10, 1, "10")
    load_stat_record(12, 1, "6")
    for _ in range(2):
        updated_df = incremental.update_summary(store)
        assert collect_rows(updated_df, "matches_with_stats", "avg_corners") == [
            (3, 6.0)
        ]
    store.team_stats.compact()
    load_stat_record(10, 2, "1")
    rebuilt_df = build_summary_mart(store.teams.read(), store.team_stats.read())
    assert_same_rows(incremental.update_summary(store), rebuilt_df)
