from datetime import datetime

import pytest

from matchlake.loading.inserts import REJECTED_TEAMS, insert_new_teams
from matchlake.quality.clubs import map_records_to_clubs, map_to_club_ids
from matchlake.quality.queries import club_summary, resolve_duplicate_teams
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import arriving, fixture, make_stored_match, write_dataset


def make_fixture_on_day(day: int, *teams) -> dict:
    return fixture(100 + day, *teams, kickoff=f"2025-03-{day:02d}T15:00:00Z")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("clubs"),
        raw_teams=[
            (1, "Ålder Town"),
            (2, "Birch"),
            (3, "BIRCH"),
            (4, "Cedar"),
            (5, "⚽"),
            (6, "🦊"),
        ],
        raw_matches=[
            make_stored_match(1, 2, 3),
            make_stored_match(2, 2, 5, kickoff=datetime(2025, 2, 1)),
            make_stored_match(3, 4, 6, kickoff=datetime(2025, 3, 4, 15)),
        ],
        raw_team_stats=[
            {"stat_id": n, "team_id": team_id, "corners": n}
            for n, team_id in enumerate([1, 11, 12, 2, 3, 99, None])
        ],
        fixture_records=arriving(
            [
                make_fixture_on_day(1, (11, "ａlder  town"), (5, "⚽")),
                make_fixture_on_day(2, (11, "Alder Nova"), (20, "y" * 200)),
                make_fixture_on_day(3, (12, "Alder Nova"), (21, None)),
                make_fixture_on_day(4, (14, "Cedar"), (5, "⚽")),
            ]
        ),
    )
    return Dataset(spark, data_dir)


@pytest.fixture(scope="module")
def clubs(spark, data):
    return resolve_duplicate_teams(spark, data.data_dir)


def test_merges_spelling_variants_and_renames_but_not_distinct_same_name_teams(clubs):
    assert_same_rows(
        clubs.drop("team_name"),
        [
            (1, 1, "Ålder Town", "own_club"),
            (11, 1, "Ålder Town", "merged"),
            (12, 1, "Ålder Town", "merged"),
            (2, 2, "Birch", "own_club"),
            (3, 3, "BIRCH", "namesake"),
            (4, 4, "Cedar", "own_club"),
            (14, 14, "Cedar #14", "namesake"),
            (5, 5, "⚽", "own_club"),
            (6, 6, "🦊", "own_club"),
            (20, 20, "y" * 146 + " #20", "own_club"),
        ],
    )


def test_does_not_merge_teams_on_placeholder_name(spark, tmp_path):
    pairs = [(1, 2), (3, 4), (5, 6)]
    records = [
        make_fixture_on_day(home, (home, "Winner TBD"), (away, "Winner TBD"))
        for home, away in pairs
    ]
    data_dir = write_dataset(tmp_path, fixture_records=arriving(records))
    clubs_df = resolve_duplicate_teams(spark, data_dir)
    assert_same_rows(
        clubs_df.select("team_id", "club_id"), [(n, n) for n in range(1, 7)]
    )


def test_merges_successor_id_but_not_concurrent_same_name_teams(spark, tmp_path):
    def make_home_fixture(
        day: int, team_id: int, name: str, time: str = "15:00"
    ) -> dict:
        kickoff = f"2025-03-{day:02d}T{time}:00Z"
        return fixture(
            100 * team_id + day, (team_id, name), (9, "Other"), kickoff=kickoff
        )

    records = [make_home_fixture(day, 1, "Alder") for day in (1, 8, 15)]
    records += [make_home_fixture(day, 2, "Alder", "15:30") for day in (1, 8, 15)]
    records += [make_home_fixture(day, 3, "Birch") for day in (1, 8, 15)] + [
        make_home_fixture(22, 4, "Birch")
    ]
    records.append(make_home_fixture(8, 3, "Birch") | {"home_team_id": 4})
    data_dir = write_dataset(tmp_path, fixture_records=arriving(records))
    clubs_df = resolve_duplicate_teams(spark, data_dir)
    assert dict(collect_rows(clubs_df, "team_id", "club_id")) == {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        9: 9,
    }


def test_maps_team_ids_to_canonical_club_ids(data, clubs):
    mapped_df = map_to_club_ids(
        data.fixture_records, clubs, "home_team_id", "away_team_id"
    )
    pairs_df = mapped_df.select("home_team_id", "away_team_id")
    assert_same_rows(pairs_df, [(1, 5), (1, 20), (1, 21), (14, 5)])


def test_club_summary_aggregates_across_merged_team_ids(spark, data):
    summary_df = club_summary(spark, data.data_dir)
    assert_same_rows(
        summary_df.select("club_name", "matches_with_stats", "avg_corners"),
        [("Ålder Town", 3, 1.0), ("Birch", 1, 3.0), ("BIRCH", 1, 4.0)],
    )


def test_no_teams_are_rejected_after_mapping_records_to_clubs(data, clubs):
    store = Store.copy_of(data)
    inserted_df = insert_new_teams(
        store, map_records_to_clubs(data.fixture_records, clubs)
    )
    assert_same_rows(inserted_df.select("team_id"), [(14,), (20,)])
    assert store.reports.read(REJECTED_TEAMS).isEmpty()


def test_does_not_merge_opponents_in_sample_data(spark, medium_data):
    clubs_df = resolve_duplicate_teams(spark, medium_data)
    resolved = collect_rows(clubs_df, "team_id", "club_id", "club_name")
    club_by_team = {team_id: club_id for team_id, club_id, _ in resolved}
    assert (
        len(club_by_team)
        == len(resolved)
        > len(set(club_by_team.values()))
        == len({row[2] for row in resolved})
    )
    assert all(club_by_team[club_id] == club_id for club_id in club_by_team.values())
    sample = Dataset(spark, medium_data)
    for df in (sample.matches, sample.fixture_records):
        for home, away in collect_rows(df, "home_team_id", "away_team_id"):
            assert home == away or club_by_team.get(home, home) != club_by_team.get(
                away, away
            )
