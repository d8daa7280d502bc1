"""Test that new and corrected records propagate to the serving layer."""

from matchlake.ingest.queries import fixture_statistics
from matchlake.ingest.responses import UNANSWERED_FIXTURES
from matchlake.sources.folders import Folder
from matchlake.sources.reports import Reports
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    BASE_TIME,
    arriving,
    fixture,
    make_api_responses,
    statistics,
    write_dataset,
)


def make_store_tables(*matches: dict) -> dict[str, list]:
    """Build store tables with statistics for both teams in each match."""
    stat_keys = [
        (match["fixture_id"], team_id) for match in matches for team_id in (1, 2)
    ]
    return {
        "raw_teams": [(1, "Alder"), (2, "Birch")],
        "raw_matches": matches,
        "raw_team_stats": [
            {
                "stat_id": stat_id,
                "fixture_id": fixture_id,
                "team_id": team_id,
                "corners": 4,
            }
            for stat_id, (fixture_id, team_id) in enumerate(stat_keys)
        ],
    }


def test_fixture_statistics_use_latest_non_empty_response(spark, tmp_path):
    api_calls = [
        statistics(1, (1, [("Fouls", 1)]), (2, [("Fouls", 2)]), (3, [])),
        statistics(1, (1, [("Fouls", 3)]), (None, [("Fouls", "n/a")])),
        statistics(1),
        statistics(1, (1, [("Fouls", 4)]), http_status=500),
        statistics(1, (1, [("Fouls", 5)]), fetched_at=BASE_TIME),
        statistics(2, (1, [("Fouls", 6)]), fetched_at=BASE_TIME),
        statistics(2, (1, [("Fouls", 7)]), fetched_at=BASE_TIME),
        statistics(3),
        statistics(None, (1, [("Fouls", 8)])),
    ]
    data_dir = write_dataset(tmp_path, api_responses=make_api_responses(api_calls))
    reports_dir = str(tmp_path / "reports")
    columns = ("fixture_id", "team_pos", "response_id", "team_id", "fouls")
    assert_same_rows(
        fixture_statistics(spark, data_dir, folder=reports_dir).select(*columns),
        [(1, 0, 2, 1, 3), (1, 1, 2, None, None), (2, 0, 7, 1, 7)],
    )
    assert collect_rows(
        Reports(Folder(spark, reports_dir)).read(UNANSWERED_FIXTURES)
    ) == [(3,)]
    assert collect_rows(fixture_statistics(spark, data_dir, 2), *columns) == [
        (2, 0, 7, 1, 7)
    ]
