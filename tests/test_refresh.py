import pytest
from matchlake.marts import sql
from matchlake.marts.build import MARTS, TEAM_SUMMARY, get_mart_table
from matchlake.plans import queries
from matchlake.plans.daily_runs import process_new_runs, run_log
from matchlake.schemas import RESPONSES_SCHEMA
from matchlake.sources.dataset import Dataset
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    fixture,
    make_api_responses,
    make_fixtures_call,
    read_rows,
    statistics,
    make_stored_match,
    write_dataset,
)
from tests.support.serial import SerialStore


def refresh_serially(data_dir: str, store: SerialStore) -> SerialStore:
    store.load_runs(read_rows(data_dir, "api_responses"), ask_before_each_run=False)
    return store


def test_daily_run_sees_fixtures_completed_by_earlier_runs(spark, awkward_data):
    responses = read_rows(awkward_data, "api_responses")
    expected = SerialStore(awkward_data).load_runs(responses, ask_before_each_run=True)
    assert_same_rows(queries.scheduled_refresh(spark, awkward_data), expected)

    single_snapshot_runs = SerialStore(awkward_data).load_runs(
        responses, ask_before_each_run=False
    )
    assert [run[3] for run in single_snapshot_runs] != [run[3] for run in expected]


@pytest.fixture
def odd_runs(spark, tmp_path) -> Dataset:
    """Build runs with null IDs, an empty listing and a failed call, duplicating every response."""
    api_calls = [
        make_fixtures_call(fixture(1), fixture(2), fixture(2), fixture(3)),
        statistics(2, (1, []), (None, [])),
        statistics(None, (1, [])),
        make_fixtures_call(fixture(None), fixture(3), run_id=2),
        make_fixtures_call(fixture(2), fixture(3), run_id=3),
        statistics(3, (9, []), run_id=3),
        make_fixtures_call(run_id=4),
        make_fixtures_call(run_id=5, http_status=None, body=None),
    ]
    matches = [
        make_stored_match(1, has_stats=True),
        make_stored_match(1),
        make_stored_match(2),
    ]
    tables = {
        "api_responses": make_api_responses(api_calls) * 2,
        "raw_matches": matches,
    }
    return Dataset(spark, write_dataset(tmp_path, **tables))


EXPECTED_EDGE_CASE_RUN_LOG = [
    (1, 1, 2, True, 1, 2),
    (2, 2, 1, False, 0, 0),
    (3, 2, 1, False, 0, 0),
    (4, 2, 0, True, 0, 0),
    (5, 2, 0, True, 0, 0),
]
