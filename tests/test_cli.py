import pytest

from matchlake import catalog
from matchlake.cli import main
from matchlake.ingest.queries import compact_responses
from matchlake.schemas import RESPONSES_SCHEMA
from matchlake.sources.store import Store
from tests.support.compare import collect_rows
from tests.support.rows import (
    arriving,
    fixture,
    make_df,
    handoff,
    make_api_responses,
    make_fixtures_call,
    statistics,
    write_dataset,
)

SINGLE_MATCH_RESPONSES = make_api_responses(
    [
        make_fixtures_call(fixture(1, score=(3, 1))),
        statistics(
            1, (1, [("Ball Possession", "58%")]), (2, [("Ball Possession", "42%")])
        ),
    ]
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that uses the test's store and returns the exit code and stdout."""

    def run_command(command, *args):
        exit_code = main(
            [command, *map(str, args), "--store", str(tmp_path / "store")], spark
        )
        return exit_code, capsys.readouterr().out

    return run_command


def test_pipeline_steps_run_individually(run, tmp_path):
    data_dir = write_dataset(tmp_path / "data", api_responses=SINGLE_MATCH_RESPONSES)
    handoff_dir = tmp_path / "handoff"

    responses_path = f"{data_dir}/api_responses.parquet"
    assert (
        run("collect", "--responses", responses_path, "--handoff", handoff_dir)[0] == 0
    )
    assert run("load", "--handoff", handoff_dir)[0] == 0
    assert "match_details" in run("build")[1]
    assert run("check")[0] == 0
    assert "/matches/" in run("compact")[1]
    assert "Alder 3 - 1 Birch" in run("match")[1]
    assert "58.0" in run("compare", "Alder", "Birch")[1]
    output = run("leaderboard")[1]
    assert output.index("Alder") < output.index("Birch")


def test_failed_check_returns_nonzero_exit_code(run, small_data):
    assert run("init", "--data", small_data)[0] == 0
    assert run("resume")[0] == 1


def test_validate_files_reports_error_without_writing(spark, run, tmp_path):
    batch = handoff(1, [fixture(1, away=(2, "Alder"))])
    for name in ("fixtures", "stats"):
        (tmp_path / f"{name}.json").write_text(batch[f"{name}_json"])
    exit_code, output = run(
        "validate", "--files", tmp_path / "fixtures.json", tmp_path / "stats.json"
    )
    assert (exit_code, output.count("true")) == (1, 1)
    assert not Store(spark, str(tmp_path / "store")).folder.exists()


def test_stream_ingests_files_and_validates_inbox_count(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    make_df(
        spark, RESPONSES_SCHEMA, make_api_responses([make_fixtures_call(fixture(1))])
    ).write.parquet(str(inbox / "monday"))
    assert run("stream", "matches", "--inbox", inbox)[0] == 0
    assert collect_rows(
        Store(spark, str(tmp_path / "store")).matches.read(), "fixture_id"
    ) == [(1,)]
    with pytest.raises(SystemExit, match="reads 2 inbox"):
        run("stream", "sides", "--inbox", inbox)


def test_validate_outputs_all_invalid_batches(spark, run, tmp_path):
    data_dir = write_dataset(
        tmp_path, handoff_batches=[handoff(n, [fixture(None)]) for n in range(45)]
    )
    args = ("validate", "--batches", f"{data_dir}/handoff_batches.parquet")
    assert run(*args)[1].count("true") == 45
    assert run(*args, "--output", tmp_path / "faulty") == (1, "")
    assert spark.read.parquet(str(tmp_path / "faulty")).count() == 45


def test_queries_run_on_store_loaded_from_compacted_landing_table(spark, run, tmp_path):
    data_dir = write_dataset(tmp_path / "data", api_responses=SINGLE_MATCH_RESPONSES)
    compact_responses(spark, data_dir, str(tmp_path / "landing"))
    assert run("daily", "--responses", tmp_path / "landing")[0] == 0
    assert "Alder 3-1 Birch (2024-09-15)" in run("query", "match_picker")[1]
    with pytest.raises(FileNotFoundError, match="a dataset is needed too"):
        run("query", "pending_fixtures")
    assert (
        len(run("query", "pending_fixtures", "--data", data_dir)[1].splitlines()) == 1
    )


def test_match_details_includes_streamed_match_with_merged_corrections(
    spark, run, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "data",
        raw_teams=[(1, "Alder"), (2, "Birch")],
        fixture_records=arriving([fixture(1, score=(3, 4))]),
        stat_records=arriving([{"fixture_id": 1, "team_id": 1, "possession": "57%"}]),
    )
    run("init", "--data", data_dir)
    make_df(spark, RESPONSES_SCHEMA, SINGLE_MATCH_RESPONSES).write.parquet(
        str(tmp_path / "inbox" / "monday")
    )
    for job in ("matches", "stats"):
        run("stream", job, "--inbox", tmp_path / "inbox")
    assert run("flag")[1] == "fixture_id\n1\n"
    fixtures_path, stats_path = (
        f"{data_dir}/{name}_records.parquet" for name in ("fixture", "stat")
    )
    assert (
        run("merge", "--fixtures", fixtures_path, "--stats", stats_path)[1].count(
            "updated"
        )
        == 2
    )
    run("query", "match_details", "--output", tmp_path / "details")
    details_df = spark.read.parquet(str(tmp_path / "details"))
    assert collect_rows(details_df, "winner", "home_possession", "away_possession") == [
        ("Birch", 57, 42)
    ]


def test_load_with_clubs_flag_resolves_team_name_conflict(spark, run, tmp_path):
    conflicting_batch = handoff(
        1, [fixture(5, home=(7, "Alder"))], {"5": [{"equipe_id": 7}]}
    )
    data_dir = write_dataset(
        tmp_path / "data", raw_teams=[(1, "Alder")], handoff_batches=[conflicting_batch]
    )
    run("init", "--data", data_dir)
    source_args = ("--batches", f"{data_dir}/handoff_batches.parquet")
    assert run("validate", *source_args)[0] == 1
    run("load", *source_args, "--clubs")
    store = Store(spark, str(tmp_path / "store"))
    assert collect_rows(store.matches.read(), "home_team_id", "away_team_id") == [
        (1, 2)
    ]
    assert collect_rows(store.team_stats.read(), "fixture_id", "team_id") == [(5, 1)]


def test_query_accepts_and_validates_parameters(spark, tmp_path, capsys):
    calls = [
        make_fixtures_call(fixture(1)),
        make_fixtures_call(fixture(2, (3, "Cedar")), league_id=40),
    ]
    calls += [statistics(n, (n, [])) for n in (1, 2)]
    data_dir = write_dataset(tmp_path, api_responses=make_api_responses(calls))
    main(
        [
            "query",
            "league_season_fixtures",
            "--data",
            data_dir,
            "--set",
            "league_id=40",
        ],
        spark,
    )
    main(
        ["query", "pivot_team_stats", "--data", data_dir, "--set", "fixture_id=2"],
        spark,
    )
    output = capsys.readouterr().out
    assert [name in output for name in ("Cedar", "Alder", "Team 2", "Team 1")] == [
        True,
        False,
    ] * 2
    with pytest.raises(
        SystemExit, match="takes league_id, season, round_label, not league"
    ):
        main(
            [
                "query",
                "league_season_fixtures",
                "--data",
                data_dir,
                "--set",
                "league=40",
            ],
            spark,
        )


def test_query_writes_full_result(spark, tmp_path):
    data_dir = write_dataset(tmp_path, raw_teams=[(1, "Alder")])
    assert (
        main(
            [
                "query",
                "staged_teams",
                "--data",
                data_dir,
                "--output",
                f"{data_dir}/out",
            ],
            spark,
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{data_dir}/out")) == [(1, "Alder")]


def test_help_lists_all_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    output = capsys.readouterr().out
    assert all(
        catalog.get_description(query) in output
        for query in catalog.get_all_queries().values()
    )
