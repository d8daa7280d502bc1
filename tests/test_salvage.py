"""Test record recovery from rejected batches. The invalid documents are synthetic test data."""

import json
import re
from decimal import Decimal

from matchlake.cli import main
from matchlake.loading.salvage import quarantine
from matchlake.schemas import FIXTURE_FIELDS, METRICS, SIDES, TEAM_ID_KEY
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import fixture, handoff, read_rows
from tests.support.serial import (
    ValidationError,
    SerialStore,
    typed_kickoff,
    typed_metric,
)


def can_convert(converter, *args) -> bool:
    try:
        converter(*args)
    except ValidationError:
        return False
    return True


def parse_json_or_default(text: str | None, default):
    try:
        return json.loads(text or "", parse_float=Decimal) or default
    except ValueError:
        return default


def is_fit_fixture(record: dict) -> bool:
    has_valid_lengths = (
        len(record["status"] or "") <= 10 and len(record["round_label"] or "") <= 50
    )
    return (
        has_valid_lengths
        and record["fixture_id"] is not None
        and can_convert(typed_kickoff, record["kickoff"])
    )


def salvage_serially(data_dir: str) -> list[tuple]:
    store, outcomes = SerialStore(data_dir), []
    batches = {
        batch["batch_id"]: batch for batch in read_rows(data_dir, "handoff_batches")
    }
    load_results = store.load_handoff_batches(list(batches.values()))
    rejected_batch_ids = [
        batch_id for batch_id, accepted, *_ in load_results if not accepted
    ]
    fixtures = [
        (
            batch_id,
            pos,
            {field.name: record.get(field.handoff_key) for field in FIXTURE_FIELDS},
        )
        for batch_id in rejected_batch_ids
        for pos, record in enumerate(
            parse_json_or_default(batches[batch_id]["fixtures_json"], [])
        )
    ]
    candidate_teams = {}
    for record in filter(is_fit_fixture, (record for _, _, record in fixtures)):
        for team_id, name in (
            (record[f"{s}_team_id"], record[f"{s}_team"]) for s in SIDES
        ):
            if (
                None not in (team_id, name)
                and len(name) <= 150
                and team_id not in store.teams
            ):
                candidate_teams.setdefault(team_id, name)
    for team_id, name in candidate_teams.items():
        if name not in store.teams.values():
            store.teams[team_id] = name
    team_ids = {None, *store.teams}
    fixture_ids = set(store.matches)

    def try_insert(
        is_valid: bool, references_exist: bool, key, existing_keys: set
    ) -> str:
        if not (is_valid and references_exist):
            return "unknown_reference" if is_valid else "unfit"
        if key in existing_keys:
            return "duplicate"
        existing_keys.add(key)
        return "loaded"

    for batch_id, pos, record in fixtures:
        references_exist = {record["home_team_id"], record["away_team_id"]} <= team_ids
        outcome = try_insert(
            is_fit_fixture(record), references_exist, record["fixture_id"], fixture_ids
        )
        outcomes.append((batch_id, "fixtures", "", pos, record["fixture_id"], outcome))
    for batch_id in rejected_batch_ids:
        for key, records in parse_json_or_default(
            batches[batch_id]["stats_json"], {}
        ).items():
            fixture_id = (
                int(key) if re.fullmatch("[0-9]+", key) and int(key) < 2**63 else None
            )
            for pos, record in enumerate(records):
                is_valid = fixture_id is not None and all(
                    can_convert(typed_metric, record.get(m.handoff_key), m.sql_type)
                    for m in METRICS
                )
                team_id = record.get(TEAM_ID_KEY)
                references_exist = fixture_id in fixture_ids and team_id in team_ids
                outcome = try_insert(
                    is_valid, references_exist, (fixture_id, team_id), store.pairs
                )
                outcomes.append((batch_id, "statistics", key, pos, fixture_id, outcome))
    return outcomes


def test_file_salvage_is_idempotent_and_quarantine_preserves_raw_values(
    spark, tmp_path
):
    stats = {"1": [{TEAM_ID_KEY: 1, "fautes": "7"}, {TEAM_ID_KEY: 2, "fautes": "n/a"}]}
    fixtures = [
        fixture(1),
        fixture(1),
        fixture(2, kickoff="soon"),
        fixture(3, away=(9, "Alder")),
    ]
    batches = {
        "friday": handoff(0, [], stats, fixtures_json="[{"),
        "monday": handoff(0, [*fixtures, fixture(4)]),
    }
    handoff_dir = tmp_path / "files"
    store = Store(spark, str(tmp_path / "store"))
    handoff_dir.mkdir()
    for day, batch in batches.items():
        for doc_type in ("fixtures", "stats"):
            (handoff_dir / f"{doc_type}_{day}.json").write_text(
                batch[f"{doc_type}_json"]
            )

    for _ in range(2):
        assert (
            main(
                [
                    "salvage",
                    "--store",
                    store.folder.path,
                    "--handoff",
                    str(handoff_dir),
                ],
                spark,
            )
            == 0
        )
    assert_same_rows(store.teams.read(), [(1, "Alder"), (2, "Birch")])
    flags_df = store.matches.read().select("fixture_id", "has_stats")
    assert_same_rows(flags_df, [(1, True), (4, False)])
    assert collect_rows(store.team_stats.read(), "fixture_id", "team_id", "fouls") == [
        (1, 1, 7)
    ]
    quarantined = collect_rows(
        quarantine(store).read().orderBy("document", "pos"), "reason", "record"
    )
    assert [reason for reason, _ in quarantined] == [
        "unfit",
        "unknown_reference",
        "unfit",
    ]
    invalid_kickoff, unknown_team, invalid_metric = (
        json.loads(record) for _, record in quarantined
    )
    assert (
        invalid_kickoff["kickoff"],
        unknown_team["away_team_id"],
        invalid_metric["fouls"],
    ) == ("soon", 9, "n/a")
    assert set(collect_rows(store.reports.read("malformed_documents"), "document")) == {
        ("fixtures",)
    }
    assert set(collect_rows(store.reports.read("refused_teams"), "team_id")) == {(9,)}
