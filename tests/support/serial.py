"""Row-by-row Python reference implementations used to verify the collector and loader jobs."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal
from functools import reduce

from matchlake.schemas import FIXTURE_FIELDS, METRICS, PERCENTAGE_TYPE, TEAM_ID_KEY
from tests.support.rows import BASE_TIME, read_rows

_HIGH_PRECISION_CONTEXT = Context(prec=400)


class ValidationError(Exception):
    """Raised when the store rejects a value or a batch."""


def typed_kickoff(raw: str | None) -> datetime | None:
    if raw is None:
        return None
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", raw, re.ASCII
    ):
        raise ValidationError(raw)
    try:
        return datetime(*map(int, re.split(r"\D", raw[:19])))
    except ValueError:
        raise ValidationError(raw) from None


def typed_metric(raw, sql_type: str):
    if isinstance(raw, str):
        numeric_text = raw.replace("%", "") if raw.endswith("%") else raw
        if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", numeric_text, re.ASCII):
            raw = Decimal(numeric_text)
        elif raw.endswith("%"):
            raw = None
        else:
            raise ValidationError(raw)
    if raw is None:
        return None
    if sql_type == PERCENTAGE_TYPE:
        value = Decimal(raw).quantize(
            Decimal("0.01"), ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
        )
        in_range = abs(value) < 1000
    else:
        value = int(
            Decimal(raw).quantize(Decimal(1), ROUND_HALF_EVEN, _HIGH_PRECISION_CONTEXT)
        )
        in_range = -(2**31) <= value < 2**31
    if not in_range:
        raise ValidationError(raw)
    return value


class SerialStore:
    def __init__(self, data_dir: str | None = None):
        def read_table(name):
            return read_rows(data_dir, name) if data_dir else []

        self.teams = {
            row["team_id"]: row["team_name"] for row in read_table("raw_teams")
        }
        self.matches = {row["fixture_id"]: row for row in read_table("raw_matches")}
        self.stats = read_table("raw_team_stats")
        self.pairs = {(row["fixture_id"], row["team_id"]) for row in self.stats}

    def tables(self) -> dict[str, list]:
        max_stat_id = max((row.get("stat_id", 0) for row in self.stats), default=0)
        return {
            "raw_teams": list(self.teams.items()),
            "raw_matches": list(self.matches.values()),
            "raw_team_stats": [
                {"stat_id": max_stat_id + n, **row}
                for n, row in enumerate(self.stats, 1)
            ],
        }

    def complete(self) -> set[int]:
        return {
            fixture_id for fixture_id, row in self.matches.items() if row["has_stats"]
        }

    def load_handoff_batches(self, batches: list[dict]) -> list[tuple]:
        outcomes = []
        for batch in sorted(batches, key=lambda batch: batch["batch_id"]):
            records, stats = _try_parse_json(batch["fixtures_json"]), _try_parse_json(
                batch["stats_json"]
            )
            fixtures = records and [
                {field.name: record.get(field.handoff_key) for field in FIXTURE_FIELDS}
                for record in records
            ]
            outcomes.append(self.load(batch["batch_id"], fixtures, stats))
        return outcomes

    def load_runs(
        self, responses: list[dict], ask_before_each_run: bool
    ) -> list[tuple]:
        """Collect and load each run in run ID order and return the run log rows."""
        calls_by_run = defaultdict(list)
        for call in sorted(responses, key=lambda call: call["response_id"]):
            calls_by_run[call["run_id"]].append(call)
        run_log, complete_ids = [], self.complete()
        for run_id, calls in sorted(calls_by_run.items()):
            if ask_before_each_run:
                complete_ids = self.complete()
            fixtures, pending_ids, stats = collect(calls, complete_ids)
            _, accepted, _, matches_added, stats_added, _ = self.load(
                run_id, fixtures, stats
            )
            run_log.append(
                (
                    run_id,
                    len(complete_ids),
                    len(pending_ids),
                    accepted,
                    matches_added,
                    stats_added,
                )
            )
        return run_log

    def load(self, batch_id: int, fixtures: list | None, stats: dict | None) -> tuple:
        try:
            if fixtures is None or stats is None:
                raise ValidationError("malformed")
            new_teams = self._new_teams(fixtures)
            new_matches = self._new_matches(fixtures, new_teams)
            new_stats, ids_with_stats = self._new_sides(stats, new_teams, new_matches)
        except ValidationError:
            return batch_id, False, 0, 0, 0, 0
        self.teams.update(new_teams)
        self.matches.update(new_matches)
        self.pairs.update(new_stats)
        self.stats += [{**row, "batch_id": batch_id} for row in new_stats.values()]
        matches_with_stats = [
            self.matches[key] for key in ids_with_stats if key in self.matches
        ]
        matches_to_flag = [
            match for match in matches_with_stats if not match["has_stats"]
        ]
        for match in matches_to_flag:
            match["has_stats"] = True
        return (
            batch_id,
            True,
            len(new_teams),
            len(new_matches),
            len(new_stats),
            len(matches_to_flag),
        )

    def _new_teams(self, fixtures: list[dict]) -> dict:
        new_teams = {}
        for record in fixtures:
            for side in ("home", "away"):
                team_id = record[f"{side}_team_id"]
                name = record[f"{side}_team"]
                if team_id is None or name is None:
                    continue
                _require(len(name) <= 150)
                if team_id not in self.teams and team_id not in new_teams:
                    _require(
                        name not in self.teams.values()
                        and name not in new_teams.values()
                    )
                    new_teams[team_id] = name
        return new_teams

    def _new_matches(self, fixtures: list[dict], new_teams: dict) -> dict:
        new_matches = {}
        for record in fixtures:
            fixture_id = record["fixture_id"]
            kickoff = typed_kickoff(record["kickoff"])
            _require(fixture_id is not None)
            _require(
                len(record["status"] or "") <= 10
                and len(record["round_label"] or "") <= 50
            )
            if fixture_id not in self.matches and fixture_id not in new_matches:
                for team_id in (record["home_team_id"], record["away_team_id"]):
                    _require(
                        team_id is None or team_id in self.teams or team_id in new_teams
                    )
                insert_fields = {
                    "kickoff": kickoff,
                    "has_stats": False,
                    "inserted_at": BASE_TIME,
                }
                new_matches[fixture_id] = {**record, **insert_fields}
        return new_matches

    def _new_sides(
        self, stats: dict, new_teams: dict, new_matches: dict
    ) -> tuple[dict, set]:
        new_stats, ids_with_stats = {}, set()
        for key, records in stats.items():
            _require(re.fullmatch(r"\d+", key, re.ASCII) and int(key) < 2**63)
            for record in records:
                stat_key = fixture_id, team_id = int(key), record.get(TEAM_ID_KEY)
                metric_values = {
                    metric.name: typed_metric(
                        record.get(metric.handoff_key), metric.sql_type
                    )
                    for metric in METRICS
                }
                ids_with_stats.add(fixture_id)
                if stat_key not in self.pairs and stat_key not in new_stats:
                    _require(fixture_id in self.matches or fixture_id in new_matches)
                    _require(
                        team_id is None or team_id in self.teams or team_id in new_teams
                    )
                    new_stats[stat_key] = {
                        "fixture_id": fixture_id,
                        "team_id": team_id,
                        **metric_values,
                    }
        return new_stats, ids_with_stats


def collect(calls: list[dict], complete_ids: set[int]) -> tuple[list, set, dict]:
    """Return one run's flattened fixtures, pending IDs and statistics document, with raw values."""
    fixtures = [
        {field.name: _get_nested_value(element, field.path) for field in FIXTURE_FIELDS}
        for call in calls
        if call["endpoint"] == "fixtures"
        for element in _elements(call)
    ]
    pending_ids = {
        record["fixture_id"] for record in fixtures if record["status"] == "FT"
    }
    pending_ids -= complete_ids | {None}
    handoff_keys = {metric.label: metric.handoff_key for metric in METRICS}
    stats = {}
    for call in calls:
        if (
            call["endpoint"] == "fixtures/statistics"
            and call["fixture_id"] in pending_ids
        ):
            records = [
                {TEAM_ID_KEY: _get_nested_value(element, "team.id")}
                | {
                    handoff_keys[stat.get("type")]: stat.get("value")
                    for stat in element.get("statistics") or ()
                    if stat.get("type") in handoff_keys
                }
                for element in _elements(call)
            ]
            if records:
                stats.setdefault(str(call["fixture_id"]), records)
    return fixtures, pending_ids, stats


def _require(condition) -> None:
    if not condition:
        raise ValidationError


def _try_parse_json(text: str | None):
    try:
        return json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None


def _elements(call: dict) -> list[dict]:
    body = _try_parse_json(call["body"]) if call["http_status"] == 200 else None
    return (body.get("response") or []) if isinstance(body, dict) else []


def _get_nested_value(element: dict, path: str):
    return reduce(lambda node, key: (node or {}).get(key), path.split("."), element)
