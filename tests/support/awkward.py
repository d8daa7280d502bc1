"""Synthetic test tables with edge cases and deliberately corrupted data.

IDs and names are drawn from small pools to produce duplicate keys, name collisions and
dependencies between batches. Keys are skewed: one team and one fixture account for about a third
of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from matchlake.schemas import METRICS, PERCENTAGE_TYPE, TEAM_ID_KEY, TEAM_NAME_KEY
from tests.support.rows import (
    fixture,
    handoff,
    make_api_responses,
    make_fixtures_call,
    statistics,
    make_stored_match,
)

FLOAT_UNSAFE_INT = 2**53 + 1
NAMES = [
    "Zeta",
    "alpha",
    "Alpha",
    "Alpha ",
    "Zoë",
    "Zoe\u0308",
    "ＦＣ",
    "⚽🦊",
    'O\'Neil \\ "B"',
    "",
]
STATUSES = ["FT"] * 12 + ["NS", "NS", "AET", "ft", "FT ", "", None]
VALID_VALUES = [
    None,
    0,
    3,
    7,
    14,
    58,
    2.5,
    3.5,
    -2.5,
    " 9 ",
    "+4",
    "007",
    "58%",
    "5%8%",
    "58.125%",
]
VALID_VALUES += ["nan%", "%", "61 %", "-0.004", "999.994"]
INVALID_VALUES = [
    "n/a",
    "",
    "4,5",
    "1e2",
    "58% ",
    ".5",
    "7\n",
    "2147483648",
    "99999999999%",
]
VALID_KICKOFFS = [
    "2024-09-15T23:30:00-05:00",
    "2025-03-09T02:30:00",
    "2024-02-29T00:00:00Z",
    None,
]
INVALID_KICKOFFS = [
    "TBD",
    "",
    "2025-02-30T15:00:00",
    "2025-03-01 15:00:00",
    "2025-03-01T24:00:00",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"response": [{"team": {',
    "{} {}",
    "{'a': 1}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    return {
        "raw_teams": generator.teams(),
        "raw_matches": generator.matches,
        "raw_team_stats": generator.team_stats(),
        "api_responses": generator.responses(),
        "handoff_batches": generator.handoff_batches(),
        "fixture_records": generator.arriving(
            generator.fixture(0, faults=0.1) for _ in range(400)
        ),
        "stat_records": generator.arriving(generator.stat_record() for _ in range(400)),
        "view_requests": generator.view_requests(),
    }


class _EdgeCaseGenerator:
    """Generate random edge-case rows for each table.

    Most league 0 data is already stored. The other leagues are new and share only the team with
    the skewed key.
    """

    def __init__(self, rng: random.Random):
        self.pick = rng.choice
        self.roll = rng.randrange
        self.shuffle = rng.shuffle
        self.chance = lambda probability: rng.random() < probability
        self.matches = [self.match(FLOAT_UNSAFE_INT + index) for index in range(300)]

    def moment(self) -> datetime:
        """Return a timestamp near the North American spring DST transition, with frequent ties."""
        return datetime(2025, 3, 8, 22) + timedelta(minutes=90 * self.roll(20))

    def team_id(self, league: int = 0) -> int | None:
        if self.chance(0.04):
            return None
        return (
            FLOAT_UNSAFE_INT
            if self.chance(0.3)
            else FLOAT_UNSAFE_INT + 100 * league + self.roll(4 if league else 13)
        )

    def fixture_id(self, league: int = 0) -> int:
        if league:
            return FLOAT_UNSAFE_INT + 1000 * league + self.roll(5)
        return (
            FLOAT_UNSAFE_INT + 299
            if self.chance(0.33)
            else FLOAT_UNSAFE_INT + 280 + self.roll(40)
        )

    def score(self) -> tuple:
        return tuple(
            self.pick([0, 0, 0, 1, 1, 1, 2, 2, 3, 5, -1, None]) for _ in range(2)
        )

    def value(self, faults: float):
        return self.pick(INVALID_VALUES if self.chance(faults) else VALID_VALUES)

    def teams(self) -> list[dict]:
        names = [*NAMES, NAMES[1]]
        return [
            {"team_id": FLOAT_UNSAFE_INT + n, "team_name": name}
            for n, name in enumerate(names)
        ]

    def match(self, fixture_id: int) -> dict:
        kickoff = self.moment() - timedelta(days=30 * self.roll(3))
        return make_stored_match(
            fixture_id,
            self.team_id(),
            self.team_id(),
            self.score(),
            kickoff=None if self.chance(0.05) else kickoff,
            status=self.pick(STATUSES),
            round_label=self.pick(["Matchday 1", "matchday 1", "", None]),
            season=self.pick([2022, 2023, 2024, 2024, None]),
            has_stats=self.chance(0.6),
        )

    def team_stats(self) -> list[dict]:
        rows = []
        for match in self.matches:
            for team_column in ("home_team_id", "away_team_id"):
                row_count = self.pick([0, 1, 1, 1, 1, 1, 2])
                rows += [
                    self.stored_side(match["fixture_id"], match[team_column])
                    for _ in range(row_count)
                ]
        rows += [
            self.stored_side(self.pick([None, 5, FLOAT_UNSAFE_INT]), self.team_id())
            for _ in range(60)
        ]
        self.shuffle(rows)
        return [{"stat_id": 7 * index, **row} for index, row in enumerate(rows)]

    def stored_side(self, fixture_id, team_id) -> dict:
        row = {"fixture_id": fixture_id, "team_id": team_id}
        for metric in METRICS:
            if metric.sql_type == PERCENTAGE_TYPE:
                typical_values = [
                    Decimal(text)
                    for text in ("0", "39.99", "49.5", "50", "50.25", "100")
                ]
                outliers = [Decimal("-1"), Decimal("999.99")]
            else:
                typical_values = range(7)
                outliers = [-3, 90, 2**31 - 1]
            if self.chance(0.9):
                row[metric.name] = self.pick(
                    outliers if self.chance(0.02) else typical_values
                )
        null_overrides = (
            {"possession": None, "red_cards": None}
            if team_id == FLOAT_UNSAFE_INT + 3
            else {}
        )
        return {**row, **null_overrides, "fouls": 7}

    def fixture(self, league: int, faults: float) -> dict:
        def generate_team():
            team_id = self.team_id(league)
            if self.chance(0.3):
                shared_name = f"Shared {league}"
                return team_id, self.pick(
                    [None, None, shared_name, shared_name, "Zeta"]
                )
            return team_id, f"Club {team_id}"

        record = fixture(
            self.fixture_id(league),
            generate_team(),
            generate_team(),
            self.score() if self.chance(0.3) else (1, 0),
            kickoff=(
                self.pick(VALID_KICKOFFS) if self.chance(0.3) else VALID_KICKOFFS[0]
            ),
            status=self.pick(STATUSES),
            season=self.pick([2023, 2024, None]),
        )
        edge_cases = [
            {"fixture_id": None},
            {"kickoff": self.pick(INVALID_KICKOFFS)},
            {"status": "x" * 11},
            {"round_label": self.pick(["🦊" * 50, "🦊" * 51])},
            {"away_team": self.pick(["é" * 150, "é" * 151])},
        ]
        return {**record, **self.pick(edge_cases)} if self.chance(faults) else record

    def stat_record(self) -> dict:
        values = {metric.name: self.value(0.02) for metric in METRICS}
        return {
            "fixture_id": None if self.chance(0.05) else self.fixture_id(),
            "team_id": self.team_id(),
            "team_name": self.pick([*NAMES, None]),
            **{
                name: None if value is None else str(value)
                for name, value in values.items()
            },
        }

    def arriving(self, records) -> list[dict]:
        rows = [
            {
                "record_id": FLOAT_UNSAFE_INT + index,
                "batch_id": 1 if self.chance(0.33) else self.roll(20),
                "fetched_at": self.moment(),
                **record,
            }
            for index, record in enumerate(records)
        ]
        return self.with_copies(rows)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += [row for row in rows if self.chance(0.1)]
        self.shuffle(rows)
        return rows

    def sides_of(self, record: dict, league: int) -> list:
        team_ids = [
            record["home_team_id"],
            record["away_team_id"],
            self.team_id(league),
        ]
        return team_ids[: self.pick([0, 1, 2, 2, 2, 3])]

    def responses(self) -> list[dict]:
        labels = [metric.label for metric in METRICS] + ["fouls", "Offsides", None]
        calls = []
        for run_id in range(150):
            league = self.pick([0, self.roll(12), self.roll(12)])
            fixtures = [self.fixture(league, faults=0.03) for _ in range(self.roll(4))]
            run_calls = [
                make_fixtures_call(
                    *fixtures, round_label=self.pick([None, "", "Matchday 4"])
                )
            ]
            for record in fixtures * self.pick([1, 1, 2]):
                teams = [
                    (
                        team_id,
                        [
                            (self.pick(labels), self.value(0.02))
                            for _ in range(self.roll(8))
                        ],
                    )
                    for team_id in self.sides_of(record, league)
                ]
                run_calls.append(statistics(record["fixture_id"], *teams))
            for call in run_calls:
                call.update(
                    run_id=run_id, league_id=39 + league % 2, fetched_at=self.moment()
                )
                if self.chance(0.06):
                    call["http_status"] = self.pick([None, 204, 429, 500])
                elif self.chance(0.06):
                    call["body"] = self.pick(MALFORMED_BODIES)
            calls += self.with_copies(run_calls)
        return make_api_responses(calls)

    def handoff_batches(self) -> list[dict]:
        batches = []
        for index in range(300):
            league = self.roll(20)
            fixtures = [self.fixture(league, faults=0.03) for _ in range(self.roll(3))]
            stats = {}
            for record in [*fixtures, self.fixture(league, faults=0)][: self.roll(3)]:
                key = self.pick(
                    [record["fixture_id"]] * 20 + [f"0{record['fixture_id']}", "-1"]
                )
                stats[str(key)] = [
                    {
                        TEAM_ID_KEY: team_id,
                        TEAM_NAME_KEY: self.pick(NAMES),
                        **{
                            m.handoff_key: self.value(0.005)
                            for m in METRICS
                            if self.chance(0.5)
                        },
                    }
                    for team_id in self.sides_of(record, league)
                ]
            batch = handoff(FLOAT_UNSAFE_INT + index, fixtures, stats)
            if self.chance(0.04):
                json_column = self.pick(["fixtures_json", "stats_json"])
                batch[json_column] = self.pick(
                    [None, batch[json_column][:-1], batch[json_column] + "x"]
                )
            batches.append(batch)
        self.shuffle(batches)
        return batches

    def view_requests(self) -> list[dict]:
        requests = [
            {
                "request_id": request_id,
                "requested_at": self.moment(),
                "view_name": self.pick(["match", "comparison", "comparison", "Match"]),
                "fixture_id": self.pick(
                    [None, FLOAT_UNSAFE_INT + 1, FLOAT_UNSAFE_INT + self.roll(320)]
                ),
                "team_a": self.pick([*NAMES, "zeta", None]),
                "team_b": self.pick([*NAMES, *NAMES[:2] * 3]),
            }
            for request_id in range(500)
        ]
        return self.with_copies(requests)
