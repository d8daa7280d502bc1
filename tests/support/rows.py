"""Builders for small test tables. All names, results and payloads are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from matchlake.schemas import FIXTURE_FIELDS, FIXTURES_ENDPOINT, STATISTICS_ENDPOINT
from matchlake.sources.dataset import TABLE_SCHEMAS

BASE_TIME = datetime(2025, 3, 1, 9)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables) -> str:
    """Write a dataset as one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_stored_match(fixture_id, home=1, away=2, score=(1, 0), **other) -> dict:
    return {
        "fixture_id": fixture_id,
        "kickoff": datetime(2024, 9, 15, 15),
        "status": "FT",
        "round_label": "Matchday 4",
        "season": 2024,
        "home_team_id": home,
        "away_team_id": away,
        "home_goals": score[0],
        "away_goals": score[1],
        "has_stats": False,
        "inserted_at": BASE_TIME,
        **other,
    }


def fixture(
    fixture_id, home=(1, "Alder"), away=(2, "Birch"), score=(1, 0), **other
) -> dict:
    """Build a flat fixture record with raw values."""
    return {
        "fixture_id": fixture_id,
        "kickoff": "2024-09-15T15:00:00+00:00",
        "status": "FT",
        "round_label": "Matchday 4",
        "season": 2024,
        "home_team_id": home[0],
        "home_team": home[1],
        "away_team_id": away[0],
        "away_team": away[1],
        "home_goals": score[0],
        "away_goals": score[1],
        **other,
    }


def arriving(records) -> list[dict]:
    """Add ingestion metadata in input order, with fetch times one minute apart by default."""
    return [
        {
            "record_id": n,
            "batch_id": 1,
            "fetched_at": BASE_TIME + timedelta(minutes=n),
            **record,
        }
        for n, record in enumerate(records, 1)
    ]


def make_api_responses(calls) -> list[dict]:
    """Build API response rows in ingestion order, defaulting to HTTP status 200."""
    defaults = {"run_id": 1, "league_id": 39, "season": 2024, "http_status": 200}
    return [
        {
            "response_id": n,
            "fetched_at": BASE_TIME + timedelta(minutes=n),
            **defaults,
            **call,
        }
        for n, call in enumerate(calls, 1)
    ]


def make_fixtures_call(*fixtures: dict, **other) -> dict:
    """Build a fixtures API call with a nested JSON body from flat records."""
    elements = []
    for record in fixtures:
        element = {}
        for field in FIXTURE_FIELDS:
            if field.name in record:
                *parent_keys, key = field.path.split(".")
                node = element
                for parent_key in parent_keys:
                    node = node.setdefault(parent_key, {})
                node[key] = record[field.name]
        elements.append(element)
    return {
        "endpoint": FIXTURES_ENDPOINT,
        "body": json.dumps({"response": elements}),
        **other,
    }


def statistics(fixture_id, *teams: tuple, **other) -> dict:
    """Build a statistics API call. Each team is a ``(team_id, [(label, value), ...])`` tuple."""
    elements = [
        {
            "team": {"id": team_id, "name": f"Team {team_id}"},
            "statistics": [{"type": label, "value": value} for label, value in pairs],
        }
        for team_id, pairs in teams
    ]
    body = json.dumps({"response": elements})
    return {
        "endpoint": STATISTICS_ENDPOINT,
        "fixture_id": fixture_id,
        "body": body,
        **other,
    }


def handoff(batch_id, fixtures=(), stats=None, **other) -> dict:
    records = [
        {
            field.handoff_key: record[field.name]
            for field in FIXTURE_FIELDS
            if field.name in record
        }
        for record in fixtures
    ]
    return {
        "batch_id": batch_id,
        "written_at": BASE_TIME,
        "fixtures_json": json.dumps(records, indent=2, ensure_ascii=False),
        "stats_json": json.dumps(stats or {}, indent=2, ensure_ascii=False),
        **other,
    }
