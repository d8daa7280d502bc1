from decimal import Decimal

import pytest

from matchlake.ingest import queries, responses
from matchlake.ingest.collector import find_pending
from matchlake.ingest.flat import (
    UNUSABLE_LISTINGS,
    filter_records,
    report_unusable_responses,
)
from matchlake.schemas import (
    FIXTURE_NAMES,
    MATCHES_SCHEMA,
    METRIC_NAMES,
    RESPONSES_SCHEMA,
)
from matchlake.sources.reports import Reports
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    fixture,
    make_df,
    make_api_responses,
    make_fixtures_call,
    statistics,
    make_stored_match,
)


def calls(spark, *api_calls):
    return make_df(spark, RESPONSES_SCHEMA, make_api_responses(api_calls))


def test_each_response_is_classified_independently(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    cases = [
        (429, '{"response": [{}]}', "quota_depasse", None),
        (200, '{"response": [{}, {"a": [1]}]}', None, 2),
        (404, '{"response": []}', "404", None),
        (None, None, "max_tentatives_atteint", None),
        (200, ' {"errors": ["none"]}\n', None, 0),
        (200, '{"response": null}', None, 0),
        (200, '{"response": {"note": "no list"}}', None, 0),
        (200, '{"response": [null, 1, {}]}', None, 3),
        *(
            (200, body, "malformed_body", None)
            for body in (
                None,
                "",
                "null",
                "7",
                "[{}]",
                "{}}",
                "{} x",
                "{},{}",
                "{'a': 1}",
            )
        ),
        (200, '{"response": [{}]', "malformed_body", None),
        (200, '{"a": NaN}', "malformed_body", None),
        (200, '{"response":[{}]}],"x":[', "malformed_body", None),
        *(
            (200, body, "malformed_body", None)
            for body in (
                '{},"x":{}',
                '{},"found":{}',
                '{},"x":null}}',
                "{}}}",
                '{}},"x":{"y":1',
            )
        ),
    ]
    api_calls = [
        make_fixtures_call(http_status=status, body=body)
        for status, body, _, _ in cases
    ]
    classified_df = responses.classify(calls(spark, *api_calls))
    assert collect_rows(classified_df, "ok", "error_code", "element_count", "body") == [
        (code is None, code, count, None if code else body)
        for _, body, code, count in cases
    ]


def test_listings_are_flattened_in_order_with_nulls_for_missing_fields(spark):
    complete_fixture = fixture(2**40, home=(1, 'Zoë "B"'), score=(3, 1))
    nulls = (None,) * len(FIXTURE_NAMES)
    responses_df = calls(
        spark,
        make_fixtures_call(complete_fixture, {}),
        make_fixtures_call(),
        make_fixtures_call(complete_fixture, http_status=500),
        make_fixtures_call(
            body='{"response": [7, null, {"goals": null, "teams": {"home": null}}]}'
        ),
    )
    assert collect_rows(
        responses.extract_listed_fixtures(responses_df),
        "response_id",
        "pos",
        *FIXTURE_NAMES
    ) == [
        (1, 0, *(complete_fixture[name] for name in FIXTURE_NAMES)),
        (1, 1, *nulls),
        (4, 2, *nulls),
    ]


def test_truncated_body_yields_no_rows_and_is_reported(spark):
    valid_call = make_fixtures_call(fixture(1), fixture(2))
    responses_df = calls(
        spark,
        {**valid_call, "body": valid_call["body"][:-30]},
        make_fixtures_call(http_status=429),
        valid_call,
    )
    reports = Reports.in_scratch(spark)
    records_df = report_unusable_responses(
        responses.flatten_listings(responses_df), reports, UNUSABLE_LISTINGS
    )
    assert_same_rows(records_df.select("response_id", "fixture_id"), [(3, 1), (3, 2)])
    assert_same_rows(
        reports.read(UNUSABLE_LISTINGS),
        [(1, 1, "malformed_body"), (2, 1, "quota_depasse")],
    )


@pytest.mark.parametrize(
    ("round_label", "expected"),
    [(None, [1, 2, 3]), ("", [1, 2, 3]), ("Final 'A'", [2, 3])],
)
def test_fixtures_are_filtered_by_league_season_and_round(spark, round_label, expected):
    responses_df = calls(
        spark,
        make_fixtures_call(fixture(1), fixture(2, round_label="Final 'A'")),
        make_fixtures_call(
            fixture(3, round_label="Final 'A'"), round_label="Final 'A'"
        ),
        make_fixtures_call(fixture(4), league_id=40),
        make_fixtures_call(fixture(5), season=2023),
    )
    fixtures_df = responses.get_league_fixtures(responses_df, 39, 2024, round_label)
    assert [
        fixture_id for (fixture_id,) in collect_rows(fixtures_df, "fixture_id")
    ] == expected


def test_statistics_use_last_value_per_exact_label(spark):
    stat_entries = [
        ("Ball Possession", "58%"),
        ("Fouls", 4),
        ("Fouls", None),
        ("Corner Kicks", "n/a"),
        ("Corner Kicks", 6),
        ("total shots", 9),
        ("Offsides", "n/a"),
    ]
    responses_df = calls(
        spark,
        statistics(5, (1, stat_entries), (2, [])),
        statistics(5),
        statistics(6, (3, [])),
    )
    expected_metrics = {"possession": Decimal("58"), "corners": 6}
    stats_df = filter_records(responses.parse_team_statistics(responses_df, 5))
    assert collect_rows(stats_df, "team_id", *METRIC_NAMES, "has_unfit") == [
        (1, *map(expected_metrics.get, METRIC_NAMES), False),
        (2, *[None] * len(METRIC_NAMES), False),
    ]


def test_scientific_notation_is_accepted_only_for_json_numbers(spark):
    values = [1e-7, 12345678.5, 1e22, "1.0E2", True]
    responses_df = calls(
        spark, statistics(5, *((1, [("Fouls", value)]) for value in values))
    )
    assert collect_rows(
        responses.parse_team_statistics(responses_df, 5), "fouls", "has_unfit"
    ) == [
        (0, False),
        (12345678, False),
        (None, True),
        (None, True),
        (None, True),
    ]
    parsed_values = [
        value
        for (value,) in collect_rows(responses.parse_stat_values(responses_df), "value")
    ]
    assert parsed_values == [1e-7, 12345678.5, 1e22, None, None]


def test_find_pending_uses_listing_status_and_stored_has_stats_flag(spark):
    fixtures_call = make_fixtures_call(
        fixture(1), fixture(2), fixture(3, status="NS"), fixture(4), fixture(None)
    )
    stored_matches = [
        make_stored_match(1, has_stats=True),
        make_stored_match(2, status="NS"),
    ]
    pending_df = find_pending(
        responses.extract_listed_fixtures(calls(spark, fixtures_call, fixtures_call)),
        make_df(spark, MATCHES_SCHEMA, stored_matches),
    )
    assert_same_rows(pending_df, [(2, 1, 39, True), (4, 1, 39, False)])


def test_finished_fixtures_are_pending_when_store_is_missing(spark, tmp_path):
    calls(spark, make_fixtures_call(fixture(1))).write.parquet(
        str(tmp_path / "api_responses.parquet")
    )
    assert collect_rows(queries.pending_fixtures(spark, str(tmp_path))) == [
        (1, 1, 39, False)
    ]
