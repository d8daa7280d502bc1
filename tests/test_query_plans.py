"""Test the physical plan properties that queries need in order to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from matchlake.analytics.queries import team_form, team_streaks
from matchlake.dashboard.queries import match_picker, teams_by_possession
from matchlake.ingest import queries as ingest
from matchlake.marts.queries import match_details, match_results, team_summary
from matchlake.monitoring.queries import daily_call_report, stats_fetch_attempts
from matchlake.operators.keyed import (
    MAX_BROADCAST_ROWS,
    first_per_new_key,
    null_safe_join,
    hint_shuffle_if_large,
)
from matchlake.quality.queries import stale_matches
from tests.support.compare import get_executed_plan


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


@pytest.fixture
def small_data_counts_as_skewed(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.classify_responses,
        ingest.explode_stat_values,
        ingest.pending_fixtures,
        stale_matches,
        stats_fetch_attempts,
    ],
)
def test_response_bodies_are_parsed_in_single_operator(spark, small_data, query):
    plan = get_executed_plan(query(spark, small_data))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


def test_statistics_are_parsed_only_for_pending_fixtures(spark, small_data):
    plan = get_executed_plan(ingest.collect_pending_stats(spark, small_data))
    above_join, below_join = plan.split("LeftSemi")
    assert (
        "StructField(statistics" in above_join
        and "StructField(statistics" not in below_join
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("query", "most"), [(team_form, 4), (team_streaks, 7)])
def test_order_dependent_columns_share_shuffles(spark, small_data, query, most):
    assert (
        len(re.findall(r"- Exchange", get_executed_plan(query(spark, small_data))))
        <= most
    )


def test_league_and_season_filters_are_pushed_down(spark, small_data):
    plan = get_executed_plan(ingest.league_season_fixtures(spark, small_data))
    for predicate in (
        "EqualTo(league_id,39)",
        "EqualTo(season,2024)",
        "EqualTo(endpoint,fixtures)",
    ):
        assert predicate in plan


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (daily_call_report, "body"),
        (team_summary, "fouls"),
        (match_details, "shots_blocked"),
    ],
)
def test_unused_columns_are_pruned(spark, small_data, query, unused):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_executed_plan(query(spark, small_data))
    )
    assert schemas and not any(unused in schema for schema in schemas)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", [match_results, match_details, team_summary])
def test_marts_respect_broadcast_threshold(spark, small_data, query):
    assert "Broadcast" not in get_executed_plan(query(spark, small_data))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("query", [match_picker, teams_by_possession, team_form])
def test_row_numbering_avoids_single_partition_python_udfs_and_cross_joins(
    spark, small_data, query
):
    plan = get_executed_plan(query(spark, small_data))
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_small_batch_is_broadcast_when_joined_to_large_table(spark):
    existing_df = spark.range(5_000_000)
    incoming_df = spark.range(4_999_999, 5_000_001).selectExpr("id", "id AS arrival")
    plan = get_executed_plan(
        first_per_new_key(incoming_df, existing_df, ["id"], ["arrival"])
    )
    assert re.search(r"BroadcastHashJoin .* LeftSemi.*\n.*Range \(0, 5000000", plan)


@pytest.mark.usefixtures("small_data_counts_as_skewed")
def test_skewed_partition_is_split_when_joining_back_to_aggregate(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, -1, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").agg(F.expr("count(*) AS size"))
    joined_df = null_safe_join(skewed_df, counts_df, ["key"]).agg(
        F.expr("sum(id * size)")
    )
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("beyond", [0, 1])
def test_shuffle_hint_applies_only_above_broadcast_row_limit(spark, beyond):
    source_dfs = (spark.range(MAX_BROADCAST_ROWS), spark.range(beyond))
    joined_df = spark.range(9).join(
        hint_shuffle_if_large(spark.range(3), *source_dfs), "id", "left_semi"
    )
    assert ("ShuffledHashJoin" in get_executed_plan(joined_df)) == bool(beyond)
