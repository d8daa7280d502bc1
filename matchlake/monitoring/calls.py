"""API call reports. All landed rows are counted, including late arrivals and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.ingest.responses import classify, explode_label_pairs
from matchlake.operators.keyed import null_safe_join
from matchlake.schemas import STATISTICS_ENDPOINT


def aggregate_daily_calls(responses: DataFrame) -> DataFrame:
    """Return call counts by outcome and the minimum remaining quota per league and day."""
    return responses.groupBy(
        F.expr("CAST(fetched_at AS date) AS call_date"), "league_id"
    ).agg(
        *exprs(
            "count(DISTINCT run_id) AS runs",
            "count(*) AS calls",
            "count_if(http_status = 200) AS answered",
            "count_if(http_status = 429) AS over_quota",
            "count_if(http_status IS NULL) AS no_reply",
            "count_if(http_status NOT IN (200, 429)) AS other_failures",
            "min(quota_left) AS min_quota_left",
        )
    )


def aggregate_hourly_calls(responses: DataFrame) -> DataFrame:
    """Aggregate calls, failures and bytes per endpoint and hour. Also supports streaming input."""
    # Avoid date_trunc: it uses the session time zone, which skips an hour when DST starts.
    midnight = "CAST(CAST(fetched_at AS date) AS timestamp_ntz)"
    hour_start = f"{midnight} + make_dt_interval(0, hour(fetched_at))"
    return responses.groupBy(F.expr(f"{hour_start} AS hour_start"), "endpoint").agg(
        *exprs(
            "count(*) AS calls",
            "count_if(NOT (http_status <=> 200)) AS failures",
            "count_if(http_status = 429) AS over_quota",
            "sum(coalesce(octet_length(body), 0)) AS body_bytes",
        )
    )


def summarize_fetch_attempts(responses: DataFrame) -> DataFrame:
    """Return each fixture's first statistics request and delivery times, with call counts."""
    calls = responses.filter(
        f"endpoint = '{STATISTICS_ENDPOINT}' AND fixture_id IS NOT NULL"
    )
    calls = calls.selectExpr("*", "struct(fetched_at, response_id) AS moment")
    first_deliveries = (
        classify(calls)
        .filter("element_count > 0")
        .groupBy("fixture_id")
        .agg(F.expr("min(moment) AS delivery"))
    )
    return (
        null_safe_join(calls, first_deliveries, ["fixture_id"], "left")
        .groupBy("fixture_id")
        .agg(
            *exprs(
                "count(*) AS calls",
                "min(fetched_at) AS first_asked_at",
                "min(delivery.fetched_at) AS delivered_at",
                "count_if(delivery IS NULL OR moment < delivery) AS calls_before",
                "count_if(moment > delivery) AS calls_after",
            )
        )
    )


def summarize_label_usage(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per statistics label, flagging recognized labels."""
    pairs = explode_label_pairs(responses).filter("stat_pos IS NOT NULL")
    return pairs.groupBy("label", F.expr("metric IS NOT NULL AS is_known")).agg(
        *exprs(
            "count(*) AS pairs",
            "count_if(raw_value IS NULL) AS null_values",
            "count(DISTINCT response_id) AS responses",
            "min(fetched_at) AS first_seen",
            "max(fetched_at) AS last_seen",
        )
    )
