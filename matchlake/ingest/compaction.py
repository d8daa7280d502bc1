"""Compact the landing table."""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs
from matchlake.ingest.responses import classify
from matchlake.operators.ordered import sort_within_groups
from matchlake.sources.scratch import materialize

_REQUEST_KEY = ("endpoint", "league_id", "season", "asked_round", "fixture_id")


def drop_consecutive_duplicates(responses: DataFrame) -> DataFrame:
    """Return the usable responses that differ from the previous one for the same request.

    ``copies`` and ``last_response_id`` track the duplicates each retained row represents. SHA-256
    digests are sorted and compared instead of the full bodies.
    """
    digests = materialize(
        classify(responses)
        .filter("ok")
        .selectExpr("*", "nullif(round_label, '') AS asked_round")
        .selectExpr("response_id", *_REQUEST_KEY, "sha2(body, 256) AS digest")
    )
    deduplicated = (
        sort_within_groups(digests, _REQUEST_KEY, ["response_id"])
        .run_number("answer", ["digest"])
        .rows()
        .groupBy(*_REQUEST_KEY, "answer")
        .agg(
            *exprs(
                "min(response_id) AS first_response_id",
                "count(*) AS copies",
                "max(response_id) AS last_response_id",
            )
        )
        .selectExpr("first_response_id AS response_id", "copies", "last_response_id")
    )
    return responses.filter("http_status = 200").join(deduplicated, "response_id")
