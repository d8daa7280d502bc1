"""Extract the main text of web pages by voting on content paths per host.

Pages from the same host share a few templates. Each page scores its containers and votes for the
DOM path (tags and classes) of the best one. A second pass extracts each page's text at a winning
path, which works even when unmarked comments or teasers outscore a short article.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import map_text_batches, to_python_strings
from matchlake.llm.page_layout import PageLayout
from matchlake.operators.keyed import null_safe_join
from matchlake.sources.scratch import materialize

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2

_HOST = r"nullif(lower(regexp_extract(url, r'^(?:[^/]*//)?(?:[^/?#@]*@)?([^/?#:]*)')), '') AS host"


def select_content_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_vote_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return the content ``paths`` for each ``host``, ordered by descending votes, then by name.

    A path needs at least ``min_votes`` and ``min_vote_share`` of its host's votes, so few qualify.
    Pages without a host or without text do not vote. Duplicate rows each count as a vote.
    """
    votes = materialize(
        pages.select(
            F.expr(_HOST),
            map_text_batches(_find_best_paths, "string", "html").alias("path"),
        )
        .groupBy("host", "path")
        .agg(F.expr("count(*) AS votes"))
    ).dropna()
    host_totals = votes.groupBy("host").agg(F.expr("sum(votes) AS turnout"))
    return (
        null_safe_join(votes.filter(f"votes >= {min_votes}"), host_totals, ["host"])
        .filter(f"votes >= {min_vote_share} * turnout")
        .groupBy("host")
        .agg(F.expr("sort_array(collect_list(struct(-votes, path))).path AS paths"))
    )


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Return the ``page_id``, ``url``, main ``text`` and extraction ``path`` for each row.

    The text has one block per line, with HTML entities decoded and whitespace collapsed. It comes
    from the first of the host's content paths present in the page, falling back to the page's own
    best path. ``winners`` defaults to ``select_content_paths(pages)``. Null, empty or
    boilerplate-only pages yield empty text. Pages are never truncated, and other columns are ignored.
    """
    if winners is None:
        winners = materialize(select_content_paths(pages))
    extracted = map_text_batches(
        _extract_at_paths, "text string, path string", "html", "paths"
    )
    return (
        pages.selectExpr("page_id", "url", "html", _HOST)
        .join(winners, "host", "left")
        .select("page_id", "url", extracted.alias("extracted"))
        .select("page_id", "url", "extracted.*")
    )


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [PageLayout(html).best_path() for html in to_python_strings(pages)], pa.string()
    )


def _extract_at_paths(pages: pa.Array, winners: pa.Array) -> pa.Array:
    extracted = []
    for html, paths in zip(to_python_strings(pages), winners.to_pylist()):
        layout = PageLayout(html)
        path_scores = layout.scores()
        path = (
            next((path for path in paths or () if path in path_scores), None)
            or layout.best_path()
        )
        extracted.append((layout.text_at(path), path))
    return pa.array(extracted, pa.struct({"text": pa.string(), "path": pa.string()}))
