"""Match display labels built from the columns of the match marts."""

from matchlake.functions.expressions import quoted

# User-facing strings shown in the marts and the dashboard.
DRAW_LABEL = "Match nul"
SELECTOR_FORMAT = "%s %s-%s %s (%s)"
HEADLINE_FORMAT = "%s %s - %s %s"
CAPTION_FORMAT = "Vainqueur : %s · Journée %s"
UNKNOWN = "?"

_SCORE_LINE = ("home_team", "home_goals", "away_goals", "away_team")


def winner(draw_label: str = DRAW_LABEL) -> str:
    """Return the winning team's name, or ``draw_label`` if the scores are tied or either is null."""
    return (
        "CASE WHEN home_goals > away_goals THEN home_team "
        f"WHEN home_goals < away_goals THEN away_team ELSE {quoted(draw_label)} END"
    )


def selector_label() -> str:
    """Format the match selector label, e.g. ``Home 3-1 Away (2024-09-15)``."""
    return _format_label(SELECTOR_FORMAT, *_SCORE_LINE, "match_date")


def headline() -> str:
    """Format the score line shown above a match, e.g. ``Home 3 - 1 Away``."""
    return _format_label(HEADLINE_FORMAT, *_SCORE_LINE)


def caption() -> str:
    """Format the caption shown below the score, with the winner and matchday."""
    return _format_label(CAPTION_FORMAT, "winner", "round_label")


def _format_label(template: str, *columns: str) -> str:
    format_args = (
        f"coalesce(CAST({column} AS string), {quoted(UNKNOWN)})" for column in columns
    )
    return f"format_string({quoted(template)}, {', '.join(format_args)})"
