"""Forecast home win, draw and away win probabilities.

Each team's record from earlier seasons gives its average margin in goals and shots on target.
A multinomial logistic regression maps the differences between two teams' margins to probabilities.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import filter_valid_results
from matchlake.functions.expressions import exprs, real, stack_rows
from matchlake.marts.staging import join_home_and_away, deduplicate_team_stats
from matchlake.modelling.saved import (
    latest_version_folder,
    load_parameters,
    next_version_folder,
    report_evaluation,
    save_parameters,
    split_at_latest_season,
)
from matchlake.schemas import FIXTURE_TEAM_KEY
from matchlake.sources.folders import Folder
from matchlake.sources.scratch import materialize, materialize_with_metrics
from matchlake.sources.tables import Table

PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")

# Pseudo-count of zero-margin matches, which shrinks small samples towards the average.
_PRIOR_MATCHES = 6
# Clip margins to limit the influence of any single match on a team's record.
_MARGIN_CAPS = {"goals": 4, "shots_on_target": 10}
_MIN_PROBABILITY = 1e-6
_L2_PENALTY = 1e-3
_TEAM_RECORDS_DIR = "team_records"
_OUTCOME_LABEL_EXPR = (
    "if(home_goals > away_goals, 0, if(home_goals = away_goals, 1, 2))"
)


def forecast_latest_season(
    matches: DataFrame, team_stats: DataFrame, folder: Folder
) -> DataFrame:
    """Forecast every fixture of the latest season, training only on earlier seasons.

    Saves the model to ``folder`` with its held-out log loss and that of a class-frequency baseline.
    """
    training, held_out = split_at_latest_season(matches, matches)
    fit_forecast(training, team_stats, folder)
    forecasts = materialize(
        forecast(held_out.filter("home_team_id <> away_team_id"), folder)
    )
    version_folder = latest_version_folder(folder)
    class_frequencies = ", ".join(map(real, load_parameters(version_folder)["shares"]))
    report_evaluation(
        version_folder,
        filter_valid_results(forecasts),
        log_loss=f"-avg(ln(array({', '.join(PROBABILITY_COLUMNS)})[{_OUTCOME_LABEL_EXPR}]))",
        baseline_log_loss=f"-avg(ln(array({class_frequencies})[{_OUTCOME_LABEL_EXPR}]))",
    )
    return forecasts.selectExpr("fixture_id", *PROBABILITY_COLUMNS)


def fit_forecast(matches: DataFrame, team_stats: DataFrame, folder: Folder) -> None:
    """Fit the model on matches with valid results and save it as a new version in ``folder``."""
    version_folder = next_version_folder(folder)
    shots = deduplicate_team_stats(team_stats, ["shots_on_target"])
    margins = materialize(
        join_home_and_away(
            filter_valid_results(matches), shots, FIXTURE_TEAM_KEY, "left"
        ).selectExpr(
            "home_team_id",
            "away_team_id",
            f"double({_OUTCOME_LABEL_EXPR}) AS label",
            *(
                f"{_home_margin_expr(name, cap)} AS {name}"
                for name, cap in _MARGIN_CAPS.items()
            ),
        )
    )
    team_records = Table(version_folder / _TEAM_RECORDS_DIR).replace(
        _aggregate_team_records(margins)
    )

    # Leave each match out of its own features, as at inference time, to avoid target leakage.
    feature_exprs = (
        _margin_difference_expr(name, left_out=name) for name in _MARGIN_CAPS
    )
    examples = join_home_and_away(margins, team_records, ["team_id"]).selectExpr(
        "label", f"array({', '.join(feature_exprs)}) AS edges"
    )
    # Add one zero-margin example per outcome so that all three classes are always present.
    prior_examples = matches.sparkSession.range(
        len(PROBABILITY_COLUMNS), numPartitions=1
    ).selectExpr(
        "double(id) AS label", f"array_repeat(0D, {len(_MARGIN_CAPS)}) AS edges"
    )
    training, class_frequencies = materialize_with_metrics(
        examples.unionByName(prior_examples),
        **{
            name: f"avg(int(label = {label}))"
            for label, name in enumerate(PROBABILITY_COLUMNS)
        },
    )
    model = LogisticRegression(
        family="multinomial", regParam=_L2_PENALTY, tol=1e-5
    ).fit(training.select("label", array_to_vector(F.col("edges")).alias("features")))
    save_parameters(
        version_folder,
        {
            "intercepts": model.interceptVector.toArray().tolist(),
            "weights": model.coefficientMatrix.toArray().tolist(),
            "shares": [class_frequencies[name] for name in PROBABILITY_COLUMNS],
        },
    )


def forecast(fixtures: DataFrame, folder: Folder) -> DataFrame:
    """Add outcome probabilities from the latest saved model, treating unseen teams as average."""
    version_folder = latest_version_folder(folder)
    parameters = load_parameters(version_folder)
    feature_exprs = [_margin_difference_expr(name) for name in _MARGIN_CAPS]
    logit_exprs = (
        " + ".join(
            [
                real(intercept),
                *(f"{real(w)} * {x}" for w, x in zip(weights, feature_exprs)),
            ]
        )
        for intercept, weights in zip(parameters["intercepts"], parameters["weights"])
    )
    labels = range(len(PROBABILITY_COLUMNS))
    scale = real(1 - len(PROBABILITY_COLUMNS) * _MIN_PROBABILITY)
    probability_exprs = []
    for label, name in enumerate(PROBABILITY_COLUMNS):
        denominator = " + ".join(
            f"exp(scores[{other}] - scores[{label}])" for other in labels
        )
        probability_exprs.append(
            f"{real(_MIN_PROBABILITY)} + {scale} / ({denominator}) AS {name}"
        )
    return (
        join_home_and_away(
            fixtures,
            Table(version_folder / _TEAM_RECORDS_DIR).read(),
            ["team_id"],
            "left",
        )
        .selectExpr("*", f"array({', '.join(logit_exprs)}) AS scores")
        .selectExpr(*fixtures.columns, *probability_exprs)
    )


def _home_margin_expr(metric: str, cap: int) -> str:
    margin = f"bigint(home_{metric}) - away_{metric}"
    return f"sign({margin}) * least(abs({margin}), {cap})"


def _aggregate_team_records(margins: DataFrame) -> DataFrame:
    unpivot_expr = stack_rows(
        ("team_id", *_MARGIN_CAPS),
        [
            ("home_team_id", *_MARGIN_CAPS),
            ("away_team_id", *(f"-{name}" for name in _MARGIN_CAPS)),
        ],
    )
    agg_exprs = (
        f"{func}({name}) AS {func}_{name}"
        for name in _MARGIN_CAPS
        for func in ("sum", "count")
    )
    return margins.selectExpr(unpivot_expr).groupBy("team_id").agg(*exprs(*agg_exprs))


def _margin_difference_expr(metric: str, left_out: str = "double(NULL)") -> str:
    """Build SQL for home minus away smoothed margin, excluding the home margin ``left_out``."""

    def smoothed_margin_expr(side: str, sign: str) -> str:
        total = f"zeroifnull({side}_sum_{metric}) {sign} zeroifnull({left_out})"
        count = f"zeroifnull({side}_count_{metric}) - int({left_out} IS NOT NULL) + {_PRIOR_MATCHES}"
        return f"({total}) / ({count})"

    return (
        f"({smoothed_margin_expr('home', '-')} - {smoothed_margin_expr('away', '+')})"
    )
