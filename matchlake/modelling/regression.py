"""Linear regression on team match statistics for expected goals and possession imputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import join_sides_with_stats
from matchlake.functions.expressions import real
from matchlake.modelling.saved import (
    latest_version_folder,
    load_parameters,
    next_version_folder,
    report_evaluation,
    save_parameters,
    split_at_latest_season,
)
from matchlake.schemas import METRIC_NAMES
from matchlake.sources.folders import Folder
from matchlake.sources.scratch import materialize

# Clip inputs to these quantiles so that a few outliers cannot dominate the fit.
_LOW, _HIGH = 0.002, 0.998
_L2_PENALTY = 1e-4

# Fallback predictions for when there is no training data.
_DEFAULT_GOALS = 1.3
_DEFAULT_POSSESSION = 50.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model that handles missing values and outliers in its inputs.

    ``ranges`` holds each input's lower bound, median and upper bound. Nulls are imputed with the
    median and flagged by a missing-value indicator feature.
    """

    ranges: dict[str, list[float]]
    weights: list[float]
    intercept: float
    training_mean: float

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        input_columns: Sequence[str],
        label_column: str,
        fallback: float,
    ) -> LinearModel:
        """Fit by least squares in two passes. With no training data, predict ``fallback``."""
        quantile_exprs = (
            f"percentile_approx(double({name}), array({_LOW}, 0.5, {_HIGH}), 2000)"
            for name in input_columns
        )
        mean, *quantiles = training.selectExpr(
            f"avg(double({label_column}))", *quantile_exprs
        ).first()
        ranges = {
            name: bounds
            for name, bounds in zip(input_columns, quantiles)
            if bounds is not None
        }
        mean = fallback if mean is None else mean
        if not ranges:
            return cls({}, [], mean, mean)
        features = array_to_vector(
            F.expr(f"array({', '.join(_feature_exprs(ranges))})")
        )
        model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(
            training.select(
                features.alias("features"), F.expr(f"double({label_column}) AS label")
            )
        )
        return cls(ranges, model.coefficients.toArray().tolist(), model.intercept, mean)

    @classmethod
    def load(cls, folder: Folder) -> LinearModel:
        return cls(**load_parameters(latest_version_folder(folder)))

    def save(self, folder: Folder) -> None:
        save_parameters(next_version_folder(folder), asdict(self))

    def estimate(self) -> str:
        """Return the model's prediction as a SQL expression."""
        terms = zip(self.weights, _feature_exprs(self.ranges), strict=True)
        return " + ".join(
            [real(self.intercept), *(f"{real(w)} * {term}" for w, term in terms)]
        )


def predict_goals(
    matches: DataFrame, team_stats: DataFrame, folder: Folder
) -> DataFrame:
    """Predict goals per fixture and team in the latest season, training on earlier seasons.

    Saves the model to ``folder`` with its held-out RMSE and that of a training-mean baseline.
    """
    examples = join_sides_with_stats(matches, team_stats).selectExpr(
        "season",
        "fixture_id",
        "team_id",
        "goals",
        "int(venue = 'home') AS at_home",
        *METRIC_NAMES,
    )
    training, held_out = split_at_latest_season(materialize(examples), matches)
    LinearModel.fit(training, ["at_home", *METRIC_NAMES], "goals", _DEFAULT_GOALS).save(
        folder
    )

    model = LinearModel.load(folder)
    predictions = held_out.selectExpr(
        "fixture_id",
        "team_id",
        "goals",
        f"greatest({model.estimate()}, 0D) AS expected_goals",
    )
    report_evaluation(
        latest_version_folder(folder),
        predictions,
        rmse="sqrt(avg(power(goals - expected_goals, 2)))",
        baseline_rmse=f"sqrt(avg(power(goals - {real(model.training_mean)}, 2)))",
    )
    return predictions


def fill_possession(team_stats: DataFrame, folder: Folder) -> DataFrame:
    """Predict every row's possession from its other metrics and use it to impute null values."""
    input_columns = [name for name in METRIC_NAMES if name != "possession"]
    valid_stats = team_stats.filter("possession BETWEEN 0 AND 100")
    LinearModel.fit(valid_stats, input_columns, "possession", _DEFAULT_POSSESSION).save(
        folder
    )

    prediction_expr = (
        f"least(greatest({LinearModel.load(folder).estimate()}, 0D), 100D)"
    )
    return team_stats.selectExpr(
        "stat_id",
        "possession",
        "possession IS NULL AS is_imputed",
        f"{prediction_expr} AS estimated_possession",
    ).selectExpr(
        "*", "coalesce(double(possession), estimated_possession) AS filled_possession"
    )


def _feature_exprs(ranges: dict[str, list[float]]) -> list[str]:
    features = []
    for name, bounds in ranges.items():
        low, median, high = map(real, bounds)
        features.append(
            f"least(greatest(coalesce(double({name}), {median}), {low}), {high})"
        )
        features.append(f"if({name} IS NULL, 1D, 0D)")
    return features
