"""Model persistence and evaluation on held-out data.

Each fit creates a numbered version in the model's folder, committed once its parameters are saved.
"""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.sources.folders import Folder

logger = logging.getLogger(__name__)

PARAMETERS_FILE = "parameters.json"
EVALUATION_FILE = "evaluation.json"


def next_version_folder(folder: Folder) -> Folder:
    return folder / folder.next_number()


def latest_version_folder(folder: Folder) -> Folder:
    versions = folder.children_with(PARAMETERS_FILE)
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {folder.path}")
    return folder / versions[-1]


def save_parameters(version_folder: Folder, parameters: dict[str, Any]) -> None:
    version_folder.write_text(PARAMETERS_FILE, json.dumps(parameters, indent=2))


def load_parameters(version_folder: Folder) -> dict[str, Any]:
    return json.loads(version_folder.read_text(PARAMETERS_FILE))


def report_evaluation(
    version_folder: Folder, predictions: DataFrame, **metrics: str
) -> None:
    """Compute evaluation metrics on held-out predictions, log them and save them with the model."""
    metric_exprs = (f"{expr} AS {name}" for name, expr in metrics.items())
    evaluation = (
        predictions.selectExpr("count(*) AS examples", *metric_exprs).first().asDict()
    )
    version_folder.write_text(EVALUATION_FILE, json.dumps(evaluation, indent=2))
    logger.info("model in %s on held-out data: %s", version_folder.path, evaluation)


def split_at_latest_season(
    df: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into earlier seasons (training) and the latest in ``matches`` (held out)."""
    latest_season = F.lit(matches.agg(F.max("season")).first()[0])
    return df.filter(F.col("season") < latest_season), df.filter(
        F.col("season") == latest_season
    )
