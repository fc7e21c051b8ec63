"""Score new logs with a saved ensemble."""

from datetime import datetime

from pyspark.sql import DataFrame

from labtrail.models.ensemble import Ensemble, ScoringLog
from labtrail.storage.versions import replace_table


def score_with_saved_models(
    log: DataFrame | ScoringLog,
    model_path: str,
    output_path: str,
    as_of: datetime,
    frozen: bool = False,
) -> DataFrame:
    """Score a typed log with the ensemble at `model_path` and overwrite the table at `output_path`.

    No models are fitted, and neither the training log nor the labels are read. With `frozen`,
    missing values are imputed with the training medians, which suits logs with only a few students.
    """
    ensemble = Ensemble.load(log.sparkSession, model_path)
    return replace_table(ensemble.score_log(log, as_of, frozen), output_path)
