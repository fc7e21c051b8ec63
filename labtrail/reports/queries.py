"""Data quality checks for a data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtrail.concurrency import run_concurrently
from labtrail.features.queries import AS_OF
from labtrail.features.students import (
    to_feature_matrix,
    list_model_features,
    build_student_features,
)
from labtrail.operators.frames import union_tagged
from labtrail.sources.folder import COHORTS, DataFolder
