"""End-to-end jobs on a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from labtrail.features.queries import AS_OF
from labtrail.models.settings import STANDARD, Settings
from labtrail.plans.rescoring import rescore_roster
from labtrail.plans.saved_models import score_with_saved_models
from labtrail.sources.folder import DataFolder
from labtrail.sources.layouts import STUDENT
from labtrail.storage.scratch import new_scratch_path

# Four and nine weeks into the term, and the day after the term ends.
CUTOFFS = (date(2024, 2, 12), date(2024, 3, 18), date(2024, 5, 20))
