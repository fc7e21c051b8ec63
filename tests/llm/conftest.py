import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from labtrail.operators.groups import SKEW_THRESHOLD_SETTING
from labtrail.storage.scratch import BROADCAST_CONFIG_KEY
from tests.llm import corpus
from tests.support import settings


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return corpus.with_conflicting_columns(
        corpus.make_documents(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return corpus.with_conflicting_columns(corpus.make_documents(spark, []))


@pytest.fixture(scope="session")
def sample_texts(small_folder) -> dict[int, str]:
    table = pq.read_table(f"{small_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def nothing_is_small(spark):
    """Force large-corpus plans: disable broadcast joins and treat keys over 12 rows as skewed."""
    overrides = {
        BROADCAST_CONFIG_KEY: "0",
        SKEW_THRESHOLD_SETTING: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
