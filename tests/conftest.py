import os
from pathlib import Path

import pytest

from riskpanel.operators.skew import BROADCAST_BYTES_SETTING, HEAVY_ROWS_SETTING
from riskpanel.session import get_session, overridden
from riskpanel.sources.scratch import CHECKPOINT_DIR_SETTING
from tests.made_up_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Synthetic tables of edge-case values, skewed so one customer has a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark):
    """Lower thresholds to force large-table code paths: segmentation, salting and many batches."""
    low_thresholds = {
        HEAVY_ROWS_SETTING: 20,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with overridden(spark, low_thresholds):
        yield
