import os
from pathlib import Path

import pytest

from candlemill.operators.series import SEGMENT_ROWS_SETTING
from candlemill.session import build_session
from tests.awkward import write_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow one retry per task, since tasks can also fail and be retried on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Cache more generated code: on tiny tables, compilation takes longer than execution.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with daylight saving time exposes any step that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, seed=1)
    return folder


@pytest.fixture
def short_segments(spark):
    """Lower the segment size so that small test series are split, which normally happens only to very large ones."""
    with setting(spark, SEGMENT_ROWS_SETTING, 12):
        yield
