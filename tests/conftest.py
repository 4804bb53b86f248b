import os
import random
from pathlib import Path

import pytest

from holdfast.schemas import TABLES
from holdfast.session import start_session
from holdfast.storage import Folder
from tests.awkward import make_edge_case_tables, registry
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_session("holdfast-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory where every table except the model registry is empty."""
    tables = dict.fromkeys(TABLES, []) | {"model_registry": registry(random.Random(1))}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to reproduce large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
