import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.session import JOB_SETTINGS, build_session
from bridgeflow.sources.inputs import Inputs
from tests.hostile import AdversarialDataGenerator
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone far from UTC to catch zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plain_session(spark) -> SparkSession:
    """Create a session without any of the settings that the jobs rely on."""
    session = spark.newSession()
    for key in JOB_SETTINGS:
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_tables() -> dict[str, list[dict]]:
    return AdversarialDataGenerator(1).tables()


@pytest.fixture(scope="session")
def hostile_dir(hostile_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), **hostile_tables)


@pytest.fixture
def make_inputs(spark, tmp_path) -> Callable[..., Inputs]:
    """Return a factory that builds `Inputs` from test rows and default configuration tables."""
    counter = count()
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path / f"in{next(counter)}", **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
