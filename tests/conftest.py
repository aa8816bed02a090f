import os
from pathlib import Path

import pytest

from lapsewatch.session import build_session
from lapsewatch.sources.installation import Installation
from lapsewatch.sources.tables import Tables
from tests import awkward
from tests.support import disable_partition_coalescing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest generated dataset: 2,000 customers and full-sized forests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the edge-case dataset and return its path. Its forests are small enough for brute-force checks."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def site(spark, awkward_dir, tmp_path):
    """Return an installation seeded with the edge-case tables."""
    return Installation(spark, str(tmp_path / "site"), Tables(spark, awkward_dir))


@pytest.fixture
def empty_site(spark, tmp_path):
    return Installation(spark, str(tmp_path / "site"))


@pytest.fixture
def many_slices(spark):
    with disable_partition_coalescing(spark):
        yield
