import os
from pathlib import Path

import pytest

from tests.hostile import generate_adversarial_tables
from tests.support import as_if_large, write_tables
from wardlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, which must not affect any wall-clock result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def distributed(spark):
    """Yield the session with large-table code paths (salted joins and group splitting) forced on for small tables."""
    with as_if_large(spark):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(params=["sample", "hostile"])
def clinic(request):
    """Return a session and a raw table directory.

    Sample data runs with default settings; adversarial data runs with the large-table code paths.
    """
    fixture_names = (
        ("spark", "sample_dir")
        if request.param == "sample"
        else ("distributed", "hostile_dir")
    )
    return tuple(map(request.getfixturevalue, fixture_names))
