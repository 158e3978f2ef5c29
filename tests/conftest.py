import os

import pytest

from riskloom.operators.small_tables import create_local_dataframe
from riskloom.session import build_session
from tests.support import copy_data, damage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Small inputs must still span multiple partitions, or cross-partition logic would go untested.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("riskloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def damaged_data_dir(small_data_dir, tmp_path_factory):
    return copy_data(small_data_dir, tmp_path_factory.mktemp("damaged"), damage)


@pytest.fixture(params=["data_dir", "damaged_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory for small DataFrames: ``table("a int, b string", (1, "x"), ...)``."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)
