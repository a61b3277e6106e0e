import os
from pathlib import Path

import pytest

from bounceback.session import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, settings

_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Thousands of tiny jobs gain nothing from large buffers or from the optimizing JIT compiler.
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
    ),
    # A half-hour UTC offset with DST exposes code that depends on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", _SPARK_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each supplied scale factor and each small synthetic dataset to its directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    dirs = {scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")}
    synthetic_datasets = {
        "awkward": awkward.tables(),
        "learnable": awkward.tables(admissions=1600),
        "one-class": awkward.make_no_readmission_tables(awkward.tables()),
        "empty": awkward.make_empty_tables(awkward.tables()),
    }
    for name, dataset in synthetic_datasets.items():
        dirs[name] = awkward.write(dataset, tmp_path_factory.mktemp(name))
    return dirs


@pytest.fixture
def as_if_large(spark):
    """Force small tables to use the query plans intended for large inputs."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the small-input query plans and once with the large-input plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
