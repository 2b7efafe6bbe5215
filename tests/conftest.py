import os
from pathlib import Path

import pytest

import rxmirror
from rxmirror.jobs.warehouse import set_up
from rxmirror.session import MIN_SLICE_SETTING, get_session, overriding
from rxmirror.sources.topics import FolderTopic
from rxmirror.streaming.subscription import Subscription

# Force the large-data code paths on small inputs: disable broadcast joins and enable key slicing.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_SETTING: "2",
}


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the package and test transports without an install.
    repo_root = str(Path(rxmirror.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=[{}, AT_SCALE_SETTINGS], ids=["small", "at_scale"])
def either_scale(request, spark):
    with overriding(spark, request.param):
        yield


@pytest.fixture
def at_scale(spark):
    with overriding(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return set_up(spark, f"{tmp_path}/tables")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def subscription(topic, tmp_path):
    return Subscription(topic, f"{tmp_path}/checkpoint")
