import os
import tempfile

import pytest

from wayfarer.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required; there is no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        8,
        {"spark.ui.enabled": "false", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wayfarer-tests-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's shared folder for one test."""
    from wayfarer.session import run_folder

    return run_folder(spark, "tests")
