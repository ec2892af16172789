import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from mailcellar.operators import messages, scans, skew
from mailcellar.session import STARTUP_SETTINGS
from mailcellar.sources.scratch import SHARED_FOLDER_SETTING
from tests import awkward_mail
from tests.brute_force import InMemoryMail


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def lower_thresholds(monkeypatch):
    """Return a function that makes small inputs exceed the table size, broadcast filter and key skew thresholds."""

    def patch_thresholds():
        monkeypatch.setattr(scans, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(scans, "MAX_BROADCAST_KEYS", 2)
        monkeypatch.setattr(messages, "MAX_EMAILS_PER_COPY", 2)
        monkeypatch.setattr(skew, "PARTNERS_PER_SHARE", 2)

    return patch_thresholds


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_mail.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Return a landing directory, parametrized over the sample data and the handwritten edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def mail(data_dir):
    return InMemoryMail(data_dir)
