import os
from functools import partial

import pytest

from tabwright.plans.conversion import model
from tabwright.session import build_session
from tests.hostile import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use an unusual session time zone to catch results that wrongly depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "hostile_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def short_boosting(monkeypatch):
    """Limit the purchase model to three trees, for tests of job behavior rather than accuracy."""
    monkeypatch.setattr(
        model, "train_binary_gbt", partial(model.train_binary_gbt, trees=3)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
