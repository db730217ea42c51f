import json
import os
from contextlib import contextmanager

import pytest

from martwatch.plans.defaults import NOW_ENV_VAR
from martwatch.session import create_local_session
from tests.building import NOW


@pytest.fixture(scope="session", autouse=True)
def stopped_clock():
    """Freeze the current time for all jobs at NOW, where the sample inputs end."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_ENV_VAR, NOW.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test in one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample inputs for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Return a context manager yielding a list that is filled on exit with each task's input record count."""

    @contextmanager
    def track_rows_read():
        log_dir = tmp_path_factory.mktemp("events")
        sc = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        counts = []
        try:
            yield counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        counts += [metrics["Input Metrics"]["Records Read"] for metrics in task_metrics]

    return track_rows_read


@pytest.fixture
def sql_conf(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request, monkeypatch, sql_conf):
    """Run a test twice: with default limits, then with limits so low that every group is too large for one task."""
    if request.param == "large groups":
        monkeypatch.setattr("martwatch.operators.ordering.MAX_GROUP_ROWS", 1)
        monkeypatch.setattr("martwatch.plans.flows.sheets.ROWS_PER_SLICE", 2)
        sql_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
