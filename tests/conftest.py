"""Shared test fixtures, including the Spark session and the three data folders."""

import json
import os
from pathlib import Path

import pytest

from revmatch.session import create_session
from revmatch.sources.scratch import CHECKPOINT_SETTING
from revmatch.sources.store import TableStore
from tests import awkward
from tests.support import JobMetrics, write_tables

# The tests read only task metrics from the event log; these events would bloat it with query plans.
UNLOGGED_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, since results must not depend on the zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def work_of(spark):
    """Return a function that runs an action and reads its job and task metrics from the event log."""
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    wait_until_logged = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def measure(action):
        wait_until_logged()
        with event_log.open() as log_file:
            log_file.seek(0, os.SEEK_END)
            action()
            wait_until_logged()
            new_lines = list(log_file)
        tasks = [
            json.loads(line) for line in new_lines if "SparkListenerTaskEnd" in line
        ]
        job_count = sum("SparkListenerJobEnd" in line for line in new_lines)
        return JobMetrics(
            job_count,
            [task["Task Metrics"] for task in tasks if "Task Metrics" in task],
        )

    return measure


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that small tables get the query plans of large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def heaviest_task(work_of, as_if_large):
    """Return a function that builds and runs a query and reports the max shuffle rows read per task."""

    def measure(build_query):
        metrics = work_of(
            lambda: build_query().write.format("noop").mode("overwrite").save()
        )
        return max(metrics.rows_shuffled_by_task)

    return measure


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def shop_data():
    """Return the sample data folder, which holds six weeks of a shop's feeds and audits."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    return write_tables(data_dir, dim_event_types=[], dim_traffic_sources=[])
