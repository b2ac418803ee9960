from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from changeledger.jobs.refresh import Locations
from changeledger.operators.skew import ROWS_PER_SLICE_SETTING
from changeledger.session import build_session, temporary_settings
from changeledger.sources.commits import COMMITS_FOLDER, CommitLog
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables

# Treat any key with more than three rows as a hot key, and disable automatic broadcast joins.
TINY_SLICE_SETTINGS = {
    ROWS_PER_SLICE_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "changeledger-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Tests run many plans on few rows, so the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Results must not depend on the session time zone, so use one far from UTC that observes DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    with temporary_settings(spark, TINY_SLICE_SETTINGS):
        yield


@pytest.fixture
def at(tmp_path) -> Locations:
    return Locations.under(str(tmp_path))


@pytest.fixture
def fail_commits(monkeypatch):
    """Return a function that makes a table's next commits fail, simulating a crash just before the commit."""
    pending_failures = Counter()
    original_add = CommitLog.add

    def add_or_fail(commit_log: CommitLog, commit) -> None:
        for location in +pending_failures:
            if commit_log.folder.endswith(f"{location}/{COMMITS_FOLDER}"):
                pending_failures[location] -= 1
                raise OSError("stopped on purpose")
        original_add(commit_log, commit)

    monkeypatch.setattr(CommitLog, "add", add_or_fail)
    return lambda location, times=1: pending_failures.update({location: times})
