import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from quarterbook.session import build_session
from quarterbook.sources.store import VersionedOutput, OutputStore
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Return the directory of sample tables used by most tests."""
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_scale_paths(configure):
    """Disable auto-broadcast joins and shuffle partition coalescing so small tables get large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def input_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(
        {"sample": "tables", "odd": "odd_dir"}[request.param]
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a failure between writing and publishing the named output."""

    @contextmanager
    def inject_publish_failure(name: str):
        original_publish = VersionedOutput.publish

        def publish_or_fail(output, version, **metadata):
            if output.path.endswith(f"/{name}"):
                raise RuntimeError("stopped by the test")
            original_publish(output, version, **metadata)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedOutput, "publish", publish_or_fail)
            yield

    return inject_publish_failure
