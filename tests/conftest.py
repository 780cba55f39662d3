"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from funnelmart import build_session
from funnelmart.operators.ordering import HOT_KEY_ROWS_SETTING
from funnelmart.rules import AS_OF_ENV_VAR
from tests.dirty_tables import generate_dirty_tables
from tests.support import SETTINGS, write_tables


@pytest.fixture(scope="session", autouse=True)
def pinned_run_time() -> Iterator[None]:
    """Pin the as-of time to ``SETTINGS.as_of`` for queries run without explicit settings."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(AS_OF_ENV_VAR, SETTINGS.as_of.isoformat())
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "funnelmart tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(configure) -> None:
    """Treat the 32 largest keys with over three rows as hot, without coalescing their partitions."""
    configure(HOT_KEY_ROWS_SETTING, 3)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Write small synthetic tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Provide a factory that writes a snapshot from rows keyed by table and returns its path."""
    snapshot_ids = count()
    return lambda **table_rows: write_tables(
        tmp_path / f"snapshot-{next(snapshot_ids)}", **table_rows
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")
