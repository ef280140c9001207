import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clicktide.sinks import tables
from clicktide.storage import Location
from clicktide.streaming.runner import Run
from tests import odd_shop


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clicktide tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_shop.write(
        tmp_path_factory.mktemp("awkward_shop"), odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_shop.generate_tables().items()
    }
    return odd_shop.write(tmp_path_factory.mktemp("empty_shop"), empty_tables)


@pytest.fixture
def start(spark: SparkSession, tmp_path: Path) -> Callable[..., Run]:
    """Return a factory for job runs that share the same ``output`` and ``checkpoint`` directories."""
    return lambda **options: Run(
        spark, str(tmp_path / "output"), str(tmp_path / "checkpoint"), **options
    )


@pytest.fixture
def frequent_snapshots(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make keyed tables write a snapshot every second batch, starting with the third."""
    monkeypatch.setattr(tables, "MIN_BATCHES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(Location, "size_bytes", lambda self: 1)
