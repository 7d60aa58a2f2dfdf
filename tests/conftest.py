import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.operators import ordering
from marketmill.runtime import literal_table
from marketmill.session import build_session
from marketmill.sources import keyed_table
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session that keeps small tables in multiple partitions and uses a time zone with daylight saving."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def tiny_scale() -> Iterator[None]:
    """Lower the minimum slice size and bucket count so small tables are still sliced and use only a few buckets."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)
        monkeypatch.setattr(keyed_table, "MIN_BUCKETS", 4)
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def row_counter(
    spark: SparkSession,
) -> Callable[[DataFrame], tuple[DataFrame, Accumulator]]:
    """Return a function that instruments a DataFrame with an accumulator counting rows read across all jobs."""

    def instrument(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        rows_read = spark.sparkContext.accumulator(0)

        @F.udf("boolean")
        def count_row() -> bool:
            rows_read.add(1)
            return True

        return df.where(count_row.asNondeterministic()()), rows_read

    return instrument


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory of raw tables."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"raw{next(counter)}", **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_table, spark)
