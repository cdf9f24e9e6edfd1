import os
from contextlib import contextmanager

import pytest

from starload.session import CHECKPOINT_SETTING, build_session
from starload.warehouse.catalog import Table, create_scratch_warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The tests run many plans on few rows, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Avoid writing a checksum file for each of the many small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark):
    return create_scratch_warehouse(spark)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large inputs would."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def failing_writes():
    """Return a context manager that fails writes to the named table, after completing them if ``after`` is set."""

    @contextmanager
    def inject_write_failure(name: str, after: bool = False):
        def wrap_write(write):
            def wrapper(table: Table, rows) -> None:
                is_target = table.name.endswith(name)
                if after or not is_target:
                    write(table, rows)
                if is_target:
                    raise OSError(f"made-up failure at {name}")

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "append", wrap_write(Table.append))
            patch.setattr(
                Table, "replace_partitions", wrap_write(Table.replace_partitions)
            )
            yield

    return inject_write_failure
