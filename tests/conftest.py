import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tablework.operators.skew import HOT_KEY_SETTING
from tablework.session import build_session, session_setting, create_literal_df
from tablework.sources.dataset import SCHEMAS
from tablework.sources.versioned import VersionedTable
from tests.helpers import LandingFolder, in_order, write_rows

# The suite runs thousands of tiny queries, dominated by compilation and memory allocation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        # A half-hour offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory that takes a DDL schema or dataset table name, and rows."""
    return lambda schema, records: create_literal_df(
        spark, records, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to values and collects the results."""

    def apply(column_fn, values, data_type="string"):
        df = frame(f"value {data_type}", zip(values))
        return [result for (result,) in in_order(df.select(column_fn(col("value"))))]

    return apply


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a helper that writes the given tables to a dataset directory."""

    def write(**tables):
        for name, records in tables.items():
            write_rows(tmp_path / "dataset" / f"{name}.parquet", name, records)
        return str(tmp_path / "dataset")

    return write


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: LandingFolder(spark, tmp_path / "inbox", table_name)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that fails a job just before it commits to the named table."""
    original_publish = VersionedTable._publish

    @contextmanager
    def inject_failure(table_name):
        def publish_or_fail(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}") and table.exists():
                raise InterruptedError("stopped by the test")
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_publish", publish_or_fail)
            with pytest.raises(
                (StreamingQueryException, InterruptedError), match="by the test"
            ):
                yield

    return inject_failure


@pytest.fixture
def hot(spark):
    """Treat any key with more than five rows as a hot key."""
    with session_setting(spark, HOT_KEY_SETTING, "5"):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    """Run a test once with default settings and once with hot-key splitting triggered."""
    if request.param == "hot":
        request.getfixturevalue("hot")
