import os
from pathlib import Path

import pytest

from salestrata import Warehouse, build_session
from salestrata.operators.skew import ROWS_PER_SLICE_SETTING
from salestrata.schemas import to_ddl
from salestrata.session import session_settings
from tests.awkward_tables import as_arrow, generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            # The suite runs thousands of queries too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), database=None)


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small data: disable broadcast joins and split skewed keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SLICE_SETTING: "20",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def new_york_zone(spark):
    """Use a session time zone with DST, which must not shift any wall-clock timestamp."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that takes tuples and a `salestrata.schemas`-style schema."""
    return lambda rows, schema: spark.createDataFrame(
        as_arrow(rows, schema), to_ddl(schema)
    )


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
