import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barsmith.session import session_builder, session_settings
from barsmith.sources.datasets import SCHEMAS
from barsmith.streaming.job import JobSettings
from tests.awkward import write_edge_case_tables
from tests.limits import LOW_LIMITS_CONF
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session with a half-hour UTC offset and a decimal-comma locale to expose time zone and locale bugs."""
    session = (
        session_builder("tests")
        # Allow two attempts per task so that tests can inject a task failure.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.defaultJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.extraJavaOptions", "-Duser.language=de -Duser.country=DE")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> Iterator[SparkSession]:
    with session_settings(spark, LOW_LIMITS_CONF):
        yield spark


@pytest.fixture(params=["spark", "cramped"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(
    params=[
        ("spark", "medium_dir"),
        ("spark", "awkward_dir"),
        ("cramped", "awkward_dir"),
    ],
    ids="-".join,
)
def setting(request) -> tuple[SparkSession, str]:
    """Provide a session and data directory for typical data, edge cases, and edge cases on large-scale code paths."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def job_settings(tmp_path) -> JobSettings:
    return JobSettings(
        "test-job", str(tmp_path / "state"), commit_interval=None, parallelism=3
    )
