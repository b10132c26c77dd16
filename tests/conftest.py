import pytest
from pyspark.sql import SparkSession

from claimcohorts.session import session_builder
from claimcohorts.sources import scratch
from claimcohorts.sources.filesystem import TemporaryFolder
from tests.dirty_tables import generate_dirty_tables
from tests.support import write_tables

# The suite runs hundreds of short queries, so the JVM's optimizing (C2) compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("claimcohorts-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled, to simulate person tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def dirty_rows() -> dict[str, list[dict]]:
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def dirty_folder(dirty_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_rows)


@pytest.fixture
def new_tables(tmp_path_factory, monkeypatch):
    """Redirect scratch storage to an isolated directory and return a function that lists its Parquet tables."""
    scratch_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        scratch,
        "TemporaryFolder",
        lambda spark, _, name: TemporaryFolder(spark, str(scratch_dir), name),
    )
    return lambda: {file.parent for file in scratch_dir.rglob("*.parquet")}
