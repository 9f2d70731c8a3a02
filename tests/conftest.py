import os
import uuid
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from feedloom.concurrency import run_concurrently
from feedloom.operators.joins import HOT_KEY_SETTING
from feedloom.operators.sizing import SMALL_TABLE_SETTING
from feedloom.session import build_session
from feedloom.storage import Location
from tests.made_up_tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """A session that forces large-table code paths, with a low hot-key threshold and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, 0)
    session.conf.set(HOT_KEY_SETTING, 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(params=["spark", "as_if_large"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def on_all_inputs(spark, as_if_large, sample_dir, awkward_dir, tmp_path_factory):
    """Runs `check(session, data_dir)` on sample data, edge cases (small- and large-table paths) and empty tables."""
    cases = [
        (spark, sample_dir),
        (spark.newSession(), awkward_dir),
        (
            as_if_large,
            write_tables(
                tmp_path_factory.mktemp("awkward_in_parts"),
                parts=3,
                **make_edge_case_rows(seed=2),
            ),
        ),
        (spark.newSession(), write_tables(tmp_path_factory.mktemp("empty"))),
    ]
    return lambda check: run_concurrently(
        spark, *(partial(check, *case) for case in cases)
    )


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def table_name() -> str:
    return f"table_{uuid.uuid4().hex}"
