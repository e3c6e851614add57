import pytest

from creditloom.session import build_session
from creditloom.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_dir, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def odd_lake(spark, odd_dir, tmp_path) -> Lake:
    """Return an empty lake that uses the edge-case tables as its Bronze layer."""
    return Lake(spark, str(tmp_path / "lake"), odd_dir)


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request, spark):
    """Run a test with and without AQE partition coalescing, to cover single- and multi-partition execution."""
    coalesce_enabled = str(request.param == "one slice").lower()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce_enabled}
    ):
        yield
