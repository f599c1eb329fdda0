import pytest

from marginlens.operators import lookup, running
from marginlens.session import build_session
from tests.awkward import write_edge_case_tables
from tests.comparing import data_folder


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop():
    """Return the directory containing the sample shop tables."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small edge-case tables with ties, gaps, nulls and hot keys, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small tables through the large-table code paths: salted joins and many sort ranges."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(running, "MIN_RANGE_ROWS", 5)
