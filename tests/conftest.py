import os
import uuid
from pathlib import Path

import pytest

from blotter.operators import lookup
from blotter.plans.build import build_scratch_warehouse
from blotter.session import get_spark
from blotter.warehouse import Namespaces, Warehouse
from tests.support.odd_data import generate_edge_case_tables
from tests.support.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving time, which must never shift wall-clock timestamps."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to simulate cluster-scale tables that are too large to broadcast."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset of 20,000 realistic records."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse that is not registered in the catalog."""
    return Warehouse(spark, str(tmp_path / "warehouse"), None)


@pytest.fixture
def namespaces() -> Namespaces:
    """Catalog namespaces unique to this test."""
    return Namespaces(
        *[f"{layer}_{uuid.uuid4().hex}" for layer in ("landing", "staging", "marts")]
    )


@pytest.fixture(scope="session")
def odd_marts(spark, odd_dir) -> Warehouse:
    """A shared warehouse built from the edge-case data, for read-only tests."""
    return build_scratch_warehouse(spark, odd_dir)


@pytest.fixture
def built(warehouse, odd_marts) -> Warehouse:
    """A per-test shallow clone of the edge-case warehouse that is safe to modify."""
    warehouse.commit(odd_marts.tables)
    return warehouse
