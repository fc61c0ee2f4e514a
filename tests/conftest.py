from __future__ import annotations

import os
from pathlib import Path

import pytest

from packetloom.operators import graph
from packetloom.plans import components, ordering, skew
from packetloom.session import default_settings, local_session
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a daylight saving time zone. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-Xms1g -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_at_scale(spark, monkeypatch):
    """Force small inputs through the large-scale code paths: many blocks and partitions, and salted joins."""
    monkeypatch.setattr(ordering, "_POSITIONS_PER_BLOCK", 4)
    monkeypatch.setattr(components, "_BYTES_PER_TASK", 256)
    monkeypatch.setattr(graph, "_CONTACTS_PER_STRETCH", 1000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield
