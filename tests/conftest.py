import os
from pathlib import Path

import pytest

from lapsewatch.session import create_session
from lapsewatch.sources.location import Location
from tests import odd_tables, text_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session that mimics large-input plans: no automatic broadcasts or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Input table directories: two scale factors, hand-built edge cases, and empty tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_cases = odd_tables.build()
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": odd_tables.write(edge_cases, tmp_path_factory.mktemp("odd")),
        "empty": odd_tables.write(
            dict.fromkeys(edge_cases, ()), tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture
def root(spark, tmp_path):
    """A root directory for a job's tables, not yet created."""
    return Location(spark, str(tmp_path / "root"))


@pytest.fixture
def settings(tmp_path):
    """Settings for a standard run on freshly created text inputs."""
    return text_site.set_up_inputs(tmp_path)
