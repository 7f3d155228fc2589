from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from floatframe.operators import (
    baselines,
    matchups,
    neighbours,
    proximity,
    search,
    similarity,
    skew,
)
from floatframe.session import build_session
from floatframe.sources import revisions
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since tasks are retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="module")
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session with lowered size thresholds, so small tables exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 20)
        patch.setattr(skew, "MAX_SALTS", 5)
        patch.setattr(skew, "SPLIT_BYTES", 0)
        patch.setattr(proximity, "LEAF_POINTS", 4)
        patch.setattr(proximity, "CHEAP_PAIRS", 30)
        patch.setattr(matchups, "PILE_FLOATS", 2)
        patch.setattr(matchups, "CUBE_PARTIES", 1.2)
        patch.setattr(matchups, "LEAF_FIXES", 8)
        patch.setattr(neighbours, "FINE_CELL_ROWS", 4)
        patch.setattr(similarity, "PROBED_CELLS", 2)
        patch.setattr(revisions, "COMPACT_EVERY", 2)
        patch.setattr(baselines, "MAX_ARRAY_VALUES", 60)
        patch.setattr(neighbours, "TILE_ROWS", 16)
        patch.setattr(search, "SHARD_READINGS", 300)
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
