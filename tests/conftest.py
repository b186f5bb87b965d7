from __future__ import annotations

import os
import uuid

import pytest

from tests.awkward import write_edge_case_recording
from tickspark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # On local disk the default manager spawns several processes per file, and Hadoop already writes checksums.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler, which is not worth its overhead for many small test jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the recorded sample dataset with 10,000 candles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small synthetic recording of edge cases."""
    return write_edge_case_recording(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def derby_url(spark, tmp_path):
    """JDBC URL of a fresh in-memory Derby database, embedded in the test JVM so that no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
