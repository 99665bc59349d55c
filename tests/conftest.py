import os
from pathlib import Path

import pytest

from rollkeep import Outputs, build_session
from tests.awkward import write_edge_case_bucket, write_empty_bucket


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with task retries and a DST time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_bucket():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_bucket(sample_bucket, tmp_path_factory):
    return write_edge_case_bucket(
        Path(sample_bucket), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_bucket(sample_bucket, tmp_path_factory):
    return write_empty_bucket(Path(sample_bucket), tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def bucket_path(request):
    """Parametrize a test over the sample, edge-case and empty buckets."""
    return request.getfixturevalue(f"{request.param}_bucket")


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.under(spark, "Lab", str(tmp_path / "outputs"))
