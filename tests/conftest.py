from contextlib import contextmanager

import pytest

from shoptrail.session import CHECKPOINT_SETTING, build_session
from shoptrail.warehouse.store import Warehouse
from tests.awkward_data import write_edge_case_folder
from tests.support import force_large_data_paths, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a daylight saving time zone to expose time zone dependencies."""
    session = build_session(
        "shoptrail tests",
        "local[*]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@contextmanager
def _data_folder(kind, spark, awkward_folder):
    if kind == "sample":
        yield data_dir("sf0.01")
    else:
        with force_large_data_paths(spark):
            yield awkward_folder


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, awkward_folder):
    """Provide a data folder: sample tables, or edge cases with the large-data code paths forced."""
    with _data_folder(request.param, spark, awkward_folder) as path:
        yield path


@pytest.fixture(scope="module", params=["sample", "awkward"])
def module_folder(request, spark, awkward_folder):
    """Module-scoped version of ``folder``."""
    with _data_folder(request.param, spark, awkward_folder) as path:
        yield path
