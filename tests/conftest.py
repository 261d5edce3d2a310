import shutil
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from smeltery.operators.skew import MIN_HOT_ROWS_SETTING
from smeltery.session import build_session
from smeltery.storage.warehouse import Warehouse
from tests import awkward
from tests.support import append_parquet, sample_dir, settings

# The test tables are tiny, so the optimizing JIT compiler (C2) would cost more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing the smallest sample dataset plus the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("extracts")
    for table, rows in awkward.ROWS.items():
        append_parquet(data_dir, table, rows)
        sample_path = f"{sample_dir('sf0.001')}/{table}.parquet"
        shutil.copyfile(sample_path, data_dir / f"{table}.parquet" / "sample.parquet")
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse with a unique name in the catalog."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:8]}")


@pytest.fixture
def small_groups_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small groups exercise the skew handling code paths."""
    overrides = {
        MIN_HOT_ROWS_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
