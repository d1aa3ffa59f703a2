from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starplay.session import build_session
from starplay.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import write_table
from tests.support import INPUT_TABLES, create_large_data_session, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    return create_large_data_session(spark)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse.at(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)
