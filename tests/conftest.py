from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhour.session import build_session
from tallyhour.sources.schemas import SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import to_arrow, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with a half-hour offset and DST to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def pool(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    """Thread pool for running independent jobs concurrently. On small inputs, a job barely uses one core."""
    executor = ThreadPoolExecutor(min(6, os.cpu_count() or 1))
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Path to the smallest realistic input dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list]:
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="session")
def awkward(
    tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict[str, list]
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable], DataFrame]:
    """Factory that creates a DataFrame from rows and either an input table name or a DDL schema."""

    def create_df(schema: str, rows: Iterable) -> DataFrame:
        if schema in SCHEMAS:
            return spark.createDataFrame(to_arrow(schema, rows))
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )

    return create_df
