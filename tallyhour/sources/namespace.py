"""Publish results as catalog tables that consumers can query by name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhour.sources.scratch import new_scratch_path


class Namespace:
    """A namespace in the session catalog. If ``name`` is omitted, a new one is created in scratch space.

    All tables are external. Each run writes new directories under the namespace location and then updates the
    table locations, so an interrupted run leaves no partially written table, and no data is ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str | None = None):
        self.spark = spark
        self.name = name or f"tallyhour_{uuid.uuid4().hex}"
        if not re.fullmatch(r"\w+(\.\w+)*", self.name):
            raise ValueError(f"{self.name!r} is not a plain name for a namespace")
        location_clause = (
            ""
            if name
            else f"LOCATION {_quote_sql_string(new_scratch_path(spark, 'namespace'))}"
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name} {location_clause}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{name}")

    def publish(self, tables: Mapping[str, DataFrame], **partition_by: str) -> None:
        """Create or replace ``tables``, optionally partitioned. All data is written before the catalog is updated."""
        catalog = self.spark.catalog
        for name in (f"{self.name}.{name}" for name in tables):
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{name} is not an external table, and replacing it could delete its data"
                )

        base_path = dict(self.spark.sql(f"DESCRIBE NAMESPACE {self.name}").collect())[
            "Location"
        ]
        paths = {name: f"{base_path}/{name}-{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(paths[name], partitionBy=partition_by.get(name))
        for name, df in tables.items():
            self._point(f"{self.name}.{name}", paths[name], df, partition_by.get(name))

    def _point(
        self, table_name: str, path: str, df: DataFrame, partition_column: str | None
    ) -> None:
        """Register ``path`` as the table's location.

        The update is atomic for an unpartitioned table with an unchanged schema. Otherwise the table is
        dropped and recreated, so it is briefly unavailable.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(table_name) and not partition_column:
            existing_dtypes = [
                (column.name, column.dataType)
                for column in catalog.listColumns(table_name)
                if not column.isPartition
            ]
            if existing_dtypes == df.dtypes == self.spark.table(table_name).dtypes:
                self.spark.sql(
                    f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(path)}"
                )
                catalog.refreshTable(table_name)
                return
        schema_ddl = df.schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        if partition_column:
            catalog.recoverPartitions(table_name)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
