"""Tables under names that SQL can query.

Rows are stored as versions (``sources.versions``) under one folder. A name in the session's catalog
points to a version and moves to the next one only once that is complete, so queries
by name never meet a missing or half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridewx.sources.versions import latest_version, write_part, write_version


@dataclass(frozen=True)
class Warehouse:
    """Named tables of one ``database``, stored under ``folder``.

    With a persistent catalog the names outlast the session; otherwise ``attach`` gives
    a new session the names of what is stored.
    """

    spark: SparkSession
    folder: str
    database: str

    def path(self, table: str) -> str:
        """Folder that holds the table's versions."""
        return f"{self.folder.rstrip('/')}/{table}"

    def table(self, table: str) -> DataFrame:
        """The table as SQL users see it."""
        return self.spark.table(f"{self.database}.{table}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Store the rows as the whole table, then let its name point to them."""
        self.show(table, write_version(rows, self.path(table)), rows.schema)
        return self.table(table)

    def add(self, table: str, rows: DataFrame, delivery: str, shown: T.StructType | None = None) -> None:
        """Add a delivery's rows to the table; adding the same delivery again replaces its rows.

        ``shown`` lists the columns that SQL users see, all by default.
        """
        version = latest_version(self.spark, self.path(table))
        if version is None:
            version = write_version(rows.limit(0), self.path(table))
        write_part(rows, version, delivery)
        self.show(table, version, shown or rows.schema)

    def attach(self, table: str, schema: T.StructType) -> bool:
        """Name the latest stored version; False if nothing is stored."""
        version = latest_version(self.spark, self.path(table))
        if version is not None:
            self.show(table, version, schema)
        return version is not None

    def show(self, table: str, version: str, schema: T.StructType) -> None:
        """Let the table's name point to a stored version."""
        name, catalog = f"{self.database}.{table}", self.spark.catalog
        # The database gets an empty folder, as dropping it would delete its folder.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.path('_database')}'")
        fields = [(f.name, f.dataType) for f in schema.fields]
        if catalog.tableExists(name) and [(f.name, f.dataType) for f in self.spark.table(name).schema.fields] == fields:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        else:
            # Only the name goes: the files of a table with a location of its own stay.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            catalog.createTable(name, path=version, source="parquet", schema=schema, recursiveFileLookup="true")
        catalog.refreshTable(name)
