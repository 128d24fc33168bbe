"""Table stores backed by the Spark catalog, a JDBC database, or a SQLite file."""

import json
import sqlite3
import weakref
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from farelake.operators.joins import join_null_safe
from farelake.session import run_concurrently
from farelake.sources.arrangements import PartitionStrategy, salted
from farelake.sources.datasets import Layout, infer_layout, write_layout, read_layout
from farelake.sources.files import (
    qualify_path,
    read_json_metadata,
    require_source_outside_target,
    write_json_metadata,
)
from farelake.sources.quoting import identifier, text

JDBC_PREFIX = "jdbc:"
SQLITE_PREFIX = "sqlite:"
MAX_EMBEDDED_ROWS = 100_000

# Maps the Spark types supported in marts to SQLite column types.
_SQLITE_TYPES = {"string": "TEXT", "int": "INT", "bigint": "INTEGER", "double": "REAL"}

_VERSION_FILE = "_edition.json"
_VERSION_PROPERTY = "farelake.edition"


class UpsertBatch(NamedTuple):
    """Rows to insert or update, matched on ``keys`` with null-safe equality."""

    rows: DataFrame
    keys: Sequence[str]

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with this batch upserted into it."""
        keys_df = self.rows.select(*self.keys)
        return join_null_safe(target_df, keys_df, self.keys, "left_anti").unionByName(
            self.rows
        )


class TableStore(Protocol):
    """Storage interface for publishing marts."""

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace each named table."""

    def upsert_tables(self, batches: Mapping[str, UpsertBatch]) -> None:
        """Upsert into existing tables. Readers never see a partially updated table."""

    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of a table."""


def open_relational_database(spark: SparkSession, url: str) -> TableStore:
    """The database at a JDBC URL, at ``sqlite:<file>`` or, for a trial, at ``sqlite::memory:``."""
    if url.startswith(SQLITE_PREFIX):
        return SqliteDatabase(spark, url.removeprefix(SQLITE_PREFIX))
    return JdbcDatabase(spark, url)


class _TableVersion(NamedTuple):
    """A table version and its location. ``number`` is None if another program created the table."""

    number: int | None
    path: str


class CatalogDatabase:
    """A database of Parquet tables in the Spark catalog, created if it does not exist.

    Writes alternate between two directories under the database location, ``<table>`` and
    ``<table>.alternate``. A failed write therefore leaves the table intact, and a reader can finish
    on the version it started with. Each session registers the latest committed version itself,
    so no metastore is required. Tables created by other programs are read as already registered.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        location_clause = (
            f" LOCATION {text(qualify_path(spark, location))}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)}{location_clause}")
        self.location = location or unquote(spark.catalog.getDatabase(name).locationUri)

    def path(self, table: str) -> str:
        """Return the table's current data directory."""
        current = self._current(table)
        return current.path if current else self._folders(table)[0]

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        strategy: PartitionStrategy = salted,
    ) -> None:
        """Create or replace a table. ``df`` may be derived from the table itself.

        Unlike ``saveAsTable``, an insert registers its partitions without listing them again. It
        targets a staging table so that readers never see the table before it is loaded. If an
        unpartitioned table's schema is unchanged, it is repointed in place and stays available.
        """
        name = self._full(table)
        staging_table = self._full(f"{table}_loading")
        layout = infer_layout(df, partition_by)
        version = self._next_edition(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self._declare(staging_table, layout, version)
        aligned_df = df.select(*map(identifier, layout.schema.names))
        strategy(aligned_df, partition_by).write.insertInto(
            staging_table, overwrite=True
        )
        write_json_metadata(
            self.spark, f"{version.path}/{_VERSION_FILE}", version.number
        )
        write_layout(df, version.path, partition_by)
        if self._repoint(table, layout, version):
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace unpartitioned tables concurrently. This is not atomic across tables."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def upsert_tables(self, batches: Mapping[str, UpsertBatch]) -> None:
        """Upsert by writing a new version of each table, since Parquet files are immutable."""
        self.replace_tables(
            {name: b.applied_to(self.read(name)) for name, b in batches.items()}
        )

    def read(self, table: str) -> DataFrame:
        """Read a table by name. Raises ``FileNotFoundError`` if no write has completed."""
        self._register(table)
        return self.spark.table(self._full(table))

    def sync_partitions(self, table: str) -> None:
        """Sync the catalog with partitions that were added, rewritten or truncated."""
        self._register(table)
        self.spark.sql(f"REPAIR TABLE {self._full(table)} SYNC PARTITIONS")

    def _folders(self, table: str) -> tuple[str, str]:
        return f"{self.location}/{table}", f"{self.location}/{table}.alternate"

    def _finished(self, table: str) -> _TableVersion | None:
        """Return the latest committed version, if any."""
        versions = (
            _TableVersion(
                read_json_metadata(self.spark, f"{path}/{_VERSION_FILE}") or 0, path
            )
            for path in self._folders(table)
            if read_layout(self.spark, path)
        )
        return max(versions, default=None)

    def _listed(self, table: str) -> _TableVersion | None:
        """Return the version registered in the catalog, if any."""
        name = self._full(table)
        if not self.spark.catalog.tableExists(name):
            return None
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        version = details.get("table_properties", {}).get(_VERSION_PROPERTY)
        return _TableVersion(
            None if version is None else int(version), details.get("location")
        )

    def _current(self, table: str) -> _TableVersion | None:
        registered = self._listed(table)
        return (
            registered
            if registered and registered.number is None
            else self._finished(table)
        )

    def _next_edition(self, table: str) -> _TableVersion:
        current = self._current(table)
        committed = self._finished(table)
        target_dir, alternate_dir = self._folders(table)
        if current:
            if qualify_path(self.spark, current.path) == qualify_path(
                self.spark, target_dir
            ):
                target_dir = alternate_dir
            require_source_outside_target(self.spark, current.path, target_dir)
        return _TableVersion(committed.number + 1 if committed else 1, target_dir)

    def _register(self, table: str) -> None:
        registered = self._listed(table)
        if registered and registered.number is None:
            return
        if (version := self._finished(table)) is None:
            raise FileNotFoundError(f"There is no finished table at {self.path(table)}")
        if registered and registered.number == version.number:
            return
        name = self._full(table)
        layout = read_layout(self.spark, version.path)
        if not self._repoint(table, layout, version):
            if registered:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._declare(name, layout, version)
            if layout.partition_by:
                self.spark.catalog.recoverPartitions(name)

    def _repoint(self, table: str, layout: Layout, version: _TableVersion) -> bool:
        """Point the catalog entry at ``version`` if the table is unpartitioned and schemas match."""
        name = self._full(table)
        registered = self._listed(table)
        if layout.partition_by or not registered or registered.number is None:
            return False
        catalog_columns = self.spark.catalog.listColumns(name)
        columns = [
            (column.name, column.dataType, column.isPartition)
            for column in catalog_columns
        ]
        if columns != [
            (f.name, f.dataType.simpleString(), False) for f in layout.schema
        ]:
            return False
        for clause in self._placement(version):
            self.spark.sql(f"ALTER TABLE {name} SET {clause}")
        return True

    def _declare(self, name: str, layout: Layout, version: _TableVersion) -> None:
        keys = ", ".join(map(identifier, layout.partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({layout.schema.toDDL()}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"{f'PARTITIONED BY ({keys})' if keys else ''} {' '.join(self._placement(version))}"
        )

    def _placement(self, version: _TableVersion) -> tuple[str, str]:
        return (
            f"LOCATION {text(qualify_path(self.spark, version.path))}",
            f"TBLPROPERTIES ({text(_VERSION_PROPERTY)} = '{version.number}')",
        )

    def _full(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"


class JdbcDatabase:
    """A JDBC database written to by the executors. ``properties`` are Spark JDBC options."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Drop, create and load the tables sequentially, with one transaction per load by default."""
        options = {"numPartitions": "1", **self.properties}
        for table, df in tables.items():
            df.write.jdbc(self.url, table, mode="overwrite", properties=options)

    def upsert_tables(self, batches: Mapping[str, UpsertBatch]) -> None:
        """Stage each merged table as ``<table>_loading``, then publish all in one transaction.

        Keys are matched in Spark because some databases cannot compare long text columns.
        """
        self.replace_tables(
            {
                f"{name}_loading": b.applied_to(self.read(name))
                for name, b in batches.items()
            }
        )
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                for table in batches:
                    statement.executeUpdate(f"DELETE FROM {table}")
                    statement.executeUpdate(
                        f"INSERT INTO {table} SELECT * FROM {table}_loading"
                    )
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str) -> DataFrame:
        """Read a table. Predicate pushdown defaults to off: some databases can't compare long text."""
        options = {"pushDownPredicate": "false", **self.properties}
        return self.spark.read.jdbc(self.url, table, properties=options)


class SqliteDatabase:
    """An embedded database for marts, so a web service can paginate them without Spark.

    Executors cannot access it, so all rows pass through the driver. This is acceptable for marts,
    which have at most one row per zone. Writes of more than ``max_rows`` per table are rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_rows: int = MAX_EMBEDDED_ROWS
    ):
        self.spark, self.max_rows = spark, max_rows
        self._connection = sqlite3.connect(path, check_same_thread=False)
        weakref.finalize(self, self._connection.close)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Drop, create and load all tables in one transaction, preserving row order."""
        results = run_concurrently(
            self.spark, [partial(self._fetch, *t) for t in tables.items()]
        )
        with self._connection as conn:
            conn.execute("BEGIN")
            for (table, df), rows in zip(tables.items(), results):
                name, placeholders = identifier(table), ", ".join("?" * len(df.columns))
                columns = (
                    f"{identifier(c)} {_SQLITE_TYPES[dtype]}" for c, dtype in df.dtypes
                )
                conn.execute(f"DROP TABLE IF EXISTS {name}")
                conn.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
                conn.executemany(f"INSERT INTO {name} VALUES ({placeholders})", rows)

    def upsert_tables(self, batches: Mapping[str, UpsertBatch]) -> None:
        """Upsert into all tables in one transaction, deleting and inserting only changed rows."""
        tasks = [
            partial(self._fetch, table, batch.rows) for table, batch in batches.items()
        ]
        results = run_concurrently(self.spark, tasks)
        with self._connection as conn:
            conn.execute("BEGIN")
            for (table, (df, keys)), rows in zip(batches.items(), results):
                name, placeholders = identifier(table), ", ".join("?" * len(df.columns))
                columns = ", ".join(map(identifier, df.columns))
                key_predicate = " AND ".join(f"{identifier(key)} IS ?" for key in keys)
                key_values = [[row[key] for key in keys] for row in rows]
                conn.executemany(
                    f"DELETE FROM {name} WHERE {key_predicate}", key_values
                )
                conn.executemany(
                    f"INSERT INTO {name} ({columns}) VALUES ({placeholders})", rows
                )

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table as a DataFrame."""
        rows = self._connection.execute(f"SELECT * FROM {identifier(table)}").fetchall()
        col_info = self._connection.execute(
            "SELECT name, type FROM pragma_table_info(?)", [table]
        )
        spark_types = {
            sqlite_type: dtype for dtype, sqlite_type in _SQLITE_TYPES.items()
        }
        columns = {name: spark_types[sqlite_type] for name, sqlite_type in col_info}
        arrays = {name: [row[i] for row in rows] for i, name in enumerate(columns)}
        schema = ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in columns.items()
        )
        return self.spark.createDataFrame(pa.table(arrays), schema)

    def _fetch(self, table: str, df: DataFrame) -> list[Row]:
        rows = df.take(self.max_rows + 1)
        if len(rows) > self.max_rows:
            raise ValueError(
                f"{table} has over {self.max_rows} rows; publish it over JDBC instead"
            )
        return rows
