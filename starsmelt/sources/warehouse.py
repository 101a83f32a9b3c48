"""Warehouse backed by the Spark catalog, with one database of external Parquet tables per layer.

Spark's overwrite mode deletes a table's files before writing new ones, so a failed load would lose the data.
Instead, each version is written to a new folder, and the catalog is updated once the write completes::

    <root>/silver/crm_sales_details/<version>/dwh_quarter=20244/part-….parquet

Old versions are retained so that in-flight queries can finish. Each table supports one writer at a time.
Every change also persists the table definition, so later sessions can find the table without a metastore.
"""

import json
import logging
import os
import re
import threading
import uuid
from collections.abc import Collection, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from types import MappingProxyType
from typing import NamedTuple, Self
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starsmelt.layout import Partitioning, Table
from starsmelt.scratch import require_shared_storage
from starsmelt.sources.definitions import save_definition, load_latest_definition
from starsmelt.sources.folder import (
    TableReader,
    make_folder,
    move_folder,
    list_subfolders,
)

# Values of a table's partition column, or None for the whole table.
Partitions = Collection[int | str] | None

# Version folder names consist of the write's UTC start time and a random suffix.
VERSION_PATTERN = re.compile(r"\d{8}T\d{6}-[0-9a-f]{12}")
# Identifies the temporary table names used during a swap.
_TEMP_NAME_MARKER = "__"

_logger = logging.getLogger(__name__)


class StagedTable(NamedTuple):
    """A table version that is fully written to ``folder`` but not yet visible to readers of ``table``.

    ``kept`` maps the string value of each partition retained from earlier versions to its location.
    """

    table: Table
    folder: str
    columns: str
    kept: Mapping[str, str] = MappingProxyType({})
    properties: Mapping[str, str] = MappingProxyType({})


def _staged_table_from_definition(table: Table, definition: dict) -> StagedTable:
    table = table._replace(
        partitioning=definition["partitioning"]
        and Partitioning(*definition["partitioning"])
    )
    return StagedTable(
        table,
        definition["folder"],
        definition["columns"],
        definition["kept"],
        definition["properties"],
    )


def _add_derived_partition_column(table: Table, df: DataFrame) -> DataFrame:
    column, expression = table.partitioning or (None, None)
    return df.withColumn(column, expr(expression)) if expression else df


def _drop_derived_partition_column(table: Table, df: DataFrame) -> DataFrame:
    column, expression = table.partitioning or (None, None)
    return df.drop(column) if expression else df


class Warehouse:
    """Manages the layer databases (``bronze``, ``silver``, ``gold``, etc.) stored under ``root``.

    ``root`` must be accessible from every executor. A database name ``prefix``, such as ``test_``, lets
    multiple warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/") if urlparse(root).scheme else os.path.abspath(root)
        self.prefix = prefix
        self._naming = threading.RLock()
        require_shared_storage(spark, root)

    def reopen(self) -> Self:
        """Register all tables and views published by earlier sessions in this session's catalog.

        Reads and writes through this class do this automatically; call it before querying directly with Spark SQL.
        """
        layers = [
            layer
            for layer in list_subfolders(self.spark, self.root)
            if not layer.startswith("_")
        ]
        tables = [
            Table(layer, name)
            for layer in layers
            for name in list_subfolders(self.spark, f"{self.root}/{layer}")
        ]
        with self._naming:
            definitions = [
                (definition, table)
                for table in tables
                if (definition := self._saved(table))
            ]
            unregistered = [
                (definition, table)
                for definition, table in definitions
                if not self._in_catalog(table)
            ]
            for definition, table in sorted(
                unregistered,
                key=lambda entry: ("query" in entry[0], entry[0]["defined"]),
            ):
                if "query" in definition:
                    self._restore_view(table, definition, layers)
                else:
                    self._rename(
                        self._register(
                            _staged_table_from_definition(table, definition)
                        ),
                        self.sql_name(table),
                    )
        return self

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified name in Spark SQL."""
        return f"{self.prefix}{table}"

    def folder(self, table: Table) -> str:
        """Return the base folder that contains the table's versions."""
        return f"{self.root}/{table.layer}/{table.name}"

    def location(self, table: Table) -> str:
        """Return the table's current location according to the catalog."""
        (description,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(table)} AS JSON"
        ).first()
        return json.loads(description)["location"]

    def has(self, table: Table) -> bool:
        """Return whether the table has been published by this session or an earlier one."""
        return (
            self._in_catalog(table)
            or bool(self._saved(table))
            and self.reopen()._in_catalog(table)
        )

    def require(self, *tables: Table) -> None:
        """Raise ``LookupError`` if any of the tables has not been published."""
        if missing := [str(table) for table in tables if not self.has(table)]:
            raise LookupError(f"{', '.join(missing)} can't be found under {self.root}.")

    def find(self, layer: str, name: str) -> Table:
        """Look up a published table, including its stored partitioning."""
        return self._published(Table(layer, name)).table

    def table_names(self, layer: str) -> list[str]:
        """List the table names in a layer, excluding views."""
        database = self.reopen().prefix + layer
        if not self.spark.catalog.databaseExists(database):
            return []
        names = [
            entry.name
            for entry in self.spark.catalog.listTables(database)
            if entry.tableType == "EXTERNAL"
        ]
        return [name for name in names if _TEMP_NAME_MARKER not in name]

    def read_stored(self, table: Table) -> DataFrame:
        """Read a table as Spark SQL exposes it, including any derived partition column."""
        try:
            return self.spark.table(self.sql_name(table))
        except AnalysisException:
            return self.spark.table(self.reopen().sql_name(table))

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table or view, optionally filtering a table to the given partitions."""
        df = self.read_stored(table)
        if partitions is not None:
            df = df.filter(col(table.partitioning.column).isin(*partitions))
        return _drop_derived_partition_column(table, df)

    def read_version(self, table: Table) -> DataFrame:
        """Read the current version by path, unaffected by later overwrites. The table must not span versions."""
        published = self._published(table)
        if published.kept:
            raise ValueError(f"{table} is put together from several versions.")
        return self.read_draft(published)

    def layer(self, tables: dict[str, Table]) -> TableReader:
        """Return a ``TableReader`` over a layer's tables, such as ``layout.SILVER``, for use as input to a load."""
        return lambda name: self.read(tables[name])

    def stage(self, table: Table, df: DataFrame) -> StagedTable:
        """Write ``df`` to a new version folder without publishing it."""
        folder = f"{self.folder(table)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        output_df = _add_derived_partition_column(table, df)
        output_df.write.parquet(
            folder, partitionBy=table.partitioning and table.partitioning.column
        )
        return StagedTable(
            table,
            folder,
            ", ".join(f"`{name}` {dtype}" for name, dtype in output_df.dtypes),
        )

    def read_draft(self, staged: StagedTable) -> DataFrame:
        """Read staged data for validation or downstream processing before it is published."""
        return _drop_derived_partition_column(
            staged.table, self.spark.read.schema(staged.columns).parquet(staged.folder)
        )

    def publish(self, *staged_tables: StagedTable) -> None:
        """Replace each target table's data and schema by swapping names in the catalog. No files are moved.

        All old tables are renamed before any new table takes its final name, so the catalog never exposes a mix of
        old and new versions. If a step fails, the renames are rolled back.
        """
        existing_tables = [
            staged.table for staged in staged_tables if self.has(staged.table)
        ]
        backup_renames = {
            self.sql_name(table): self._spare_name(table, "previous")
            for table in existing_tables
        }
        publish_renames = {
            self._register(staged): self.sql_name(staged.table)
            for staged in staged_tables
        }
        with self._naming, ExitStack() as rollback:
            for name, new_name in (backup_renames | publish_renames).items():
                self._rename(name, new_name)
                rollback.callback(self._rename, new_name, name)
            for staged in staged_tables:
                self._save(staged)
            rollback.pop_all()
        for name in backup_renames.values():
            self.spark.sql(f"DROP TABLE {name}")

    def repoint(self, staged: StagedTable, partitions: Partitions = None) -> None:
        """Switch an existing table to the staged files all at once, preserving its schema and properties.

        For a partitioned table, only partitions with staged rows are overwritten, and any others listed in
        ``partitions`` are emptied. Retained and new partitions are combined under a temporary name, then swapped in.
        """
        current = self._published(staged.table)
        staged = staged._replace(properties={**current.properties, **staged.properties})
        if staged.table.partitioning is None:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(staged.table)} SET LOCATION :folder",
                {"folder": staged.folder},
            )
            self._save(staged)
        else:
            changed = {*self._partitions_in(staged.folder), *map(str, partitions or ())}
            existing = {**self._partitions_in(current.folder), **current.kept}
            self.publish(
                staged._replace(
                    kept={value: existing[value] for value in existing.keys() - changed}
                )
            )

    def full_refresh(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the published data. This operation is idempotent."""
        self.publish(self.stage(table, df))
        return self.read(table)

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Partitions = None
    ) -> None:
        """Stage ``df`` and ``repoint`` the table to it, creating the table if needed."""
        if self.has(table):
            self.repoint(self.stage(table, self._fitted(table, df)), partitions)
        else:
            self.publish(self.stage(table, df))

    def append_rows(self, table: Table, df: DataFrame) -> None:
        """Append rows by column name without modifying existing files, creating the table if needed."""
        if self.has(table):
            _add_derived_partition_column(
                table, self._fitted(table, df)
            ).write.insertInto(self.sql_name(table))
            # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
            self.spark.catalog.refreshTable(self.sql_name(table))
        else:
            self.publish(self.stage(table, df))

    def add_partitions(self, table: Table, df: DataFrame) -> None:
        """Add each partition in ``df`` atomically, skipping partitions that already exist.

        The cost is independent of the number of existing partitions. The table is created if needed.
        """
        if not self.has(table):
            self.publish(self.stage(table, df))
            return
        staged = self.stage(table, self._fitted(table, df))
        target_folder = self._published(table).folder
        for value, folder in self._partitions_in(staged.folder).items():
            move_folder(
                self.spark, folder, target_folder + folder.removeprefix(staged.folder)
            )
            partition_spec = f"PARTITION ({table.partitioning.column} = :value)"
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD IF NOT EXISTS {partition_spec}",
                {"value": value},
            )
        self.spark.catalog.refreshTable(self.sql_name(table))

    def open_journal(self, table: Table, schema_ddl: str) -> DataFrame:
        """Read an append-only table, creating an empty one if it doesn't exist."""
        if not self.has(table):
            folder = f"{self.folder(table)}/entries"
            make_folder(self.spark, folder)
            self._create(self.sql_name(table), StagedTable(table, folder, schema_ddl))
            self._save(StagedTable(table, folder, schema_ddl))
        self.spark.catalog.refreshTable(self.sql_name(table))
        return self.read(table)

    def publish_view(self, view: Table, query: str) -> None:
        """Create or replace a view. Only its SQL is stored, so reads always reflect the current source data."""
        self._create_view(view, query)
        save_definition(
            self.spark, self.folder(view), {"query": query, "prefix": self.prefix}
        )

    def properties(self, table: Table) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table doesn't exist. A full refresh clears them."""
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(table)}").collect())
            if self.has(table)
            else {}
        )

    def set_property(self, table: Table, key: str, value: str) -> None:
        """Set a table property in the catalog and in the saved definition."""
        published = self._published(table)
        self._set_property(self.sql_name(table), key, value)
        self._save(published._replace(properties={**published.properties, key: value}))

    def _in_catalog(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def _saved(self, table: Table) -> dict | None:
        return load_latest_definition(self.spark, self.folder(table))

    def _save(self, staged: StagedTable) -> None:
        table, folder, schema_ddl, retained_partitions, properties = staged
        storage = {
            "folder": folder,
            "partitioning": table.partitioning,
            "kept": dict(retained_partitions),
        }
        save_definition(
            self.spark,
            self.folder(table),
            storage | {"columns": schema_ddl, "properties": dict(properties)},
        )

    def _published(self, table: Table) -> StagedTable:
        """Return the metadata of the currently published version."""
        if not (self.has(table) and (definition := self._saved(table))):
            raise LookupError(
                f"{table} has no definition in {self.folder(table)}; load it in full first."
            )
        return _staged_table_from_definition(table, definition)

    def _set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES (:key = :value)",
            {"key": key, "value": value},
        )

    def _create_view(self, view: Table, query: str) -> None:
        self._create_layer(view.layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(view)} AS {query}")

    def _restore_view(
        self, view: Table, definition: dict, layers: Collection[str]
    ) -> None:
        """Recreate a saved view with this session's prefix. Log a warning and skip it if it no longer resolves."""
        prefix_pattern = (
            rf"\b{definition['prefix']}(?=({'|'.join(map(re.escape, layers))})\.)"
        )
        try:
            self._create_view(
                view, re.sub(prefix_pattern, self.prefix, definition["query"])
            )
        except AnalysisException as error:
            _logger.warning("The view %s can't be restored: %s", view, error)

    def _spare_name(self, table: Table, role: str) -> str:
        return f"{self.sql_name(table)}{_TEMP_NAME_MARKER}{role}_{uuid.uuid4().hex[:8]}"

    def _create_layer(self, layer: str) -> None:
        database = self.prefix + layer
        if not self.spark.catalog.databaseExists(database):
            statement = f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder"
            self.spark.sql(statement, {"folder": f"{self.root}/{layer}"})

    def _create(self, name: str, staged: StagedTable) -> None:
        self._create_layer(staged.table.layer)
        partitioning = staged.table.partitioning
        partitioned_by = (
            f"PARTITIONED BY ({partitioning.column})" if partitioning else ""
        )
        statement = f"CREATE TABLE {name} ({staged.columns}) USING parquet {partitioned_by} LOCATION :folder"
        self.spark.sql(statement, {"folder": staged.folder})
        if partitioning:
            self.spark.catalog.recoverPartitions(name)
        if staged.kept:
            clauses, params = [], {}
            for i, (value, folder) in enumerate(staged.kept.items()):
                clauses.append(
                    f"PARTITION ({partitioning.column} = :value{i}) LOCATION :folder{i}"
                )
                params |= {f"value{i}": value, f"folder{i}": folder}
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}", params)
        for key, value in staged.properties.items():
            self._set_property(name, key, value)

    def _register(self, staged: StagedTable) -> str:
        """Register the staged table in the catalog under a temporary name and return that name."""
        temp_name = self._spare_name(staged.table, "next")
        self._create(temp_name, staged)
        return temp_name

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")

    def _partitions_in(self, folder: str) -> dict[str, str]:
        """Map the string value of each partition in a version folder to its location."""
        names = [name for name in list_subfolders(self.spark, folder) if "=" in name]
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _fitted(self, table: Table, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table schema. Raise on mismatched names or types instead of casting."""
        target_df = self.read(table)
        incoming_df = _drop_derived_partition_column(table, df)
        if sorted(incoming_df.dtypes) != sorted(target_df.dtypes):
            schema_diff = sorted(set(incoming_df.dtypes) ^ set(target_df.dtypes))
            raise ValueError(
                f"The rows don't fit {table}; they differ from it in {schema_diff}."
            )
        return df.select(*dict.fromkeys(target_df.columns + df.columns))


def collect_partition_values(table: Table, df: DataFrame) -> Partitions:
    """Collect the distinct partition values in ``df`` to the driver. Return None for an unpartitioned table."""
    if table.partitioning is None:
        return None
    values_df = (
        _add_derived_partition_column(table, df)
        .select(table.partitioning.column)
        .distinct()
    )
    return {value for (value,) in values_df.collect()}
