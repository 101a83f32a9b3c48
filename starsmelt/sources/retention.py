"""Find data files superseded by later loads. Deleting them is left to the storage owner."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from starsmelt.layout import LAYERS, Table
from starsmelt.operators.frames import literal_rows
from starsmelt.sources.folder import list_subfolders
from starsmelt.sources.warehouse import VERSION_PATTERN, Warehouse


def _get_active_versions(warehouse: Warehouse, table: Table) -> set[str]:
    """Return the versions a table references. After merges, its partitions can span several version folders."""
    paths = [warehouse.location(table), *warehouse.read(table).inputFiles()]
    return {version for path in paths for version in VERSION_PATTERN.findall(path)}


def _parse_version_timestamp(version: str) -> datetime:
    return datetime.fromisoformat(version.partition("-")[0]).replace(tzinfo=UTC)


def find_unreferenced_folders(
    warehouse: Warehouse, min_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the version folders of catalog tables that no table references anymore, oldest first.

    Folders newer than ``min_age`` are excluded because a running load may be about to publish them.
    """
    tables = [
        Table(layer, name) for layer in LAYERS for name in warehouse.table_names(layer)
    ]
    active_versions = {
        version
        for table in tables
        for version in _get_active_versions(warehouse, table)
    }
    cutoff = datetime.now(UTC) - min_age
    unreferenced = [
        {
            "table_name": str(table),
            "written": _parse_version_timestamp(version),
            "folder": f"{warehouse.folder(table)}/{version}",
        }
        for table in tables
        for version in list_subfolders(warehouse.spark, warehouse.folder(table))
        if VERSION_PATTERN.fullmatch(version)
        and version not in active_versions
        and _parse_version_timestamp(version) <= cutoff
    ]
    folders_df = literal_rows(
        warehouse.spark,
        unreferenced,
        "table_name string, written timestamp, folder string",
    )
    return folders_df.orderBy("written", "folder")
