"""Persist a copy of each catalog entry next to its table's files, for sessions without a metastore.

Readers never use these copies. They only let a later session register the tables and views in its own catalog.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starsmelt.sources.folder import list_file_names, read_text, write_text

_SUBFOLDER = "_definitions"


def save_definition(spark: SparkSession, folder: str, definition: dict) -> None:
    """Atomically write a new definition that supersedes the folder's previous one."""
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    write_text(
        spark,
        f"{folder}/{_SUBFOLDER}/{timestamp}.json",
        json.dumps(definition | {"defined": timestamp}),
    )


def load_latest_definition(spark: SparkSession, folder: str) -> dict | None:
    """Return the folder's latest definition, including its ``defined`` timestamp, or None if there is none."""
    file_names = [
        name
        for name in list_file_names(spark, f"{folder}/{_SUBFOLDER}")
        if name.endswith(".json")
    ]
    return (
        json.loads(read_text(spark, f"{folder}/{_SUBFOLDER}/{max(file_names)}"))
        if file_names
        else None
    )
