"""Stable surrogate keys for consumers that can't reload their facts whenever a dimension member is added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmelt.layout import Table
from starsmelt.operators.joins import find_orphan_rows
from starsmelt.operators.ordering import add_surrogate_keys
from starsmelt.operators.rows import drop_null_keys
from starsmelt.sources.warehouse import Warehouse


def extend_key_map(
    warehouse: Warehouse,
    table: Table,
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Append new natural keys to the key map, numbered in ascending order after the highest existing surrogate key.

    Creates the map if it doesn't exist. Returns the added ``surrogate_key`` and ``natural_key`` pairs.
    """
    new_keys_df = drop_null_keys(members.select(natural_key), [natural_key]).distinct()
    max_key = 0
    if warehouse.has(table):
        existing_df = warehouse.read(table)
        new_keys_df = find_orphan_rows(new_keys_df, existing_df, natural_key)
        max_key = existing_df.select(F.max(surrogate_key)).first()[0] or 0
    new_mappings_df = add_surrogate_keys(
        new_keys_df, surrogate_key, [natural_key], first=max_key + 1
    )
    warehouse.append_rows(table, new_mappings_df)
    return new_mappings_df
