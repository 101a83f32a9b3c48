"""Array and map literals for lookups within column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, element_at, from_json, lit, when


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict to a single literal of SQL type ``data_type``, such as ``map<string, string>``.

    Spark constant-folds it during planning. Building it with ``lit`` would take several JVM calls per element.
    """
    return from_json(lit(json.dumps(value, default=str)), data_type)


def lookup_value(
    key: Column, mapping: Mapping[object, object], default: object
) -> Column:
    """Look up a key in a small mapping, returning ``default`` if it is missing.

    Most lookups are expected to miss and Spark scans maps linearly, so a set membership check runs first.
    """
    if not mapping:
        return lit(default)
    lookup = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return when(key.isin(*mapping), element_at(lookup, key)).otherwise(default)
