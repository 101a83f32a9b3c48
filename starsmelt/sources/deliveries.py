"""Track the deliveries applied to a table, so that rerunning an old one can't overwrite newer data.

Applied deliveries are recorded in the table properties, which a full refresh discards along with the merged rows.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsmelt.layout import DELIVERY_COLUMN, Table
from starsmelt.sources.warehouse import StagedTable, Warehouse

_APPLIED_PROPERTY_TEMPLATE = "starsmelt.applied.{}"


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


def was_applied(warehouse: Warehouse, table: Table, delivery: str) -> bool:
    """Return whether the delivery has been fully applied to the table."""
    return _APPLIED_PROPERTY_TEMPLATE.format(delivery) in warehouse.properties(table)


def mark_applied(warehouse: Warehouse, table: Table, delivery: str) -> None:
    """Mark the delivery as applied. Call this last, so that an interrupted run is retried."""
    warehouse.set_property(table, _APPLIED_PROPERTY_TEMPLATE.format(delivery), _now())


def publish_as_applied(
    warehouse: Warehouse, staged_table: StagedTable, delivery: str
) -> None:
    """Publish a staged table and mark the delivery as applied in one step, for non-idempotent changes."""
    properties = warehouse.properties(staged_table.table) | {
        _APPLIED_PROPERTY_TEMPLATE.format(delivery): _now()
    }
    warehouse.publish(staged_table._replace(properties=properties))


def file_under_delivery(
    warehouse: Warehouse, table: Table, rows: DataFrame, delivery: str
) -> None:
    """Overwrite the delivery's partition with ``rows``, replacing any data left by an interrupted run."""
    warehouse.rewrite(table, rows.withColumn(DELIVERY_COLUMN, lit(delivery)))
