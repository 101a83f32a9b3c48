"""Persistent audit log of load outcomes."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, desc

from starsmelt.layout import LOAD_LOG, Table
from starsmelt.operators.frames import literal_rows
from starsmelt.sources.delimited import BAD_LINE
from starsmelt.sources.warehouse import StagedTable, Warehouse

LOG_COLUMNS = (
    "run_no int, layer string, table_name string, status string,"
    " rows_loaded bigint, bad_lines bigint, load_time timestamp, message string"
)
SUCCESS = "SUCCESS"
FAILED = "FAILED"
INFO = "INFO"
TOTAL = "TOTAL_EXECUTION"

_logger = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when a table required by downstream steps fails to load."""


class LogEntry(NamedTuple):
    """One row of the load log."""

    run_no: int
    layer: str | None
    table_name: str
    status: str
    load_time: datetime
    message: str
    rows_loaded: int | None = None
    bad_lines: int | None = None


class LoadAttempt:
    """A set of staged tables to publish together, with row counts collected during the write."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.drafts: list[StagedTable] = []
        self.counts: dict[Table, dict[str, int]] = {}

    def stage(self, table: Table, df: DataFrame) -> StagedTable:
        """Stage a table's new data. If the bad-line flag is present, count the flagged rows and drop the column."""
        metrics = [count("*").alias("rows_loaded")]
        if BAD_LINE in df.columns:
            metrics.append(count_if(BAD_LINE).alias("bad_lines"))
        observation = Observation()
        staged_table = self._warehouse.stage(
            table, df.observe(observation, *metrics).drop(BAD_LINE)
        )
        self.drafts.append(staged_table)
        self.counts[table] = observation.get
        return staged_table


class LoadRun:
    """Context manager for a numbered load run. Logs the run totals on exit, even after a failure."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.entries: list[LogEntry] = []
        self._saved_entries = 0
        self._started = time.monotonic()
        latest_run = (
            read_log(warehouse).select("run_no").orderBy(desc("run_no")).first()
        )
        self.run_no = latest_run.run_no + 1 if latest_run else 1

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        total_rows = sum(entry.rows_loaded or 0 for entry in self.entries)
        message = f"The run took {time.monotonic() - self._started:.1f} seconds"
        self.entries.append(
            LogEntry(
                self.run_no, None, TOTAL, INFO, datetime.now(UTC), message, total_rows
            )
        )
        self.save()

    def _record(self, table: Table, status: str, message: str, **counts: int) -> None:
        entry = LogEntry(
            self.run_no,
            table.layer,
            table.name,
            status,
            datetime.now(UTC),
            message,
            **counts,
        )
        self.entries.append(entry)

    def outcome(self, table: Table) -> LogEntry:
        """Return this run's latest log entry for the table."""
        return [
            entry
            for entry in self.entries
            if (entry.layer, entry.table_name) == (table.layer, table.name)
        ][-1]

    def save(self) -> None:
        """Append the entries recorded since the last save to the log table."""
        unsaved_entries = [
            entry._asdict() for entry in self.entries[self._saved_entries :]
        ]
        if unsaved_entries:
            self.warehouse.append_rows(
                LOAD_LOG,
                literal_rows(self.warehouse.spark, unsaved_entries, LOG_COLUMNS),
            )
            self._saved_entries += len(unsaved_entries)

    @contextmanager
    def attempt(self, *tables: Table) -> Iterator[LoadAttempt]:
        """Publish the tables staged in the block together. On any error, log all ``tables`` as failed and re-raise."""
        start_time = time.monotonic()
        attempt = LoadAttempt(self.warehouse)
        try:
            yield attempt
            self.warehouse.publish(*attempt.drafts)
        except BaseException as error:
            error_summary = str(error).strip().partition("\n")[0]
            for table in tables:
                self._record(table, FAILED, f"{type(error).__name__}: {error_summary}")
            raise
        message = f"Loaded in {time.monotonic() - start_time:.1f} seconds"
        for table in tables:
            self._record(table, SUCCESS, message, **attempt.counts.get(table, {}))


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return the saved log entries for all runs."""
    return warehouse.open_journal(LOAD_LOG, LOG_COLUMNS)


def logged_load(
    run: LoadRun, table: Table, source: Callable[[], DataFrame]
) -> LogEntry:
    """Overwrite a table with data from ``source`` and return the log entry.

    Errors, including those from opening the source, are logged instead of raised so the caller can continue.
    """
    try:
        with run.attempt(table) as attempt:
            attempt.stage(table, source())
    except Exception as error:
        _logger.warning("Loading %s failed: %s", table, error)
    return run.outcome(table)


def require_success(entries: Iterable[LogEntry]) -> None:
    """Raise ``LoadFailed`` if any of the loads failed."""
    failures = [
        f"{entry.table_name} ({entry.message})"
        for entry in entries
        if entry.status == FAILED
    ]
    if failures:
        raise LoadFailed(f"Could not load {'; '.join(failures)}")
