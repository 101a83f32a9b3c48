"""A checkpointed silver and gold load that can be interrupted at any point and resumed by another process.

Each step publishes its table only once it is fully written, then saves a checkpoint with the output directory.
Resuming therefore requires only the warehouse's storage, not its catalog.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.layout import Table
from starsmelt.operators.aggregates import total
from starsmelt.operators.frames import literal_rows, union_all
from starsmelt.plans import gold, silver
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import LoadRun
from starsmelt.sources.warehouse import StagedTable, Warehouse

_CHECKPOINT_SCHEMA = (
    "load_id string, step string, run_no int, folder string, columns string"
)
_PROGRESS_SCHEMA = "step_no int, table_name string, finished_in_run int, row_count bigint, sales_total bigint"


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on request. The step in progress is not published."""


class Step(NamedTuple):
    """A table to build. ``amount`` is the column whose sum serves as the table's control total."""

    name: str
    table: Table
    amount: str | None = None


class StepCheckpoint(NamedTuple):
    """The run number and staged output of a completed step."""

    run_no: int
    draft: StagedTable


# New dimensions stay in the staging layer until the matching fact table is ready.
_CUSTOMER_STEP = Step("dim_customers", layout.DIM_CUSTOMERS._replace(layer="staging"))
_PRODUCT_STEP = Step("dim_products", layout.DIM_PRODUCTS._replace(layer="staging"))
_FACT_STEP = Step("fact_sales", layout.FACT_SALES, "sales_amount")

STEPS = (
    Step("silver_customers", layout.SILVER[schemas.CUSTOMERS]),
    Step("silver_products", layout.SILVER[schemas.PRODUCTS]),
    Step("silver_sales", layout.SILVER[schemas.SALES], "sls_sales"),
    Step("silver_demographics", layout.SILVER[schemas.DEMOGRAPHICS]),
    Step("silver_locations", layout.SILVER[schemas.LOCATIONS]),
    Step("silver_categories", layout.SILVER[schemas.CATEGORIES]),
    _CUSTOMER_STEP,
    _PRODUCT_STEP,
    _FACT_STEP,
)


def _read_step_checkpoints(
    warehouse: Warehouse, load_id: str
) -> dict[Step, StepCheckpoint]:
    """Return the checkpoints for ``load_id``, at most one per step."""
    steps_by_name = {step.name: step for step in STEPS}
    checkpoints_df = warehouse.open_journal(
        layout.FINISHED_STEPS, _CHECKPOINT_SCHEMA
    ).filter(col("load_id") == load_id)
    return {
        steps_by_name[name]: StepCheckpoint(
            run_no, StagedTable(steps_by_name[name].table, folder, columns)
        )
        for _, name, run_no, folder, columns in checkpoints_df.collect()
    }


def _record(
    warehouse: Warehouse, load_id: str, step: Step, finished: StepCheckpoint
) -> None:
    record = {
        "load_id": load_id,
        "step": step.name,
        "run_no": finished.run_no,
        "folder": finished.draft.folder,
        "columns": finished.draft.columns,
    }
    warehouse.append_rows(
        layout.FINISHED_STEPS,
        literal_rows(warehouse.spark, [record], _CHECKPOINT_SCHEMA),
    )


def _build_step_df(
    step: Step, warehouse: Warehouse, cleaned_tables: TableReader, load_time: datetime
) -> DataFrame:
    silver_tables = warehouse.layer(layout.SILVER)
    if step == _CUSTOMER_STEP:
        return gold.customer_dimension(silver_tables)
    if step == _PRODUCT_STEP:
        return gold.product_dimension(silver_tables)
    if step == _FACT_STEP:
        products = warehouse.read(_PRODUCT_STEP.table)
        customers = warehouse.read(_CUSTOMER_STEP.table)
        return gold.fact_sales(silver_tables(schemas.SALES), products, customers)
    return silver.to_silver_schema(
        step.table.name, cleaned_tables(step.table.name), load_time
    )


def resume_load(
    warehouse: Warehouse,
    bronze: TableReader,
    load_id: str,
    as_of: date | None = None,
    load_time: datetime | None = None,
    rules: silver.CleaningRules = silver.STANDARD_RULES,
    must_stop: Callable[[str], bool] = lambda step: False,
) -> list[str]:
    """Run the pending steps of ``load_id`` in order and return their names.

    ``must_stop`` is called with each step's name between staging and publishing, for example to check whether
    the maintenance window has closed. If it returns true, ``LoadStopped`` is raised.
    """
    checkpoints = _read_step_checkpoints(warehouse, load_id)
    pending_steps = [step for step in STEPS if step not in checkpoints]
    cleaned_tables = silver.build_silver_tables(bronze, as_of, rules)
    load_time = load_time or datetime.now()
    with LoadRun(warehouse) as run:
        for step in pending_steps:
            with run.attempt(step.table) as attempt:
                staged = attempt.stage(
                    step.table,
                    _build_step_df(step, warehouse, cleaned_tables, load_time),
                )
                if must_stop(step.name):
                    raise LoadStopped(f"Stopped during {step.name}")
                if step == _FACT_STEP:
                    attempt.drafts.append(
                        checkpoints[_CUSTOMER_STEP].draft._replace(
                            table=layout.DIM_CUSTOMERS
                        )
                    )
                    attempt.drafts.append(
                        checkpoints[_PRODUCT_STEP].draft._replace(
                            table=layout.DIM_PRODUCTS
                        )
                    )
            checkpoints[step] = StepCheckpoint(run.run_no, staged)
            # Save the log after each step, because a killed process can't save it on exit.
            run_concurrently(
                warehouse.spark,
                [
                    run.save,
                    partial(_record, warehouse, load_id, step, checkpoints[step]),
                ],
            )
    return [step.name for step in pending_steps]


def load_progress(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the run number, row count and control total of each completed step, with nulls for pending steps."""
    checkpoints = _read_step_checkpoints(warehouse, load_id)
    numbered_steps = list(enumerate(STEPS, start=1))
    pending_rows = [
        {"step_no": step_no, "table_name": step.name}
        for step_no, step in numbered_steps
        if step not in checkpoints
    ]
    totals = [
        warehouse.read_draft(checkpoints[step].draft).agg(
            lit(step_no).alias("step_no"),
            lit(step.name).alias("table_name"),
            lit(checkpoints[step].run_no).alias("finished_in_run"),
            count("*").alias("row_count"),
            (total(step.amount) if step.amount else lit(None)).alias("sales_total"),
        )
        for step_no, step in numbered_steps
        if step in checkpoints
    ]
    return union_all(
        [literal_rows(warehouse.spark, pending_rows, _PROGRESS_SCHEMA), *totals]
    )
