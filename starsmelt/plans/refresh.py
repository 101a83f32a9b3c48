"""Run a full refresh of the warehouse from a delivery of extract files."""

from collections.abc import Collection, Mapping
from datetime import date, datetime

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.plans.bronze import read_extracts, store_bronze
from starsmelt.plans.gold import Star, load_gold
from starsmelt.plans.quality import gold_quality_report, silver_quality_report
from starsmelt.plans.silver import STANDARD_RULES, CleaningRules, load_silver
from starsmelt.sources.delimited import CSV, Dialect
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import LoadRun, logged_load, require_success
from starsmelt.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    extracts: Mapping[str, str],
    dialect: Dialect = CSV,
    as_of: date | None = None,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> Star:
    """Run ``refresh_from_tables`` on extract files, given as a file, directory or glob pattern per table."""
    raw = read_extracts(warehouse.spark, extracts, dialect)
    return refresh_from_tables(
        warehouse, raw, as_of, load_time, rules, delivered=extracts
    )


def refresh_from_tables(
    warehouse: Warehouse,
    raw: TableReader,
    as_of: date | None = None,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
    delivered: Collection[str] = tuple(schemas.BRONZE),
) -> Star:
    """Load bronze, silver and gold in order, write the silver and gold quality reports, and return the star schema.

    Failed quality checks don't abort the run. A failed table load aborts it before the next layer, so gold
    never mixes two deliveries. Rerunning on the same files is idempotent, apart from the load log.
    """
    bronze = warehouse.layer(layout.BRONZE)
    silver = warehouse.layer(layout.SILVER)
    with LoadRun(warehouse) as run:
        require_success(store_bronze(run, raw, delivered).outcomes)
        run.save()
        require_success(load_silver(run, bronze, as_of, load_time, rules))

        def audit_silver() -> None:
            run.save()
            logged_load(
                run,
                layout.SILVER_QUALITY,
                lambda: silver_quality_report(silver, bronze, as_of),
            )

        def load_and_audit_gold() -> Star:
            star = load_gold(run, silver)
            logged_load(
                run,
                layout.GOLD_QUALITY,
                lambda: gold_quality_report(star, bronze(schemas.SALES)),
            )
            return star

        published_star, _ = run_concurrently(
            warehouse.spark, [load_and_audit_gold, audit_silver]
        )
    return published_star
