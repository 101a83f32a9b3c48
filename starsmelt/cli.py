"""Load, update and query a warehouse from the command line."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starsmelt import layout, schemas
from starsmelt.jobs.listing import all_jobs
from starsmelt.operators.frames import with_label_columns
from starsmelt.plans.bronze import get_extract_patterns, get_extract_schema
from starsmelt.plans.merges import apply_delivery
from starsmelt.plans.reconciliation import load_and_reconcile
from starsmelt.plans.refresh import refresh_warehouse
from starsmelt.plans.resume import load_progress, resume_load
from starsmelt.plans.silver import RULE_SETS
from starsmelt.plans.views import publish_gold_views
from starsmelt.session import METASTORE_SETTINGS, build_session
from starsmelt.sources.archive import archive_files, find_malformed_lines
from starsmelt.sources.compaction import TARGET_FILE_BYTES, compact_table
from starsmelt.sources.delimited import CSV, TSV
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadFailed
from starsmelt.sources.retention import find_unreferenced_folders
from starsmelt.sources.tables import build_table_inventory, count_rows, count_table_rows
from starsmelt.sources.warehouse import Warehouse

DIALECTS = {
    "csv": CSV,
    "csv-iso-dates": CSV._replace(integer_sales_dates=False),
    "tsv": TSV,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.prefix)


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild all layers from extract files and show the quality reports."""
    warehouse = _warehouse(spark, options)
    extracts = get_extract_patterns(options.extracts)
    refresh_warehouse(
        warehouse,
        extracts,
        DIALECTS[options.dialect],
        options.as_of,
        rules=RULE_SETS[options.rules],
    )
    silver = with_label_columns(warehouse.read(layout.SILVER_QUALITY), layer="silver")
    gold = with_label_columns(warehouse.read(layout.GOLD_QUALITY), layer="gold")
    return silver.union(gold).orderBy(desc("layer"), "check_no")


def quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the file, line number and fault of every malformed extract line, for the source to fix."""
    dialect = DIALECTS[options.dialect]
    lines = archive_files(spark, get_extract_patterns(options.extracts))
    faulty = find_malformed_lines(
        lines,
        {name: get_extract_schema(name, dialect) for name in schemas.BRONZE},
        dialect,
    )
    return _warehouse(spark, options).full_refresh(layout.REJECTED_LINES, faulty)


def reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the extracts' rows with their files, and show what became of each file's lines."""
    return load_and_reconcile(
        _warehouse(spark, options),
        get_extract_patterns(options.extracts),
        DIALECTS[options.dialect],
    )


def resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build silver and gold from bronze, skipping the tables that this load has finished before."""
    warehouse = _warehouse(spark, options)
    bronze = (
        make_parquet_reader(spark, options.bronze)
        if options.bronze
        else warehouse.layer(layout.BRONZE)
    )
    resume_load(
        warehouse,
        bronze,
        options.load_id,
        options.as_of,
        rules=RULE_SETS[options.rules],
    )
    return load_progress(warehouse, options.load_id).orderBy("step_no")


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a delivery of delta tables into silver, publish gold again and show its row counts."""
    warehouse = _warehouse(spark, options)
    apply_delivery(
        warehouse,
        make_parquet_reader(spark, options.tables),
        options.delivery,
        rules=RULE_SETS[options.rules],
    )
    return count_table_rows(warehouse, "gold")


def views(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Define the star as views that follow the silver tables, and show their row counts."""
    names = publish_gold_views(_warehouse(spark, options), options.layer)
    return count_rows({view: spark.table(name) for view, name in names.items()})


def tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the stored tables with their columns, rows and nulls."""
    return build_table_inventory(_warehouse(spark, options), layout.LAYERS)


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a table's small files, and show the files that it then has."""
    warehouse = _warehouse(spark, options)
    table = warehouse.find(options.layer, options.table)
    compact_table(warehouse, table, options.file_bytes)
    return (
        warehouse.read_stored(table)
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
    )


def replaced(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders that no table reads any more. Nothing is deleted."""
    return find_unreferenced_folders(
        _warehouse(spark, options), timedelta(days=options.days)
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query, for example on gold.fact_sales or audit.load_log."""
    if options.root:
        _warehouse(spark, options).reopen()
    return spark.sql(options.query)


def job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one ready-made job on a folder of Parquet source tables; `job --help` lists them."""
    return all_jobs()[options.name](spark, options.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsmelt", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    parser.add_argument(
        "--metastore",
        action="store_true",
        help="keep table names in Spark's Hive metastore",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="without --output, show this many rows"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_for_warehouse(command: Command) -> argparse.ArgumentParser:
        subparser = add(command)
        subparser.add_argument("root", help="the folder for the warehouse's files")
        subparser.add_argument(
            "--prefix",
            default="",
            help="put this before the name of each layer's database",
        )
        return subparser

    refreshing, screening, resuming, merging = map(
        add_for_warehouse, (refresh, quarantine, resume, merge)
    )
    for subparser in (refreshing, screening, add_for_warehouse(reconcile)):
        subparser.add_argument(
            "extracts",
            help="a folder with files or subfolders named after the six tables",
        )
        subparser.add_argument(
            "--dialect",
            choices=DIALECTS,
            default="csv",
            help="how the files are written",
        )
    for subparser in (refreshing, resuming, merging):
        subparser.add_argument(
            "--rules",
            choices=RULE_SETS,
            default="standard",
            help="the set of cleaning rules",
        )
    for subparser in (refreshing, resuming):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            metavar="DATE",
            help="the day to take as today",
        )
    resuming.add_argument(
        "load_id", help="names the load; give it again to continue that load"
    )
    resuming.add_argument(
        "--bronze",
        metavar="FOLDER",
        help="read Parquet source tables, not the bronze layer",
    )
    merging.add_argument(
        "tables", help="a folder with the three delta tables as Parquet"
    )
    merging.add_argument(
        "delivery", help="names the delivery; each name is merged once"
    )
    add_for_warehouse(views).add_argument(
        "--layer", default="live", help="the database for the views"
    )
    add_for_warehouse(replaced).add_argument(
        "--days", type=float, default=7, help="leave out younger folders"
    )
    add_for_warehouse(tables)
    compacting = add_for_warehouse(compact)
    compacting.add_argument("layer", help="the table's layer")
    compacting.add_argument("table", help="the table's name")
    compacting.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to aim at"
    )

    querying = add(sql)
    querying.add_argument("query", help="the query's text")
    querying.add_argument(
        "--root", help="the folder of a warehouse whose tables the query uses"
    )
    querying.add_argument(
        "--prefix", default="", help="put this before the name of each layer's database"
    )
    jobs = add(job).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in all_jobs().items():
        named = jobs.add_parser(
            name, help=function.__doc__.partition("\n")[0], description=function.__doc__
        )
        named.add_argument(
            "tables", help="a folder with <table>.parquet for each source table"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or store its result."""
    options = _build_parser().parse_args(arguments)
    spark = build_session(
        options.local, METASTORE_SETTINGS if options.metastore else None
    )
    try:
        result = options.command(spark, options)
    except (AnalysisException, LoadFailed, LookupError) as error:
        raise SystemExit(f"starsmelt: {str(error).splitlines()[0]}") from error
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
