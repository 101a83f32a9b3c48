"""Dry-run comparisons that show the impact of a change before it is written to the warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from starsmelt import schemas
from starsmelt.operators.aggregates import compare_row_counts, total
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.operators.joins import enrich_from_sources, get_matched_rows
from starsmelt.operators.partitions import has_hot_key, estimate_num_tasks
from starsmelt.plans.gold import DIMENSION_ATTRIBUTES, Star
from starsmelt.plans.merges import has_order_number
from starsmelt.plans.silver import CleaningRules, clean_table
from starsmelt.scratch import materialize
from starsmelt.sources.folder import TableReader


def diff_rule_sets(
    bronze: TableReader,
    current: CleaningRules,
    alternatives: Mapping[str, CleaningRules],
    as_of: date | None = None,
) -> DataFrame:
    """Count the rows that each alternative ``rule_set`` would keep, remove and add in each silver table.

    A row that would only be cleaned differently counts as one removal and one addition.
    """

    def diff_table(name: str) -> DataFrame:
        raw = bronze(name)
        versions = {"_current": clean_table(name, raw, as_of, current)}
        summaries = []
        for rule_set, rules in alternatives.items():
            cleaned = clean_table(name, raw, as_of, rules)
            # Rules that don't affect this table produce the same query plan, so avoid running it twice.
            version = (
                "_current" if cleaned.sameSemantics(versions["_current"]) else rule_set
            )
            versions[version] = cleaned
            kept_count = least("_current", version)
            summaries.append(
                struct(
                    lit(rule_set).alias("rule_set"),
                    total(kept_count).alias("rows_kept"),
                    total(col("_current") - kept_count).alias("rows_removed"),
                    total(col(version) - kept_count).alias("rows_added"),
                )
            )
        return with_label_columns(
            compare_row_counts(versions).select(inline(array(*summaries))),
            table_name=name,
        )

    return union_all(map(diff_table, schemas.SILVER))


def compute_sales_merge_impact(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the line counts and amounts that merging a cleaned delivery would remove and add, per incoming order.

    ``outcome`` is ``new``, ``unchanged`` (the incoming lines exactly match the existing ones) or ``corrected``.
    """
    orders = incoming.filter(has_order_number())
    superseded = get_matched_rows(
        existing.select(*incoming.columns), orders, "sls_ord_num"
    )
    line_counts = compare_row_counts({"removed": superseded, "added": orders})
    outcome = (
        when(F.sum("removed") == 0, "new")
        .when(bool_and(col("removed") == col("added")), "unchanged")
        .otherwise("corrected")
    )
    return line_counts.groupBy(col("sls_ord_num").alias("order_number")).agg(
        outcome.alias("outcome"),
        F.sum("removed").alias("lines_removed"),
        F.sum("added").alias("lines_added"),
        total(col("removed") * col("sls_sales")).alias("amount_removed"),
        total(col("added") * col("sls_sales")).alias("amount_added"),
    )


def diff_rows(
    before: DataFrame, after: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return distinct rows whose ``copies_before`` and ``copies_after`` differ, using one aggregation and no join.

    If ``num_partitions`` is set, rows are shuffled without map-side aggregation, saving memory if duplicates are rare.
    """
    combined = before.withColumn("_is_new", lit(False)).unionByName(
        after.withColumn("_is_new", lit(True))
    )
    combined = (
        combined.repartition(num_partitions, *before.columns)
        if num_partitions
        else combined
    )
    counts = count_if(~col("_is_new")).alias("copies_before"), count_if(
        "_is_new"
    ).alias("copies_after")
    return (
        combined.groupBy(*before.columns)
        .agg(*counts)
        .filter(col("copies_before") != col("copies_after"))
    )


def _build_common_key_map(before: Star, after: Star, key: str) -> DataFrame:
    """Map the dimension members of both star schemas to one ``common`` key per distinct set of attribute values.

    The common key is a surrogate key from ``after`` if one exists, otherwise a negated key from ``before``. It is
    null when all of a member's attributes are null, matching the key of an unknown member.
    """
    attributes = DIMENSION_ATTRIBUTES[key]
    old, new = (
        star.dimensions[key].select(key, *attributes) for star in (before, after)
    )
    members = with_label_columns(old, is_new=False).unionByName(
        with_label_columns(new, is_new=True)
    )
    signed_key = when(col("is_new"), col(key)).otherwise(-col(key))
    has_attributes = greatest(*map(isnotnull, attributes))
    common_key = when(
        has_attributes, F.max(signed_key).over(Window.partitionBy(*attributes))
    )
    return materialize(members.withColumn("common", common_key), "common-keys")


def _with_common_keys(star: Star, key_maps: Mapping[str, DataFrame]) -> DataFrame:
    """Select the fact columns to compare, remapped to common keys. Only keys that change are looked up."""
    lines = star.sales.select(
        "order_number", "order_date", *key_maps, "sales_amount", "quantity"
    )
    lookups = []
    for key, key_map in key_maps.items():
        remapped = key_map.filter(~col("common").eqNullSafe(col(key)))
        # Surrogate keys start at 1, so 0 is a safe sentinel for null.
        lookups.append(
            (
                materialize(
                    remapped.select(key, zeroifnull("common").alias(f"_{key}")),
                    "moved-keys",
                ),
                key,
            )
        )
    common_keys = {key: nullifzero(coalesce(f"_{key}", key)) for key in key_maps}
    return (
        enrich_from_sources(lines, lookups, unique=True)
        .withColumns(common_keys)
        .select(*lines.columns)
    )


def diff_sales(before: Star, after: Star) -> DataFrame:
    """Compute ``diff_rows`` between the ``described_sales`` of two star schemas.

    The fact tables are compared as narrow rows with common keys, and dimension attributes are joined only to rows
    that differ. Almost no keys in the new fact table need remapping, so it is shuffled only for the comparison.
    """
    key_maps = {
        key: _build_common_key_map(before, after, key) for key in DIMENSION_ATTRIBUTES
    }
    is_new = col("is_new")
    old = _with_common_keys(
        before, {key: key_map.filter(~is_new) for key, key_map in key_maps.items()}
    )
    new = _with_common_keys(
        after, {key: key_map.filter(is_new) for key, key_map in key_maps.items()}
    )

    def build_dimension(key: str) -> DataFrame:
        is_canonical = col("common") == when(is_new, col(key)).otherwise(-col(key))
        return (
            key_maps[key]
            .filter(is_canonical)
            .select(col("common").alias(key), *DIMENSION_ATTRIBUTES[key])
        )

    orders = union_all(star.sales.select("order_number") for star in (before, after))
    num_partitions = estimate_num_tasks(orders.sparkSession, orders.count())
    is_hot = has_hot_key(orders, "order_number", num_partitions)
    non_hot_diff = diff_rows(old.filter(~is_hot), new.filter(~is_hot), num_partitions)
    changes = materialize(
        non_hot_diff.unionByName(diff_rows(old.filter(is_hot), new.filter(is_hot))),
        "changed-sales",
    )
    star = Star(
        build_dimension("customer_key"), build_dimension("product_key"), changes
    )
    return star.described_sales("copies_before", "copies_after")
