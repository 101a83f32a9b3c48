"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its neighbours, and the
resulting self-loops are dropped. The hash is reseeded every two iterations, so a star of any size collapses in two,
and the graph shrinks by a constant factor every two iterations regardless of its diameter.
Iterations use only aggregations and balanced joins, so a high-degree node's edges never all land in one task.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starsmelt.operators.joins import enrich, enrich_from_sources
from starsmelt.operators.skew import balanced_join, fits_broadcast
from starsmelt.scratch import materialize


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the merge target (``into``) for each ``node`` that has an edge."""

    def hash_node(node: str) -> Column:
        return xxhash64(node, lit(seed))

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("candidate")
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", hash_node("candidate")).alias("into")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Remap edge endpoints to their merge targets, dropping self-loops and duplicate edges."""
    remapped = enrich_from_sources(
        edges,
        [
            (targets.toDF(endpoint, f"new_{endpoint}"), endpoint)
            for endpoint in ("a", "b")
        ],
        unique=True,
    )
    cross_edges = remapped.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()


def _relabel_nodes(labels: DataFrame, targets: DataFrame) -> DataFrame:
    merged = enrich(labels, targets, ("component", "node"), unique=True)
    labels = merged.select("node", coalesce("into", "component").alias("component"))
    # Broadcast joins are pipelined in one stage, so only truncate the lineage after a shuffle join.
    return labels if fits_broadcast(targets) else materialize(labels, "components")


def connected_components(
    nodes: DataFrame | None,
    edges: DataFrame,
    merge_targets: Callable[[DataFrame, int], DataFrame] = _choose_merge_targets,
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the ID of one of its members.

    ``nodes`` has one column of distinct IDs and ``edges`` has two ID columns; neither may contain nulls. If ``nodes``
    is None, it is inferred from the edges. ``merge_targets`` takes the edges (``a``, ``b``) and a seed, and may map
    each node that has an edge to any node in the same component.
    """
    labels = (
        None
        if nodes is None
        else nodes.toDF("node").withColumn("component", col("node"))
    )
    edges = edges.toDF("a", "b")
    for iteration in count():
        edges = materialize(edges, "edges")
        if edges.isEmpty():
            return edges.toDF("node", "component") if labels is None else labels
        targets = materialize(merge_targets(edges, iteration // 2), "merges")
        labels = (
            targets.toDF("node", "component")
            if labels is None
            else _relabel_nodes(labels, targets)
        )
        edges = _contract_edges(edges, targets)


def group_by_shared_value(df: DataFrame, entity: str, value: str) -> DataFrame:
    """Group entities that share a non-null value, directly or transitively.

    Returns each distinct entity with its ``group_id`` (the smallest member) and ``group_size``. Entities that
    share a value are each linked to the smallest of them rather than pairwise.
    """
    entity_values = (
        df.select(entity, value).toDF("holder", "value").filter(isnotnull("holder"))
    )
    id_ranges = entity_values.groupBy("value").agg(
        F.min("holder").alias("smallest"), F.max("holder").alias("greatest")
    )
    shared_values = id_ranges.filter(col("smallest") < col("greatest")).select(
        "value", "smallest"
    )
    linked = balanced_join(entity_values, shared_values, "value", "inner", unique=True)
    edges = linked.filter(col("holder") != col("smallest")).select("smallest", "holder")

    components = materialize(
        connected_components(entity_values.select("holder").distinct(), edges),
        "components",
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = enrich(components, groups, "component", unique=True)
    return grouped.select(col("node").alias(entity), "group_id", "group_size")
