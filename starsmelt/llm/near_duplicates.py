"""Cluster documents whose bags of word shingles are similar, directly or transitively.

1. Documents with identical bags become one node. Nodes whose BagMinHash signatures match on a band share an LSH bucket.
2. Each bucket member is compared with the bucket's *pivot* using the full bags. In most buckets this connects them all.
3. Members of the remaining buckets may still be similar to one another. Comparing all pairs would be quadratic, so they
   go through an exact prefix filter (Xiao et al., WWW 2008): two similar bags must share one of their rarest shingles.
   Candidates are again compared with a pivot first, and then with each other only if they are in different clusters
   and their overlap could reach the threshold.

Bucket sizes are not capped, so two similar documents end up in different clusters only if they share no band. With the
default bands, that probability is 3 in a million at a similarity of 0.8 and drops quickly above it. Hot keys are salted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    base64,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    try_divide,
)

from starsmelt.llm.arrays import Texts, list_array, sizes_to_offsets
from starsmelt.llm.bagminhash import compute_band_hashes, build_shingle_bags
from starsmelt.llm.components import find_connected_components
from starsmelt.llm.documents import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    extract_doc_id,
    build_keyed_batch,
    select_keyed_texts,
    join_findings,
)
from starsmelt.llm.tasks import map_texts
from starsmelt.llm.workspace import Workspace
from starsmelt.operators.joins import enrich, enrich_from_sources
from starsmelt.operators.skew import balanced_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``, so a lower threshold
    needs smaller or more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return try_divide(overlap, size + other_size - overlap) >= self.threshold


def _compute_signature_batch(
    texts: Texts, documents: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    rows = np.arange(len(texts) + 1)
    bands = list_array(
        rows * similarity.bands,
        compute_band_hashes(bags, similarity.bands, similarity.band_size).ravel(),
    )
    return build_keyed_batch(
        documents, rows[:-1], bag=bags.digests().to_arrow(), bands=bands
    )


def _build_token_batch(
    texts: Texts, nodes: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    tokens = list_array(sizes_to_offsets(bags.sizes), bags.tokens().view(np.int64))
    return pa.record_batch({"node": nodes["node"], "tokens": tokens})


def _with_cluster_ids(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each node's cluster id as ``class``. A node missing from ``clusters`` forms a singleton cluster."""
    return df.join(clusters.toDF("node", "class"), "node", "left").withColumn(
        "class", coalesce("class", "node")
    )


@dataclass(frozen=True)
class _SimilarityEdgeBuilder:
    """Builds enough edges to connect all similar nodes. ``bags`` holds the ``tokens`` of each node."""

    work: Workspace
    bags: DataFrame
    similarity: SimilarityConfig

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs of nodes ``a`` and ``b`` that meet the similarity threshold."""
        pairs = self.work.store(candidates.toDF("a", "b").distinct())
        enriched = enrich_from_sources(
            pairs,
            [(self.bags.toDF(key, f"of_{key}"), key) for key in ("a", "b")],
            unique=True,
        )
        overlap = F.size(array_intersect("of_a", "of_b"))
        similar_pairs = enriched.filter(
            self.similarity.reached(overlap, F.size("of_a"), F.size("of_b"))
        )
        return self.work.store(similar_pairs.select("a", "b"))

    def components(self, edges: DataFrame) -> DataFrame:
        return self.work.store(find_connected_components(edges))

    def unsettled(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Return the nodes of buckets whose members are not known to be connected by their direct edges to pivots."""
        labelled_members = _with_cluster_ids(
            members, edges.groupBy("a").agg(F.min("b"))
        )
        mixed_buckets = (
            labelled_members.groupBy("bucket")
            .agg((F.min("class") < F.max("class")).alias("mixed"))
            .filter("mixed")
        )
        nodes = (
            balanced_join(members, self.work.store(mixed_buckets), "bucket", "semi")
            .select("node")
            .distinct()
        )
        return self.work.store(nodes)

    def prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each node's prefix tokens: those that could be the rarest token it shares with a similar node.

        ``left`` counts the node's tokens that are at least as frequent, an upper bound on the overlap in that case.
        """
        bags = self.bags.join(nodes, "node", "semi").withColumn(
            "size", F.size("tokens")
        )
        tokens = self.work.store(
            bags.select("node", "size", explode("tokens").alias("token"))
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "token")
        ranked = self.work.shared_rows(tokens, "token").withColumn(
            "left", row_number().over(frequency_window)
        )
        return self.work.store(
            ranked.filter(col("left") / col("size") >= self.similarity.threshold).drop(
                "holders"
            )
        )

    def promising(self, prefixes: DataFrame, other_prefixes: DataFrame) -> DataFrame:
        """Return cross-cluster node pairs that share a token and have enough remaining tokens to meet the threshold."""
        others = other_prefixes.select(
            "token", struct("node", "class", "size", "left").alias("other")
        )
        pairs = balanced_join(prefixes, self.work.store(others), "token", "inner")
        can_match = self.similarity.reached(
            least("left", "other.left"), col("size"), col("other.size")
        )
        return pairs.filter(can_match & (col("class") != col("other.class"))).select(
            "node", "other.node"
        )

    def classes(self, members: DataFrame) -> DataFrame:
        """Assign a cluster to each node that has an edge, given each bucket's members other than its ``pivot``."""
        edges = self.verified(members.select("node", "pivot"))
        unresolved_nodes = self.unsettled(members, edges)
        if unresolved_nodes.isEmpty():
            return self.components(edges)

        # Each token's pivot is the node with the highest possible overlap ratio, as it is likeliest to match the others.
        prefixes = self.prefixes(unresolved_nodes)
        pivot_score = struct(col("left") / col("size"), "node", "size", "left")
        pivots = prefixes.groupBy("token").agg(F.max(pivot_score).alias("best"))
        pivots = pivots.select("token", "best.node", "best.size", "best.left")
        singletons = (df.withColumn("class", col("node")) for df in (prefixes, pivots))
        clusters = self.components(
            edges.union(self.verified(self.promising(*singletons)))
        )

        clustered_prefixes = self.work.store(_with_cluster_ids(prefixes, clusters))
        counts = clustered_prefixes.groupBy("token", "class").count()
        token_stats = counts.groupBy("token").agg(
            max_by("class", "count").alias("main"), count("*").alias("classes")
        )
        cross_cluster_tokens = self.work.store(token_stats.filter(col("classes") > 1))
        cross_cluster_prefixes = balanced_join(
            clustered_prefixes, cross_cluster_tokens, "token", "inner", unique=True
        )
        minority_prefixes = cross_cluster_prefixes.filter(col("class") != col("main"))
        cross_cluster_edges = self.verified(
            self.promising(clustered_prefixes, minority_prefixes)
        )
        if cross_cluster_edges.isEmpty():
            return clusters
        return self.components(
            cross_cluster_edges.union(clusters.filter(col("node") != col("component")))
        )


def _cluster_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document key's row count (``rows``), cluster representative key (``first``) and ``class_size``."""
    with Workspace(texts.sparkSession, "near-duplicates") as workspace:
        signatures = map_texts(
            texts,
            partial(_compute_signature_batch, similarity=similarity),
            f"{KEY_SCHEMA}, bag binary, bands array<long>",
        )
        signatures = workspace.store(signatures.withColumn("bag", base64("bag")))
        distinct_bags = signatures.groupBy("bag").agg(
            F.min(struct(*KEY_COLUMN_NAMES)).alias("first"),
            count("*").alias("class_size"),
            first("bands").alias("bands"),
        )
        nodes = workspace.store(
            distinct_bags.withColumn("node", monotonically_increasing_id())
        )

        bucket_entries = nodes.select("node", explode("bands").alias("bucket"))
        buckets = bucket_entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), count("*").alias("size")
        )
        pivots = workspace.store(buckets.filter(col("size") > 1).drop("size"))
        entries_with_pivot = balanced_join(
            bucket_entries, pivots, "bucket", "inner", unique=True
        )
        members = workspace.store(
            entries_with_pivot.filter(col("node") != col("pivot"))
        )

        candidate_nodes = members.select(
            explode(array("node", "pivot")).alias("node")
        ).distinct()
        node_keys = nodes.select("node", "first.*").join(candidate_nodes, "node")
        # Duplicate rows are combined before the shuffle, and the join reuses that shuffle.
        node_texts = (
            texts.dropDuplicates(list(KEY_COLUMN_NAMES))
            .join(node_keys, list(KEY_COLUMN_NAMES))
            .select("node", "text")
        )
        bags = map_texts(
            node_texts,
            partial(_build_token_batch, similarity=similarity),
            "node long, tokens array<long>",
        )
        clusters = _SimilarityEdgeBuilder(
            workspace, workspace.store(bags), similarity
        ).classes(members)

        clustered_nodes = workspace.store(
            _with_cluster_ids(nodes.drop("bands"), clusters)
        )
        totals = clustered_nodes.groupBy("class").agg(
            F.min("first").alias("first"), F.sum("class_size").alias("class_size")
        )
        bag_clusters = enrich(
            clustered_nodes.select("bag", "class"),
            workspace.store(totals),
            "class",
            unique=True,
        ).drop("class")
        key_counts = signatures.groupBy(*KEY_COLUMN_NAMES, "bag").agg(
            count("*").alias("rows")
        )
        return workspace.result(
            enrich(key_counts, workspace.store(bag_clusters), "bag", unique=True).drop(
                "bag"
            )
        )


def _is_cluster_representative(assignment: Column | DataFrame) -> Column:
    return assignment["first"] == struct(
        *(assignment[name].alias(name) for name in KEY_COLUMN_NAMES)
    )


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's ``class_id`` (the smallest integer id in its cluster), ``class_size`` and ``is_first``.

    Words are compared without normalization. A text shorter than a shingle matches only texts with the same words, and
    all null or blank texts form one cluster. Null ids sort last, so ``class_id`` is null only if every id in the
    cluster is null. Rows with the same id and text get the same result. Existing columns with the output names are
    overwritten.
    """
    clusters = _cluster_documents(
        select_keyed_texts(documents, doc_id, text), similarity
    )
    joined, struct_name = join_findings(documents, clusters, doc_id, text)
    cluster = col(struct_name)
    outputs = {
        "class_id": extract_doc_id(cluster["first"]),
        "class_size": cluster["class_size"],
        "is_first": _is_cluster_representative(cluster),
    }
    return joined.withColumns(outputs).drop(struct_name)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` cluster: its first document, with the original columns."""
    clusters = _cluster_documents(
        select_keyed_texts(documents, doc_id, text), similarity
    )
    representatives = clusters.filter(_is_cluster_representative(clusters)).select(
        *KEY_COLUMN_NAMES, "rows"
    )
    joined, struct_name = join_findings(documents, representatives, doc_id, text)
    matched = joined.filter(isnotnull(struct_name))
    # Avoid shuffling the texts again unless a representative has duplicate rows.
    return (
        matched
        if representatives.filter(col("rows") > 1).isEmpty()
        else matched.dropDuplicates([struct_name])
    ).drop(struct_name)
