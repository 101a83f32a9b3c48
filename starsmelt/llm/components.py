"""Compute connected components over integer node ids in a small number of Spark passes.

This extends the randomized contraction in ``operators.graph``. Each task computes local components for one bounded
block of edges at a time, so a node merges into the lowest-ranked node it is connected to in any block, rather than
only a direct neighbor. A high-degree node's edges are spread across many blocks, and only its merge candidates from
those blocks are aggregated.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from starsmelt.llm.arrays import mix64
from starsmelt.llm.tasks import Batches, map_batches
from starsmelt.operators.graph import connected_components

EDGES_PER_BLOCK = 1 << 19


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
            num_rows = num_rows - batch_size
    if num_rows:
        yield pa.concat_batches(buffer)


def _label_local_components(links: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component. Each column of ``links`` is one edge."""
    labels = np.arange(num_nodes)
    while links.size:
        np.minimum.at(labels, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        links = labels[links]
        links = links[:, links[0] != links[1]]
    return labels


def _emit_merge_candidates(batches: Batches, seed: int, block_links: int) -> Batches:
    for block in _rebatch(batches, block_links):
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        hashes = mix64(mix64(endpoints.astype(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        ranks, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        labels = _label_local_components(local_ids.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            {"node": nodes, "candidate": nodes[labels], "rank": ranks[labels]}
        )


def _select_merge_targets(links: DataFrame, seed: int, block_links: int) -> DataFrame:
    blocks = links.coalesce(math.ceil(links.count() / block_links))
    emit_candidates = partial(
        _emit_merge_candidates, seed=seed, block_links=block_links
    )
    candidates = map_batches(
        blocks, emit_candidates, "node long, candidate long, rank long"
    )
    return candidates.groupBy("node").agg(min_by("candidate", "rank").alias("into"))


def find_connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` in ``links`` with its ``component``, identified by one of the component's node ids.

    ``links`` must have two long columns without nulls. Duplicate edges and self-loops are allowed.
    """
    return connected_components(
        None, links, partial(_select_merge_targets, block_links=block_links)
    )
