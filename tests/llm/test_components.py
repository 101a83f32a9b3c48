import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starsmelt.llm.components import EDGES_PER_BLOCK, find_connected_components


def collect_component_members(components_df):
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize("block_links", [150, EDGES_PER_BLOCK])
def test_finds_chain_and_star_components_regardless_of_block_size(spark, block_links):
    chain = list(range(-200, 0))
    star = list(range(300))
    boundary_ids = [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((node, 0) for node in star),
        tuple(boundary_ids),
        (1000, 1000),
        (1, 0),
    ]
    random.Random(0).shuffle(edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "x long, y long"), block_links
    )
    assert collect_component_members(components_df) == [
        boundary_ids,
        chain,
        star,
        [1000],
    ]


def test_empty_graph_has_no_components(spark):
    assert (
        collect_component_members(
            find_connected_components(spark.range(0).select("id", "id"))
        )
        == []
    )
