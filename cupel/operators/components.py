"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length. Before each iteration, every task also contracts the
edges in its own partition. Local contraction is more effective on larger partitions, so the
partition count scales with the edge count.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cupel.functions.expressions import aliased_columns
from cupel.operators.joins import salted_lookup_join
from cupel.sources.scratch import materialize

# Maximum number of edges a task buffers in memory at a time.
LINKS_PER_CONTRACTION = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own. `edges` is read twice.
    """
    src, dst = edges.columns
    links = edges.where(f"{src} <> {dst}").select(
        *aliased_columns(node=f"greatest({src}, {dst})", root=f"least({src}, {dst})")
    )
    num_links = links.count()
    while True:
        coalesced_df = links.distinct().coalesce(num_links // LINKS_PER_CONTRACTION + 1)
        links = materialize(_contract_in_tasks(coalesced_df), "components")
        if _has_converged(links):
            return links
        # Neither step adds edges, so this count is an upper bound for the next iteration.
        num_links = links.count()
        links = _small_star(_large_star(links), sample_from=links)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours_df = (
        links.groupBy("node")
        .agg(*aliased_columns(lowest="min(root)"))
        .toDF("root", "lowest")
    )
    joined_df = salted_lookup_join(
        links, min_neighbours_df, ["root"], spread_by=["node"]
    )
    return joined_df.select(
        "node", *aliased_columns(root="coalesce(lowest, root)")
    ).distinct()


def _small_star(links: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = links.groupBy("node").agg(*aliased_columns(lowest="min(root)"))
    joined_df = salted_lookup_join(
        links, min_neighbours_df, ["node"], spread_by=["root"], sample_from=sample_from
    )
    return joined_df.select(
        *aliased_columns(node="IF(root = lowest, node, root)", root="lowest")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_node)"
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        *aliased_columns(roots="count_if(is_node)", links="count(*)")
    )
    return degrees_df.where("roots > 0 AND links > 1").isEmpty()


def _contract_in_tasks(links: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity."""
    max_links = LINKS_PER_CONTRACTION

    def contract_to_stars(batches: list[pd.DataFrame]) -> pd.DataFrame:
        codes, node_ids = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
        edges = codes.reshape(-1, 2)
        parent = np.arange(len(node_ids))
        # Union-find: attach each edge's larger endpoint to the smaller, then compress paths.
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            edges = parent[edges]
        leaves = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pd.DataFrame(
            {"node": node_ids[leaves], "root": node_ids[parent[leaves]]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_links:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    return links.mapInPandas(contract_partition, links.schema)
