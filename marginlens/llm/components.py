"""Connected components of a graph with 64-bit node ids, using randomized contraction (Boegeholz et al., 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginlens.operators.frames import aggregate
from marginlens.operators.lookup import lookup
from marginlens.sources.scratch import stage_as_parquet

MAX_LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Return a materialized table mapping each ``node`` in the edges ``(a, b)`` to its component's ``root``.

    Each node is merged into the first of itself and its neighbours in a random ordering, which shrinks any graph by a
    constant factor on average. This repeats until at most ``MAX_LINKS_PER_TASK`` edges remain.
    """
    links = stage_as_parquet(
        links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .filter("a < b")
        .distinct()
    )
    if links.count() <= MAX_LINKS_PER_TASK:
        return stage_as_parquet(
            links.groupBy(lit("all")).applyInArrow(_roots_table, "node long, root long")
        )

    endpoints = links.selectExpr("a", "b", "explode(array(a, b)) AS node")
    parent_expr = f"min(least({', '.join(f'struct(xxhash64({col}, {seed}) AS draw, {col} AS id)' for col in 'ab')})).id"
    parents = stage_as_parquet(aggregate(endpoints, ["node"], parent=parent_expr))
    for col, other_col in ("ab", "ba"):
        joined = lookup(
            links, parents.withColumnRenamed("node", col), col, spread_by=other_col
        )
        links = joined.selectExpr(other_col, f"parent AS {col}")
    roots = connected_components(links, seed + 1).withColumnRenamed("node", "parent")
    merged = lookup(parents, roots, "parent", spread_by="node")
    return stage_as_parquet(merged.selectExpr("node", "coalesce(root, parent) AS root"))


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, edges = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _roots_table(links: pa.Table) -> pa.Table:
    return pa.table(
        list(local_connected_components(links["a"].to_numpy(), links["b"].to_numpy())),
        ["node", "root"],
    )
