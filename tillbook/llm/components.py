"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.llm.shuffles import Materializer


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's leader: the node or neighbour that ranks first in this step's pseudo-random order."""
    leader = when(
        xxhash64(lit(step), "a") < xxhash64(lit(step), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), leader.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(step), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its component's ``leader``, given materialized ``edges`` between integers ``a`` and ``b``.

    Each step merges every node into its leader and is expected to remove at least a quarter of the nodes, so long
    chains converge in a logarithmic number of steps. Adjacency lists are never collected: high-degree nodes are
    reduced by partial aggregation, and the joins are plain equi-joins whose skew adaptive query execution can handle.
    """
    leaders_by_step = []
    for step in itertools.count():
        leaders_by_step.append(materialize(_select_leaders(edges, step)))
        edges = materialize(_contract_edges(edges, leaders_by_step[-1]))
        if edges.isEmpty():
            break
    resolved = leaders_by_step.pop()
    for leaders in reversed(leaders_by_step):
        roots = resolved.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        resolved = leaders.join(roots, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return resolved
