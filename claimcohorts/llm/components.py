"""Connected components for graphs of any size, using iterative per-partition contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from claimcohorts.llm.arrays import mix_hash64
from claimcohorts.llm.tasks import ship_package
from claimcohorts.operators.joins import lookup_join
from claimcohorts.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``, identified by a representative node.

    Edges are partitioned evenly regardless of their endpoints, so high-degree nodes cause no skew. Each task
    runs union-find on its own edges. When a node gets different roots in different tasks, those roots are
    connected in a smaller graph, which is solved the same way. Roots are chosen at random so that each level
    is a fraction of the previous one, and every level is materialized to limit recomputation after a failure.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.select("a", "b").distinct(), "links")
    levels = []
    while n_edges := edges.count():
        partitioned = edges.repartition(math.ceil(n_edges / links_per_task))
        local_roots = partitioned.mapInArrow(
            partial(_find_local_roots, len(levels)), "node bigint, root bigint"
        )
        roots = materialize(local_roots, "roots")
        levels.append(
            materialize(
                roots.groupBy("node").agg(F.min("root").alias("component")), "level"
            )
        )
        conflicts = lookup_join(roots, levels[-1], ["node"]).where("root != component")
        edges = materialize(
            conflicts.selectExpr("root AS a", "component AS b").distinct(), "links"
        )
    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = lookup_join(
            level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            merged.select("node", coalesce("merged", "component").alias("component")),
            "components",
        )
    return components


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets containing each pair of indices. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_local_roots(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.zeros((2, 0), np.int64),
        *([batch["a"], batch["b"]] for batch in batches),
    ]
    endpoints = np.concatenate(edges, axis=1).ravel()
    _, first_indices, local_ids = np.unique(
        mix_hash64(endpoints + level), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {
            "node": nodes,
            "root": nodes[union_sets(np.arange(len(nodes)), *local_ids.reshape(2, -1))],
        }
    )
