"""Join-based connected components for graphs with 64-bit node ids. No component has to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from frostline.sources.storage import materialize


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map an adjacency list (``node``, ``neighbours``) to (``node``, ``root``), the root being the component's min id.

    Root nodes are omitted from the output. Each task first reduces its edges to a spanning forest. In each iteration,
    every node then takes its smallest neighbour as its parent, parent edges are redirected to grandparents (pointer
    jumping), and other edges move to their endpoints' parents. The iteration count is logarithmic in the length of
    the longest path. Each iteration is materialized to shared storage, which truncates lineage and limits
    recomputation after an executor loss to one step.
    """
    edges = materialize(
        adjacency.select("node", "neighbours").mapInArrow(
            _build_spanning_forests, "high long, low long"
        )
    )
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        # The parents are materialized, so adaptive query execution can split a skewed root's edges across tasks.
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "low")
        is_changed = ~is_parent_edge | F.col("above").isNotNull()
        observation = Observation()
        edges = materialize(
            edges_with_parents.where(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(F.max(is_changed).alias("moved"))
            .observe(observation, F.count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get.get("moved"):
            return edges.toDF("node", "root")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["neighbours"]
        endpoints = [
            batch["node"].take(pc.list_parent_indices(neighbours)).to_numpy(),
            neighbours.flatten().to_numpy(),
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[_find_local_roots(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch(
            {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
        )


def _find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
