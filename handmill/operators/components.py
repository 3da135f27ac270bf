"""Connected components by iterative graph contraction, for graphs of any diameter.

Each task contracts the components within its own partition. A node seen by multiple tasks links
their local roots, and those edges form the much smaller graph for the next pass. Edges are range
partitioned, so a high-degree node's edges are split across tasks while paths of nearby IDs contract
in one pass. The first pass uses all shuffle partitions; later passes scale down with the edge count.
"""

import math
from functools import partial

from pyspark.sql import DataFrame

from handmill.functions.columns import named_exprs
from handmill.operators.local_components import collapse_chunks
from handmill.operators.salting import salted_join
from handmill.session import get_shuffle_partitions
from handmill.storage.scratch import materialize

_CHUNK_EDGES = 2_000_000
# Target partition size. Tasks with too few edges barely contract the graph, causing extra passes.
_EDGES_PER_TASK = 100_000


def label_components(edges: DataFrame, chunk_edges: int = _CHUNK_EDGES) -> DataFrame:
    """Label each linked `node` of the undirected edges (a, b) with a `component`, a member node's ID.

    Each task holds at most about `chunk_edges` edges in memory at a time.
    """
    labels_by_pass = []
    remaining_edges = _normalise_edges(edges).repartitionByRange("a", "b")
    while True:
        # Sort so that chunks are deterministic and a retried task finds the same roots.
        sorted_edges = remaining_edges.sortWithinPartitions("a", "b")
        local_roots = sorted_edges.mapInArrow(
            partial(collapse_chunks, len(labels_by_pass), chunk_edges),
            "node bigint, root bigint, priority bigint",
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                *named_exprs(
                    component="min_by(root, priority)", roots="collect_set(root)"
                )
            )
        )
        labels_by_pass.append(roots.select("node", "component"))
        root_edges = _normalise_edges(
            roots.selectExpr("component AS a", "explode(roots) AS b")
        )
        num_tasks = math.ceil(root_edges.count() / min(chunk_edges, _EDGES_PER_TASK))
        if not num_tasks:
            break
        remaining_edges = _range_partition(root_edges, num_tasks)

    labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        component_mapping = labels.toDF("component", "merged")
        labels = salted_join(
            pass_labels, component_mapping, ["component"], ["node"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _range_partition(edges: DataFrame, max_partitions: int) -> DataFrame:
    """Split edges into at most `max_partitions` ranges. A single range skips sampling and shuffling."""
    num_partitions = min(max_partitions, get_shuffle_partitions(edges.sparkSession))
    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())
