"""Iteratively propagate numeric node values along the edges of a graph."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from handmill.functions.columns import is_in
from handmill.operators.slicing import rows_per_slice
from handmill.storage.scratch import materialize

# Iterations between checkpoints to shared storage, which limit recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5


class Graph:
    """A directed graph stored as an edge list with `source`, `target` and optional extra columns.

    To avoid skew, the edges of a hub (a high-degree node) are salted into buckets and its value is
    replicated to each bucket. Without hubs, an iteration that sums by target needs one shuffle.
    """

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        self._hub_parts = _count_hub_parts(self.edges)

    def send(self, node_values: DataFrame) -> DataFrame:
        """Return the edges with `source_value` joined from `node_values` (columns: node, value)."""
        return self._with_source_value(self.edges, node_values)

    def exchange(self, node_values: DataFrame) -> DataFrame:
        """Return the edges with both `source_value` and `target_value`.

        A node's value reaches its incoming edges through a self-loop instead of a second join,
        because referencing `node_values` twice would double the plan size on every iteration.
        """
        partition_by = "target, target_part" if self._hub_parts else "target"
        target_value = (
            f"max(if(is_loop, source_value, NULL)) OVER (PARTITION BY {partition_by})"
        )
        return (
            self._with_source_value(self._edges_and_loops, node_values)
            .selectExpr("*", f"{target_value} AS target_value")
            .where("NOT is_loop")
            .drop("is_loop", "target_part")
        )

    @cached_property
    def _edges_and_loops(self) -> DataFrame:
        edges = self.edges.selectExpr(
            "*", "false AS is_loop", f"{self._part('target', 'source')} AS target_part"
        )
        loops = edges.selectExpr(
            "target AS source", "target", "true AS is_loop", "target_part"
        )
        return materialize(
            edges.unionByName(loops.distinct(), allowMissingColumns=True)
        )

    def _with_source_value(self, edges: DataFrame, node_values: DataFrame) -> DataFrame:
        sources = node_values.selectExpr("node AS source", "value AS source_value")
        if not self._hub_parts:
            return edges.join(sources, "source")
        replicas = sources.selectExpr(
            "*", f"explode(sequence(0, {self._parts('source')} - 1)) AS part"
        )
        salted_edges = edges.selectExpr(
            "*", f"{self._part('source', 'target')} AS part"
        )
        return salted_edges.join(replicas, ["source", "part"]).drop("part")

    def _parts(self, node: str) -> str:
        if not self._hub_parts:
            return "1"
        entries = ", ".join(
            f"{hub}L, {buckets}" for hub, buckets in self._hub_parts.items()
        )
        return f"if({is_in(node, self._hub_parts)}, map({entries})[{node}], 1)"

    def _part(self, node: str, neighbour: str) -> str:
        return f"int(pmod(xxhash64({neighbour}), {self._parts(node)}))"


def _count_hub_parts(edges: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets per high-degree node. There are few enough to collect."""
    threshold = 2 * rows_per_slice(edges.sparkSession, edges.count())
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    hubs = degrees.where(f"count > {threshold}").selectExpr(
        "node", f"int(count / {threshold}) + 1"
    )
    return dict(hubs.collect())


def iterate(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step` repeatedly, checkpointing periodically to truncate the plan and lineage."""
    for iteration in range(1, iterations + 1):
        df = step(df)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            df = materialize(df)
    return df
