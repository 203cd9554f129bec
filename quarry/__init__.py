"""quarry: catalogue, graph, text and model analytics as Spark DataFrame jobs.

Every public function either builds a Column expression or takes DataFrames and returns an
unevaluated DataFrame, so Catalyst plans the whole job; iterative operators (rank scores,
breadth-first search, tree growth) drive a short loop of distributed joins and aggregations
from the Spark driver and cut lineage with reliable checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
