"""Connected components using join-based union-find, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanscope.functions.sql import named_columns
from loanscope.llm.frames import (
    broadcast_if_small,
    num_partitions_for,
    aggregate_by_key,
)
from loanscope.llm.scratch import ScratchDir

_EDGES_PER_FILE = 500_000


def _union_and_compress(edges: DataFrame) -> DataFrame:
    """Run one union-find iteration on edges directed from a ``node`` to a smaller ``target``.

    A node's parent is its smallest target. The parent edge is redirected to the grandparent (path
    halving). Every other edge is replaced by one between its endpoints' parents (union).
    """
    parents = aggregate_by_key(edges, "node", parent="min(target)")
    target_parents = parents.selectExpr("node AS target", "parent AS above")
    return (
        edges.join(parents, "node")
        .join(target_parents, "target", "left")
        .selectExpr(
            "IF(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target != parent OR above IS NOT NULL AS moved",
        )
        .filter("a != b")
        .groupBy(*named_columns(node="greatest(a, b)", target="least(a, b)"))
        .agg(*named_columns(moved="max(moved)"))
    )


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node in the component.

    ``pairs`` is a materialised edge list with columns ``a`` and ``b``. The smallest node itself has
    no output row. The edge count never grows, and the number of iterations is logarithmic in the
    longest path. To limit skew, the edges of a high-degree node are aggregated before the shuffle
    and split across tasks in joins.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS target"
    )
    num_files = num_partitions_for(pairs.count(), _EDGES_PER_FILE)
    while True:
        edges = scratch.store(_union_and_compress(edges).coalesce(num_files))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "target AS component")


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return rows.join(broadcast_if_small(components), "node", "left").selectExpr(
        *rows.columns, "coalesce(component, node) AS component"
    )
