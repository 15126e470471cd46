"""Iterative graph algorithms on edge lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import null_safe_join, repeated_join
from reeltally.sources.workspace import materialize

_STEPS_PER_CHECKPOINT = 5
_DANGLING_POOL_ID = "pool"


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``in_weight``, ``out_weight`` and PageRank ``score`` after ``num_iterations``.

    ``edges`` has one ``source, target, weight`` row per edge. Dangling nodes (those with no outgoing edges)
    distribute their score evenly over all nodes. Their total is tracked in a virtual *pool* node, so each
    iteration is one join and one aggregation, with nothing collected to the driver.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight")
    )
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    nodes = materialize(
        nodes.join(incoming, "node", "left").join(outgoing, "node", "left").fillna(0)
    )
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("out_weight") == 0)
    ).first()
    uniform_score = F.when(F.col("id") == _DANGLING_POOL_ID, num_dangling).otherwise(
        1
    ) / max(num_nodes, 1)

    pool = nodes.sparkSession.range(1).select(F.lit(_DANGLING_POOL_ID))
    scores = (
        nodes.select(_prefixed_node_id("node").alias("id"))
        .union(pool)
        .withColumn("score", uniform_score)
    )
    transitions = materialize(
        _build_transitions(nodes, edges).union(
            scores.select(F.lit(_DANGLING_POOL_ID), "id", "score")
        )
    )
    contribution_cols = [
        F.col("receiver").alias("id"),
        (F.col("score") * F.col("share")).alias("passed"),
    ]
    updated_score = ((1 - damping) * uniform_score + damping * F.sum("passed")).alias(
        "score"
    )

    with repeated_join(transitions, "id") as join_transitions:
        for iteration in range(1, num_iterations + 1):
            scores = (
                join_transitions(scores)
                .select(contribution_cols)
                .groupBy("id")
                .agg(updated_score)
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
                scores = materialize(scores)
    return nodes.join(scores, _prefixed_node_id("node") == F.col("id")).drop("id")


def _prefixed_node_id(node_col: str) -> Column:
    """Prefix a node ID so that it cannot collide with the pool node's ID."""
    return F.concat(F.lit("+"), node_col)


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from ``id`` to ``receiver``.

    Edges into dangling nodes also feed the pool node.
    """
    sources = nodes.select(F.col("node").alias("source"), "out_weight")
    targets = nodes.select(
        F.col("node").alias("target"), (F.col("out_weight") == 0).alias("dead_end")
    )
    receivers = F.array_compact(
        F.array(
            _prefixed_node_id("target"), F.when(F.col("dead_end"), _DANGLING_POOL_ID)
        )
    )
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            _prefixed_node_id("source").alias("id"),
            F.explode(receivers).alias("receiver"),
            (F.col("weight") / F.col("out_weight")).alias("share"),
        )
    )


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root`` by following ``parent`` pointers.

    Every chain must end in a self-loop or a two-node cycle, in which case the smaller node is the root. Pointer
    jumping doubles the distance covered per iteration, so the iteration count is logarithmic in chain length.
    """

    def with_grandparents(df: DataFrame) -> DataFrame:
        parents = df.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        return null_safe_join(df, parents, ["parent"])

    node = F.col("node")
    parent = F.col("parent")
    grandparent = F.col("grandparent")
    initial_parent = F.when(grandparent == node, F.least(node, parent)).otherwise(
        grandparent
    )
    pointers = materialize(
        with_grandparents(materialize(pointers)).select(
            node, initial_parent.alias("parent")
        )
    )
    while True:
        jump_cols = [
            node,
            grandparent.alias("parent"),
            (grandparent != parent).alias("moved"),
        ]
        pointers = materialize(with_grandparents(pointers).select(jump_cols))
        if pointers.filter("moved").isEmpty():
            return pointers.select(node, parent.alias("root"))
