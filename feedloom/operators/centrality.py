"""PageRank on an undirected, weighted graph, with a guaranteed relative error bound."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import prepare_join
from feedloom.operators.sizing import SizedDataFrame, check_materialized_size
from feedloom.scratch import materialize

DAMPING = 0.85

_FIRST_STEPS, _FURTHER_STEPS = 18, 3
_STEPS_PER_CHECKPOINT = 3


def pagerank(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute `node`, `neighbours`, `link_weight` and `score` from edges (`one`, `other`, `weight`), each listed once.

    Scores average 1, and each has a relative error of at most `tolerance`. Each step is one join of the edges to the
    scores and one aggregation; both spread the edges of a high-degree node over many tasks.
    """
    both_directions = F.array(
        F.struct(F.col("one").alias("node"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("node"), F.col("one").alias("neighbour")),
    )
    directed_edges = materialize(
        edges.select(F.inline(both_directions), "weight"), "edges"
    )
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("link_weight")
    )
    nodes = check_materialized_size(
        materialize(
            degrees.withColumn("node_no", F.monotonically_increasing_id()), "nodes"
        )
    )
    join_transitions = prepare_join(
        materialize(_transition_probabilities(directed_edges, nodes), "shares"),
        nodes,
        ["node_no"],
    )

    initial_score = (
        1
        - DAMPING
        + DAMPING * F.col("link_weight") / nodes.rows.agg(F.avg("link_weight")).scalar()
    )
    scores = nodes.rows.select("node_no", initial_score.alias("score"))
    num_steps = _FIRST_STEPS
    while True:
        scores = _run_relaxation_steps(scores, _stretches(num_steps), join_transitions)
        score_pairs = scores.withColumnRenamed("score", "earlier_score").join(
            _run_relaxation_steps(scores, [1.0], join_transitions), "node_no"
        )
        ranks = materialize(nodes.rows.join(score_pairs, "node_no"), "ranks")
        if _has_converged(ranks, tolerance):
            return ranks.drop("node_no", "earlier_score")
        num_steps = _FURTHER_STEPS


def _transition_probabilities(edges: DataFrame, nodes: SizedDataFrame) -> DataFrame:
    """Return the transition probability (`share`) from each `node_no` to each `receiver`, plus null-share self-loops."""
    receivers = nodes.rows.select(
        F.col("node").alias("neighbour"), F.col("node_no").alias("receiver")
    )
    with_receiver = prepare_join(edges, nodes, ["neighbour"])(receivers)
    probability = (F.col("weight") / F.col("link_weight")).alias("share")
    transitions = prepare_join(with_receiver, nodes, ["node"])(nodes.rows).select(
        "node_no", "receiver", probability
    )
    return transitions.unionByName(
        nodes.rows.selectExpr("node_no", "node_no AS receiver"),
        allowMissingColumns=True,
    )


def _stretches(num_steps: int) -> list[float]:
    """Return the relaxation factors that minimize the error after `num_steps` steps.

    The graph is undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies.
    Plain power iteration would take more than twice as many steps.
    """
    return [
        1 / (1 + DAMPING * math.cos(math.pi * (step + 0.5) / num_steps))
        for step in range(num_steps)
    ]


def _run_relaxation_steps(
    scores: DataFrame,
    factors: Sequence[float],
    join_transitions: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run one PageRank step per relaxation factor, scaling the change in scores by that factor."""
    # Looking up the factor by a column gives every step the same generated code, so it is compiled only once.
    factor = F.get(F.lit(list(factors)), "step")
    score = F.col("score")
    neighbour_contrib = factor * DAMPING * F.col("share") * score
    self_loop_contrib = (1 - factor) * score + factor * (1 - DAMPING)
    aggregations = F.sum(F.coalesce(neighbour_contrib, self_loop_contrib)).alias(
        "score"
    ), (F.max("step") + 1).alias("step")
    scores = scores.withColumn("step", F.lit(0))
    for step in range(1, len(factors) + 1):
        scores = (
            join_transitions(scores)
            .groupBy(F.col("receiver").alias("node_no"))
            .agg(*aggregations)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores.drop("step")


def _has_converged(ranks: DataFrame, tolerance: float) -> bool:
    """Check whether every score is within the relative `tolerance` of its limit.

    If an unscaled step changed each score by at most (1 - DAMPING) * (a + b * link_weight), its error is at most
    a * true score + b * link_weight. Each of the two terms is given half of the tolerance.
    """
    half_tolerance = tolerance / (2 + tolerance)
    min_score_per_weight = ranks.agg(
        F.min(F.abs("score") / F.col("link_weight"))
    ).scalar()
    max_delta = (
        (1 - DAMPING)
        * half_tolerance
        * (1 + min_score_per_weight * F.col("link_weight"))
    )
    return ranks.filter(
        F.abs(F.col("score") - F.col("earlier_score")) > max_delta
    ).isEmpty()
