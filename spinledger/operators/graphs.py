"""Graph algorithms implemented as iterative joins and aggregations.

Edges have `source`, `target` and, where needed, `weight` columns. Adjacency lists are never collected, and
each iteration is checkpointed with `materialize`, so losing an executor only recomputes the latest iteration.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

log = logging.getLogger(__name__)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `label`, leaving unlabelled nodes unchanged."""
    labelled = null_safe_join(df, labels.toDF(column, "new_label"), [column], "left")
    return labelled.withColumn(column, coalesce("new_label", column)).drop("new_label")


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the component `label` of every `node` that shares an edge with another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the lowest-hash node
    among itself and its neighbours, and the edges are relabelled. The graph shrinks by a constant factor each
    time, so even a long chain needs only a logarithmic number of iterations.
    """
    not_self_loop = col("source") != col("target")
    edges = materialize(edges.select("source", "target").filter(not_self_loop))
    mappings = []
    while not edges.isEmpty():
        seed = lit(len(mappings))
        hashed = [
            struct(xxhash64(seed, column), col(column).alias("node"))
            for column in edges.columns
        ]
        endpoints = edges.select(
            explode(array("source", "target")).alias("node"),
            least(*hashed).alias("lesser"),
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lesser")["node"].alias("label"))
            )
        )
        edges = materialize(
            _relabel(_relabel(edges, "source", mappings[-1]), "target", mappings[-1])
            .filter(not_self_loop)
            .distinct()
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    materialize: Materializer,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each non-null `node`, redistributing dangling nodes' scores evenly.

    A score is the node's inflow along edges plus a base shared by all nodes. Scores sum to 1, so the base is
    one scalar per iteration: a uniform share of the mass that was not propagated along an edge.
    """
    nodes = materialize(nodes)
    edges = materialize(edges)
    uniform_share = 1 / max(nodes.count(), 1)

    def compute_score(inflows: DataFrame) -> Column:
        return (
            zeroifnull("inflow")
            + inflows.agg((1 - zeroifnull(F.sum("inflow"))) * uniform_share).scalar()
        )

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    share = (damping * col("weight") / col("leaving")).alias("share")
    transitions = materialize(
        null_safe_join(edges, out_weights, ["source"]).select(
            col("source").alias("node"), "target", share
        )
    )
    # Cache the edges partitioned by the join key so that the join only needs to shuffle the inflows.
    transitions = transitions.repartition("node").persist()
    inflows = nodes.withColumn("inflow", lit(0.0)).limit(0)
    try:
        for _ in range(iterations):
            scored_edges = transitions.join(
                inflows.hint("shuffle_hash"), "node", "left"
            ).withColumn("score", compute_score(inflows))
            total_inflow = F.sum(col("share") * col("score")).alias("inflow")
            inflows = materialize(
                scored_edges.groupBy(col("target").alias("node")).agg(total_inflow)
            )
    finally:
        transitions.unpersist()
    return nodes.join(inflows, "node", "left").select(
        "node", compute_score(inflows).alias("score")
    )


def communities(
    edges: DataFrame,
    materialize: Materializer,
    max_iterations: int = 30,
    convergence_threshold: float = 0.995,
) -> DataFrame:
    """Return the community `label` of each `node`. Edges must have integer weights and appear in both directions.

    Uses modularity-based label propagation (Barber and Clark, 2009): each node joins the neighbouring community
    with the highest modularity gain. Each iteration skips a fifth of the nodes, chosen by hash, to prevent
    neighbours from oscillating. Stops once the nodes already in their best community hold at least the fraction
    `convergence_threshold` of the total weight, or with a warning after `max_iterations`.
    Sums are exact and ties are broken by label, so the result is deterministic.
    """
    edges = materialize(edges)
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = materialize(degrees.withColumn("label", xxhash64("node")))
    total_weight = assignments.agg(F.sum("degree")).first()[0]
    for iteration in range(max_iterations if total_weight else 0):
        best_communities = _find_best_communities(
            edges, assignments.select("node", "degree", "label"), total_weight
        )
        is_skipped = pmod(xxhash64(lit(iteration), "node"), lit(5)) == 0
        label = when(is_skipped, col("own")).otherwise(col("best"))
        assignments = materialize(best_communities.withColumn("label", label))
        stable_weight = (
            assignments.filter(col("own") == col("best"))
            .agg(F.sum("degree"))
            .first()[0]
            or 0
        )
        if stable_weight >= convergence_threshold * total_weight:
            log.info("the groups settled after %d sweeps", iteration + 1)
            break
        if iteration + 1 == max_iterations:
            unstable_pct = 100 - 100 * stable_weight / total_weight
            log.warning(
                "after %d sweeps, nodes with %.1f%% of the weight still want to move",
                max_iterations,
                unstable_pct,
            )
    return assignments.select("node", "label")


def _find_best_communities(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current community (`own`) and the `best` current or neighbouring one by modularity gain."""
    volumes = assignments.groupBy("label").agg(F.sum("degree").alias("volume"))
    candidates = (
        null_safe_join(
            edges, assignments.select(col("node").alias("target"), "label"), ["target"]
        )
        .select(col("source").alias("node"), "label", "weight")
        .union(assignments.select("node", "label", lit(0)))
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("label") == col("own")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    modularity_gain = col("weight") - col("degree") * (
        volume_without_node / total_weight
    )
    return (
        null_safe_join(
            null_safe_join(candidates, volumes, ["label"]),
            assignments.withColumnRenamed("label", "own"),
            ["node"],
        )
        .groupBy("node", "degree", "own")
        .agg(F.max(struct(modularity_gain, is_current, "label"))["label"].alias("best"))
    )
