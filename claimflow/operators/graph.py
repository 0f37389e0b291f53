"""Graph algorithms on DataFrames of edges with a ``source`` and a ``target`` node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null
from claimflow.operators.frames import union_all
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_STEPS_PER_WRITE = 6


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.select(F.inline(F.expr(both_directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its component's minimum node and size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration replaces every
    node with the lowest-hash node among itself and its neighbours. The graph shrinks by a constant
    factor regardless of topology, so even a long chain takes O(log n) iterations.
    """
    remaining_edges = materialize(symmetrise_edges(edges), "edges")
    label_mappings = []
    while True:
        seed = F.lit(len(label_mappings))
        hashed_endpoints = [
            F.struct(
                F.xxhash64(seed, endpoint).alias("hash"), F.col(endpoint).alias("node")
            )
            for endpoint in ("source", "target")
        ]
        candidates = remaining_edges.select(
            "source", F.least(*hashed_endpoints).alias("end")
        )
        representatives = candidates.groupBy("source").agg(
            F.min_by("end.node", "end.hash")
        )
        mapping = materialize(representatives.toDF("node", "label"), "replacements")
        label_mappings.append(mapping)
        contracted_edges = previous_edges = remaining_edges
        for endpoint in ("source", "target"):
            labelled = lookup_join(
                contracted_edges, mapping.toDF(endpoint, "label"), [endpoint], "inner"
            )
            contracted_edges = labelled.drop(endpoint).withColumnRenamed(
                "label", endpoint
            )
        remaining_edges, metrics = materialize_with_metrics(
            contracted_edges.where("source != target").distinct(), "edges"
        )
        release_materialized(previous_edges)
        if not metrics["count"]:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        relabelled = lookup_join(mapping, labels.toDF("label", "later"), ["label"])
        labels = relabelled.select("node", F.coalesce("later", "label").alias("label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"], "inner").drop("label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and the PageRank ``score`` for each ``node``.

    ``edges`` has one row per ordered pair of nodes, with a positive ``weight``. The random walk
    follows an edge with probability ``damping``; otherwise, or at a dangling node, it teleports to
    a random node.

    Every score has a relative error of at most ``tolerance``. The limit is a non-negative linear
    map of each node's teleport mass, and the error is the same map of the last iteration's change.
    So once no score changes by more than a fraction of that mass, the same fraction bounds the
    relative error; normalising the scores to sum to 1 can double it.
    """
    edges = materialize(edges, "edges")
    endpoint_weights = union_all(
        [
            edges.selectExpr("target AS node", "weight AS weight_in"),
            edges.selectExpr("source AS node", "weight AS weight_out"),
        ]
    )
    nodes = endpoint_weights.groupBy("node").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")]
    )
    transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    # Self-loops with a null probability retain every node and its columns across iterations.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "weight_in", "weight_out"
    )
    links = materialize(
        union_all(
            [
                transitions.selectExpr(
                    "source", "target", "weight / weight_out AS chance"
                ),
                self_loops,
            ]
        ),
        "links",
    )

    # Weighted degree is a good initial estimate. Scores are normalised only at the end.
    scores = next_scores = links.where("chance IS NULL").selectExpr(
        "*", "double(weight_in + weight_out) AS score", "double('infinity') AS before"
    )
    metric_exprs = {
        "mass": F.sum("score"),
        "stranded": F.expr("sum(if(weight_out = 0, score, 0))"),
        "change": F.expr("max(abs(score - before))"),
    }
    teleport_mass = 0.0
    while True:
        previous_scores = scores
        scores, metrics = materialize_with_metrics(
            next_scores, "scores", **metric_exprs
        )
        release_materialized(previous_scores)
        if not metrics["count"] or metrics["change"] <= teleport_mass * tolerance / (
            2 + tolerance
        ):
            normalised_score = (F.col("score") / F.lit(metrics["mass"])).alias("score")
            return scores.select(
                F.col("source").alias("node"),
                "weight_in",
                "weight_out",
                normalised_score,
            )
        # Any teleport mass gives the same normalised scores; keeping the total converges fastest.
        teleport_mass = (
            (1 - damping) * metrics["mass"] + damping * metrics["stranded"]
        ) / metrics["count"]
        next_scores = _iterate_page_rank(links, scores, damping, teleport_mass)


def _iterate_page_rank(
    links: DataFrame, scores: DataFrame, damping: float, teleport_mass: float
) -> DataFrame:
    """Run ``_STEPS_PER_WRITE`` iterations, keeping the previous iteration's score in ``before``."""
    target_as_source = F.col("target").alias("source")
    aggregations = [
        (F.expr("sum(coalesce(chance, 0) * score)") * damping + teleport_mass).alias(
            "score"
        ),
        F.expr("max(if(chance IS NULL, score, NULL)) AS before"),
        F.expr("max(weight_in) AS weight_in"),
        F.expr("max(weight_out) AS weight_out"),
    ]
    for _ in range(_STEPS_PER_WRITE):
        scored_links = lookup_join(
            links, scores.select("source", "score"), ["source"], "inner"
        )
        scores = scored_links.groupBy(target_as_source).agg(*aggregations)
    return scores
