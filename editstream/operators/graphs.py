"""Graph algorithms built on joins and aggregations.

Intermediate results are checkpointed to the shared directory to truncate lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from editstream.operators.skew import salted_join
from editstream.session import cached, materialize

# Minimum edges that justify a separate task, and maximum edges of one node per salted join key.
EDGES_PER_TASK = 10_000
EDGES_PER_SALT_BUCKET = 250_000

CHECKPOINT_INTERVAL = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` linked to another by an undirected edge.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours,
    then drops the `source`-`target` edges that became self-loops. Reseeding the hash each time
    shrinks any graph, including long chains, by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = materialize(_canonicalize_edges(edges, "source", "target"))
    label_history = []
    while not edges.isEmpty():
        labels = materialize(_find_min_hash_neighbors(edges, seed=len(label_history)))
        label_history.append(labels)
        relabelled = edges
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            endpoint_labels = labels.toDF(endpoint, f"new_{endpoint}")
            relabelled = salted_join(
                relabelled,
                endpoint_labels,
                [endpoint],
                salt=other_endpoint,
                sampled=edges,
            )
        edges = materialize(_canonicalize_edges(relabelled, "new_source", "new_target"))
    components = edges.toDF("node", "component").limit(0)
    for labels in reversed(label_history):
        final_labels = components.toDF("component", "_final")
        components = labels.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    """Deduplicate the undirected edges between `endpoint_cols` and drop self-loops."""
    ordered = edges.select(
        least(*endpoint_cols).alias("source"), greatest(*endpoint_cols).alias("target")
    )
    return ordered.filter(col("source") != col("target")).distinct()


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        when(source_hash <= target_hash, col("source"))
        .otherwise(col("target"))
        .alias("offer"),
        least(source_hash, target_hash).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", "priority").alias("component")
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute PageRank over distinct, weighted `source`-`target` edges, normalised to a mean of 1.

    Returns `node`, `weight_in`, `weight_out` and `score`. Dangling nodes (no outgoing edges)
    distribute their score evenly across all nodes. Since that only scales the solution, their
    contributions are dropped during iteration and the result is rescaled once at the end.
    """
    edges = materialize(edges)
    weight = col("weight")
    endpoints = edges.select(
        weight, posexplode(array("source", "target")).alias("end", "node")
    )
    is_outgoing = col("end") == 0
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum(when(is_outgoing, 0).otherwise(weight)).alias("weight_in"),
            F.sum(when(is_outgoing, weight).otherwise(0)).alias("weight_out"),
            count_if(is_outgoing).alias("edges_out"),
            (floor(count_if(is_outgoing) / lane_edges) + 1).alias("lanes"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    edge_count, max_salt_buckets = nodes.agg(F.sum("edges_out"), F.max("lanes")).first()
    transitions = materialize(
        _normalize_edge_weights(edges, nodes),
        _create_iteration_session(edges.sparkSession, edge_count or 0),
    )
    join_keys = ["id"] if max_salt_buckets == 1 else ["id", "lane"]
    raw_scores = _iterate_page_rank(transitions, join_keys, damping, tolerance)
    scored = nodes.join(raw_scores.select("id", "score"), "id", "left").fillna(
        {"score": 1.0}
    )
    mean_score = scored.agg(avg("score")).scalar()
    return scored.select(
        "node", "weight_in", "weight_out", (col("score") / mean_score).alias("score")
    )


def _create_iteration_session(spark: SparkSession, edge_count: int) -> SparkSession:
    """Create a session with AQE disabled and a fixed shuffle partition count sized to the graph.

    This lets the edges be partitioned once, so each iteration shuffles only the scores.
    """
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        edge_count // EDGES_PER_TASK + 1,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map edges to node ids and divide each weight by the source's total outgoing weight.

    Edges from high-degree nodes are spread across salt buckets (`lane`).
    """
    sources = nodes.select(col("node").alias("source"), "id", "weight_out", "lanes")
    targets = nodes.select("node", "id", "lanes").toDF(
        "target", "target_id", "target_lanes"
    )
    with_sources = salted_join(edges, sources, ["source"], salt="target")
    return salted_join(
        with_sources, targets, ["target"], salt="source", sampled=edges
    ).select(
        "id",
        pmod(xxhash64("target_id"), "lanes").alias("lane"),
        "target_id",
        "target_lanes",
        (col("weight") / col("weight_out")).alias("share"),
    )


def _iterate_page_rank(
    transitions: DataFrame, join_keys: list[str], damping: float, tolerance: float
) -> DataFrame:
    """Iterate `score = 1 + damping * incoming_score` until convergence.

    Nodes with no incoming edges are omitted and have an implicit score of 1.
    """

    def update_scores(scores: DataFrame) -> DataFrame:
        if "lane" in join_keys:
            scores = scores.withColumn(
                "lane", explode(sequence(lit(0), col("lanes") - 1))
            )
        return sum_contributions(
            transitions.join(scores.hint("merge"), join_keys, "left")
        )

    def sum_contributions(contributions: DataFrame) -> DataFrame:
        incoming_score = F.sum(col("share") * coalesce("score", lit(1.0)))
        return contributions.groupBy(col("target_id").alias("id")).agg(
            F.max("target_lanes").alias("lanes"),
            (1 + damping * incoming_score).alias("score"),
        )

    # Changes decay by `damping` per iteration, so the geometric series gives the remaining error
    # as a multiple of the last change.
    decay = damping**CHECKPOINT_INTERVAL
    error_factor = decay / (1 - decay)
    with cached(
        transitions.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as transitions:
        scores = materialize(
            sum_contributions(transitions.withColumn("score", lit(1.0)))
        )
        while True:
            previous_scores = scores.select("id", col("score").alias("before"))
            for _ in range(CHECKPOINT_INTERVAL):
                scores = update_scores(scores)
            scores = materialize(scores)
            max_change = F.max(1 - col("before") / col("score"))
            if (
                scores.join(previous_scores, "id").agg(max_change).first()[0] or 0
            ) * error_factor < tolerance / 2:
                return scores
