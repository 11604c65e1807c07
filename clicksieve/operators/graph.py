"""Iterative graph algorithms on edge tables with `source`, `target` and, if needed, `weight`.

Adjacency lists are never collected. Node values are attached to edges with salted joins and
aggregated back per node, and lineage is truncated by writing to the shared scratch directory.
"""

import itertools
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import HotKeys, estimate_task_count
from clicksieve.scratch import cached, materialize
from clicksieve.session import create_isolated_session

# Fraction of nodes that may change community per iteration. If all did, pairs would just swap.
_MOVE_FRACTION = 0.75

# Links per task: fewer do not justify the task overhead, and more make its hash tables too large.
_MIN_TASK_LINKS, _MAX_TASK_LINKS = 2**15, 2**19


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with weights summed and self-loops removed."""
    forward = edges.filter(col("source") != col("target"))
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    bidirectional = forward.select(inline(directions), "weight")
    return bidirectional.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten even
    long chains in a number of passes that is polylogarithmic in their length.
    """
    node, parent = col("node"), col("parent")
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    links = materialize(links.filter(node != parent).distinct(), "links")
    while not _is_star_forest(links):
        # Large star: repoint each link to the smallest parent of its parent.
        grandparents = _min_parents(links).withColumnRenamed("node", "parent")
        large_star = join_lookup(links, grandparents, ["parent"], "left")
        large_star = large_star.select(
            node, coalesce("smallest", parent).alias("parent")
        )
        links = materialize(large_star.distinct(), "links")
        # Small star: link each node and its other parents to its smallest parent.
        small_star = join_lookup(links, _min_parents(links), ["node"]).select(
            when(parent == col("smallest"), node).otherwise(parent).alias("node"),
            col("smallest").alias("parent"),
        )
        links = materialize(small_star.distinct(), "links")
    return links.select(node, parent.alias("root"))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one link, meaning all parents are roots."""
    endpoints = links.select(posexplode(array("node", "parent")).alias("role", "end"))
    roles = endpoints.groupBy("end").agg(
        F.min("role").alias("role"), count("*").alias("links")
    )
    return roles.filter((col("role") == 0) & (col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_job: int = 8,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`; dangling nodes teleport uniformly.

    Scores are proportional to the fixed point of `rank = 1 + damping * inflow`, which needs no
    global sum for teleportation, so several steps run as one Spark job with one shuffle each.
    Between jobs the ranks are rescaled to the total that the fixed point must have, which removes
    the slowest-decaying error component. Iteration stops when the L1 change of a step is less
    than `tolerance` times the total rank.
    """
    graph = materialize(_transition_edges(nodes, edges, damping), "graph")
    hot_keys = HotKeys.measure(graph, ["source"])
    num_partitions = estimate_task_count(graph)
    graph = with_fixed_shuffle_partitions(graph, num_partitions)
    salted_edges = hot_keys.scatter(graph).repartition(
        num_partitions, *hot_keys.join_keys
    )
    ranks = graph.filter(col("jump").isNotNull()).select(
        "source", lit(1.0).alias("rank")
    )
    rank = col("rank")

    max_steps = 4 * math.log(tolerance) / math.log(damping)
    with cached(salted_edges):
        for _ in range(math.ceil(max_steps / steps_per_job)):
            for _ in range(steps_per_job):
                ranks = _rank_step(salted_edges, hot_keys, ranks)
            ranks = materialize(ranks, "ranks")
            num_nodes, total, residual, teleport_mass = ranks.agg(
                count("*"),
                F.sum(rank),
                F.sum(F.abs(rank - col("last_rank"))),
                F.sum(rank * col("jump")),
            ).first()
            if not num_nodes or residual < tolerance * total:
                ranks = rebind_to_session(ranks, nodes.sparkSession)
                return ranks.select(
                    col("source").alias("node"), (rank / total).alias("score")
                )
            ranks = ranks.select(
                "source", (rank * (num_nodes / teleport_mass)).alias("rank")
            )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def with_fixed_shuffle_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind a materialized DataFrame to a session with a fixed shuffle partition count.

    Cached edges avoid a reshuffle only if every step partitions the node values the same way.
    """
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return rebind_to_session(df, create_isolated_session(df.sparkSession, conf))


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a materialized DataFrame's Parquet files in another session."""
    directories = {file.rpartition("/")[0] for file in df.inputFiles()}
    return spark.read.schema(df.schema).parquet(*map(unquote, directories))


def _transition_edges(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge with the `share` of its source's rank it carries, plus a self-loop per node.

    A self-loop has no `share`; its `jump` is the node's teleport probability. It retains nodes
    with no incoming edges and makes each node's previous rank available without a second join.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    teleport_prob = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    self_loops = nodes.toDF("source").join(out_weights, "source", "left")
    self_loops = self_loops.select(
        "source", col("source").alias("target"), teleport_prob.alias("jump")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _rank_step(
    transitions: DataFrame, hot_keys: HotKeys, ranks: DataFrame
) -> DataFrame:
    replicated_ranks = hot_keys.replicate(ranks.select("source", "rank")).hint(
        "shuffle_hash"
    )
    contributions = transitions.join(replicated_ranks, hot_keys.join_keys).groupBy(
        col("target").alias("source")
    )
    return contributions.agg(
        (1 + zeroifnull(F.sum(col("rank") * col("share")))).alias("rank"),
        F.sum(when(col("jump").isNotNull(), col("rank"))).alias("last_rank"),
        F.sum("jump").alias("jump"),
    )


def communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each `node` of a `to_undirected` graph to a `community` by optimizing modularity.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves. At each level, nodes join
    their best neighbouring community until the combined gain of the remaining moves is at most
    `tolerance`. The communities then become the nodes of the next level, until a level yields no
    improvement. A higher `resolution` gives smaller communities.
    """
    edges = materialize(edges, "edges")
    # Numeric ids are cheaper to shuffle and compare. They preserve name order, which breaks ties.
    sorted_names = edges.select(col("source").alias("name")).distinct().orderBy("name")
    node_ids = materialize(
        sorted_names.withColumn("node", monotonically_increasing_id()), "numbers"
    )
    names = node_ids.select("node", "name")
    edges = _relabel(_relabel(edges, "source", node_ids), "target", node_ids, edges)
    members = None
    for level in itertools.count():
        edges = materialize(edges, "edges")
        labels, improved = _move_nodes(edges, names, resolution, tolerance, level)
        members = labels if members is None else _relabel(members, "community", labels)
        members = materialize(members.select("node", "community"), "members")
        if not improved:
            return _relabel(
                _relabel(members, "node", names), "community", names, members
            )
        community_edges = _relabel(
            _relabel(edges, "source", labels), "target", labels, edges
        )
        edges = community_edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in `column` using `labels`, a two-column mapping from node to label."""
    joined = join_lookup(
        df, labels.toDF(column, "label"), [column], key_source=key_source
    )
    return joined.drop(column).withColumnRenamed("label", column)


def _move_nodes(
    edges: DataFrame, names: DataFrame, resolution: float, tolerance: float, level: int
) -> tuple[DataFrame, bool]:
    """Run one Louvain level and return each node's `community` and whether modularity improved.

    Simultaneous moves can conflict. An iteration that lowers modularity is therefore discarded
    and retried with fewer nodes moving, so modularity never decreases.
    """
    edges = edges.withColumnRenamed("source", "node")
    degrees = edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), count("*").alias("ends")
    )
    nodes = materialize(degrees.join(names, "node"), "nodes")
    total_weight, num_links = (
        n or 1 for n in nodes.agg(F.sum("degree"), F.sum("ends")).first()
    )
    degrees = nodes.select("node", "degree")
    links = join_lookup(edges.filter(col("node") != col("target")), degrees, ["node"])
    # A zero-weight self-loop makes each node's current community a candidate.
    self_loops = degrees.withColumns({"target": col("node"), "weight": lit(0)})
    links = materialize(links.unionByName(self_loops), "links")

    hot_targets, hot_nodes = HotKeys.measure_each(links, [["target"], ["node"]])
    num_partitions = max(
        min(estimate_task_count(links), num_links // _MIN_TASK_LINKS),
        1 + num_links // _MAX_TASK_LINKS,
    )
    links = hot_targets.scatter(
        with_fixed_shuffle_partitions(links, num_partitions)
    ).repartition(num_partitions, *hot_targets.join_keys)
    nodes = (
        rebind_to_session(nodes, links.sparkSession)
        .drop("ends")
        .repartition(num_partitions, "node")
    )

    def evaluate_labels(labels: DataFrame) -> tuple[DataFrame, float, float]:
        """Return each node's best move, modularity up to a constant, and total potential gain."""
        best_moves = _best_communities(
            _join_neighbour_communities(labels, links, hot_targets),
            hot_nodes,
            resolution / total_weight,
        )
        best_moves = materialize(
            best_moves.join(nodes.hint("shuffle_hash"), "node"), "labels"
        )
        stay_gain, best_gain = (
            best_moves.agg(F.sum("staying"), F.sum("best.gain")).fillna(0).first()
        )
        return (
            best_moves,
            stay_gain / total_weight,
            2 * (best_gain - stay_gain) / total_weight,
        )

    with cached(links), cached(nodes):
        best_moves, modularity, potential_gain = evaluate_labels(
            nodes.withColumn("community", col("node"))
        )
        move_fraction, initial_modularity, iterations = (
            _MOVE_FRACTION,
            modularity,
            itertools.count(),
        )
        while potential_gain > tolerance:
            # A numeric seed would be inlined in generated code, forcing a recompile per iteration.
            seed = lit(f"{level}/{next(iterations)}")
            random_value = pmod(xxhash64("name", seed), lit(2**30)) / 2**30
            should_move = (random_value < move_fraction) & (
                col("best.gain") > col("staying")
            )
            community = when(should_move, col("best.community")).otherwise(
                col("community")
            )
            trial = evaluate_labels(
                best_moves.select("node", "degree", community.alias("community"))
            )
            if (delta := round(trial[1] - modularity, 12)) > 0:
                best_moves, modularity, potential_gain = trial
            move_fraction = (
                move_fraction / 2
                if delta < 0
                else min(_MOVE_FRACTION, move_fraction * 1.25)
            )
    return (
        rebind_to_session(best_moves, edges.sparkSession).select("node", "community"),
        modularity > initial_modularity,
    )


def _join_neighbour_communities(
    labels: DataFrame, links: DataFrame, hot_targets: HotKeys
) -> DataFrame:
    """Join each link to its target's `community` and community `volume`, shuffling only labels."""
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    targets = labels.select(col("node").alias("target"), "community")
    replicated_labels = hot_targets.replicate(
        join_lookup(targets, volumes, ["community"])
    ).hint("shuffle_hash")
    is_self_loop = (col("node") == col("target")).alias("stays")
    candidates = links.join(replicated_labels, hot_targets.join_keys)
    return candidates.select(
        "node", "degree", "community", "volume", "weight", is_self_loop
    )


def _best_communities(
    candidates: DataFrame, hot_nodes: HotKeys, penalty: float
) -> DataFrame:
    """Return each node's `community`, the gain from `staying`, and its `best` move and `gain`."""
    degree = col("degree")
    is_current = col("stays")
    community_weights = (
        hot_nodes.scatter(candidates, together=["community"])
        .repartition(*hot_nodes.join_keys)
        .groupBy(*hot_nodes.join_keys, "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), bool_or(is_current).alias("stays"))
    )
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    gain = zeroifnull("weight") - penalty * degree * volume_without_node
    return community_weights.groupBy("node").agg(
        F.max(when(is_current, col("community"))).alias("community"),
        F.max(when(is_current, gain)).alias("staying"),
        F.max(struct(gain.alias("gain"), "community")).alias("best"),
    )
