"""Learn item embeddings such that items clicked in similar contexts have high cosine similarity.

The method is fast random projection (Chen et al., 2019) on the graph of consecutive clicks:
each item starts from a random vector and repeatedly aggregates the vectors of the items clicked
just before and after it. Unlike MLlib's Word2Vec, which keeps all vectors in one process and
broadcasts them, the vectors stay in a distributed table, and a step is one join and one aggregation.

Items are hash-partitioned into blocks, whose edges stay cached across steps. Each step shuffles a
vector once to every block that needs it, so edges and partial sums of non-hub items are not shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    lit,
    pmod,
    signum,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clicksieve.analytics.sessions import count_transitions
from clicksieve.datasets import CLICKS
from clicksieve.functions.parsing import parse_click_id
from clicksieve.operators.graph import (
    to_undirected,
    rebind_to_session,
    with_fixed_shuffle_partitions,
)
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import HotKeys
from clicksieve.plans.cleansing import get_timestamped_clicks
from clicksieve.scratch import cached, materialize
from clicksieve.sources.inputs import read_input

# Weight of an item's self-loop, relative to the L2 norm of its neighbour weights.
_INERTIA = 0.5

# A task holds at most one vector per edge in its block.
_EDGES_PER_BLOCK = 2**22


def embed_items(
    click_log: DataFrame, dimensions: int = 32, steps: int = 4
) -> DataFrame:
    """Compute a unit-length `embedding` for each item clicked directly before or after another.

    The dot product of two embeddings is their cosine similarity. `moves` counts the transitions to
    and from the item, which indicates how much data supports its embedding.
    """
    order_by = ("event_timestamp", "number", "item_id")
    clicks = get_timestamped_clicks(click_log, *CLICKS.keys).withColumn(
        "number", parse_click_id(col("id"))
    )
    clicks = materialize(clicks.select("session_id", *order_by), "clicks")
    # Duplicate clicks only add self-loops, which are dropped. Deduplicate hot keys to avoid skew.
    if hot_keys := HotKeys.measure(clicks, clicks.columns):
        clicks = clicks.filter(~hot_keys.matches).union(
            clicks.filter(hot_keys.matches).distinct()
        )
    edges = materialize(
        to_undirected(count_transitions(clicks, "item_id", order_by)), "edges"
    )
    degrees = edges.groupBy(col("source").alias("target")).agg(
        F.sum("weight").alias("moves")
    )
    degrees = materialize(degrees, "degrees")

    # Down-weight popular items: they co-occur with everything, so they carry less signal.
    scaled_edges = join_lookup(edges, degrees, ["target"]).select(
        "source", "target", (col("weight") / sqrt("moves")).alias("pull")
    )
    self_loops = scaled_edges.groupBy("source").agg(
        (_INERTIA * sqrt(F.sum(col("pull") ** 2))).alias("pull")
    )
    weighted_edges = materialize(
        scaled_edges.unionByName(self_loops.withColumn("target", col("source"))),
        "pulls",
    )

    signs = array(
        *(signum(xxhash64("target", lit(axis))) for axis in range(dimensions))
    )
    vectors = degrees.select("target", signs.alias("vector"))
    if steps > 0:
        vectors = _propagate(weighted_edges, signs, dimensions, steps)
    return vectors.join(degrees, "target").toDF("item_id", "embedding", "moves")


def cosine_similarity(embedding: Column | str, other: Column | str) -> Column:
    """Return the dot product, which for unit-length embeddings is their cosine similarity."""
    products = zip_with(embedding, other, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def find_nearest_items(embeddings: DataFrame, item_id: str, top: int = 10) -> DataFrame:
    """Return the `top` other items by `similarity` to `item_id`; empty if it has no embedding."""
    is_query_item = col("item_id") == item_id
    query_embedding = embeddings.filter(is_query_item).select("embedding").scalar()
    candidates = embeddings.filter(~is_query_item).withColumn("wanted", query_embedding)
    scored = candidates.select(
        "item_id", cosine_similarity("embedding", "wanted").alias("similarity")
    )
    return scored.dropna().orderBy(desc("similarity"), "item_id").limit(top)


def learn_item_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `embed_items` on the stored click log."""
    return embed_items(read_input(spark, sf_dir, "click_log"))


def _propagate(
    edges: DataFrame, start: Column, dimensions: int, steps: int
) -> DataFrame:
    """Propagate each item's `vector` for `steps` iterations; `start` initialises it from `target`."""
    spark = edges.sparkSession
    hubs = HotKeys.measure(edges, ["source"])
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / _EDGES_PER_BLOCK),
    )
    block_id = pmod(xxhash64("source"), lit(num_blocks)).cast("int")
    edges = with_fixed_shuffle_partitions(edges, num_blocks).withColumn(
        "block", block_id
    )
    # A hub would shuffle most vectors into its block, so aggregate it in the vectors' partitions.
    hub_edges = edges.filter(hubs.matches)
    with cached(
        edges.filter(~hubs.matches).repartitionById(num_blocks, "block")
    ) as block_edges:
        routes = materialize(block_edges.select("block", "target").distinct(), "routes")
        messages, hub_messages = (
            df.withColumn("vector", start) for df in (block_edges, hub_edges)
        )
        for _ in range(steps):
            vectors = _propagation_step(messages, dimensions)
            if hubs:
                vectors = vectors.union(_propagation_step(hub_messages, dimensions))
            vectors = materialize(vectors, "vectors")
            block_vectors = routes.join(vectors, "target").repartitionById(
                num_blocks, "block"
            )
            messages = block_edges.join(
                block_vectors.hint("shuffle_hash"), ["block", "target"]
            )
            hub_messages = hub_edges.join(vectors, "target")
    return rebind_to_session(vectors, spark)


def _propagation_step(messages: DataFrame, dimensions: int) -> DataFrame:
    """Compute each item's new `vector` as the L2-normalised weighted sum of its incoming vectors."""
    axes = [f"axis_{axis}" for axis in range(dimensions)]
    sums = (
        F.sum(col("pull") * col("vector")[i]).alias(axis) for i, axis in enumerate(axes)
    )
    aggregated = messages.groupBy("block", "source").agg(*sums)
    with_norm = aggregated.withColumn(
        "length", sqrt(cosine_similarity(array(*axes), array(*axes)))
    )
    unit_vector = array(*(zeroifnull(try_divide(axis, "length")) for axis in axes))
    return with_norm.select("source", unit_vector.cast("array<float>")).toDF(
        "target", "vector"
    )
