"""Navigation graph analytics, with edges weighted by item-to-item transitions within sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from clicksieve.analytics.sessions import count_transitions
from clicksieve.operators.dedup import mode_per_key
from clicksieve.operators.graph import to_undirected, communities, page_rank
from clicksieve.operators.joins import join_lookup
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input


def rank_items(views: DataFrame) -> DataFrame:
    """Compute the PageRank `score` of each item with a timestamped view. Scores sum to 1."""
    items = views.filter(col("event_timestamp").isNotNull()).select(
        col("item_id").alias("node")
    )
    edges = materialize(count_transitions(views, "item_id"), "moves")
    return page_rank(items.distinct(), edges).toDF("item_id", "score")


def detect_item_communities(views: DataFrame, resolution: float = 4.0) -> DataFrame:
    """Assign each item to a community of items that are browsed together.

    Communities are based only on navigation and are identified by their minimum item id. For
    comparison with the catalogue, each row includes the item's product type and department, the
    most frequent type and department in its community, and their shares of the community.
    """
    assignments = communities(
        to_undirected(count_transitions(views, "item_id")), resolution
    )
    items = (
        views.select("item_id")
        .distinct()
        .join(
            mode_per_key(views, ["item_id"], "product_type").drop("count"),
            "item_id",
            "left",
        )
        .join(
            mode_per_key(views, ["item_id"], "department_name").drop("count"),
            "item_id",
            "left",
        )
        .join(assignments.toDF("item_id", "community"), "item_id", "left")
        .withColumn("community", coalesce("community", "item_id"))
    )
    items = materialize(items, "items")

    def get_mode(column: str, *aliases: str) -> DataFrame:
        return mode_per_key(items, ["community"], column).toDF("community", *aliases)

    summaries = (
        items.groupBy("community")
        .agg(F.min("item_id").alias("community_id"), count("*").alias("community_size"))
        .join(get_mode("product_type", "main_type", "of_type"), "community", "left")
        .join(
            get_mode("department_name", "main_department", "of_department"),
            "community",
            "left",
        )
    )
    return join_lookup(
        items, materialize(summaries, "communities"), ["community"]
    ).select(
        "item_id",
        "community_id",
        "community_size",
        "product_type",
        "main_type",
        (col("of_type") / col("community_size")).alias("main_type_share"),
        "department_name",
        "main_department",
        (col("of_department") / col("community_size")).alias("main_department_share"),
    )


def rank_items_by_navigation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute item PageRank scores from the production table."""
    return rank_items(read_input(spark, sf_dir, "prod_clicks"))


def item_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect item communities in the production table."""
    return detect_item_communities(read_input(spark, sf_dir, "prod_clicks"))
