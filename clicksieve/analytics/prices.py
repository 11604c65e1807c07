"""Price distribution of viewed items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, posexplode

from clicksieve.functions.parsing import finite_or_null
from clicksieve.sources.inputs import read_input


def price_quantiles(
    views: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate viewed-price percentiles per department, with a rank error of at most 1/`accuracy`.

    Each `price` is an observed value. Rows are aggregated map-side into mergeable summaries, so
    no single task has to sort an entire department.
    """
    priced_views = views.filter(finite_or_null(col("item_price")).isNotNull())
    prices = percentile_approx(
        "item_price", [pct / 100 for pct in percentiles], accuracy
    )
    summaries = priced_views.groupBy("department_name").agg(
        count("*").alias("priced_views"), prices.alias("prices")
    )
    exploded = summaries.select("*", posexplode("prices").alias("place", "price"))
    pct = lit(list(percentiles))[col("place")].alias("pct")
    return exploded.select("department_name", pct, "priced_views", "price")


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate price quantiles from the production table."""
    return price_quantiles(read_input(spark, sf_dir, "prod_clicks"))
