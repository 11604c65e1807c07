"""Dashboard metrics from the production table, which has one row per session and viewed item."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from clicksieve.functions.dates import utc_date
from clicksieve.functions.parsing import finite_or_null
from clicksieve.operators.dedup import top_per_key
from clicksieve.operators.skew import aggregate_by_key
from clicksieve.sources.inputs import read_input


def with_event_date(views: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of `event_timestamp`."""
    return views.withColumn("event_date", utc_date("event_timestamp"))


def build_traffic_cube(views: DataFrame) -> DataFrame:
    """Build a cube of exact view, session and visitor counts by date, device and source.

    `rolled_up` is a bitmask of the aggregated dimensions (date=4, device=2, source=1), which
    distinguishes subtotals from null values. The built-in `cube` with two distinct counts would
    shuffle up to 16 copies of each row. Instead, rows are shuffled once by session and once by
    visitor before being expanded into grouping sets.
    """
    dim_bits = {"event_date": 4, "device_type": 2, "redirection_source": 1}
    group_cols = ["rolled_up", *dim_bits]
    ids = with_event_date(views).unpivot(
        list(dim_bits), ["session_id", "visitor_id"], "kind", "id"
    )

    def count_views_per_id(df: DataFrame) -> DataFrame:
        subtotals = df.groupBy("kind", "id", *dim_bits).count()
        subtotals = subtotals.withColumn("rolled_up", explode(lit(list(range(8)))))
        masked_dims = {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in dim_bits.items()
        }
        per_id = subtotals.withColumns(masked_dims).groupBy("kind", "id", *group_cols)
        return per_id.agg(F.sum("count").alias("views"))

    is_session = col("kind") == "session_id"
    # This placeholder row guarantees a grand total for empty input without affecting the counts.
    total_row = views.sparkSession.range(1, numPartitions=1).select(
        lit(7).alias("rolled_up")
    )
    counts = aggregate_by_key(ids, ["kind", "id"], count_views_per_id, ids, growth=2)
    grouped = counts.unionByName(total_row, allowMissingColumns=True).groupBy(
        *group_cols
    )
    return grouped.agg(
        zeroifnull(F.sum(when(is_session, col("views")))).alias("views"),
        count_if(is_session).alias("sessions"),
        count_if(~is_session).alias("visitors"),
    )


def aggregate_daily_department_traffic(views: DataFrame) -> DataFrame:
    """Aggregate traffic, viewed item value and share of daily views by date and department."""
    price = finite_or_null(col("item_price"))
    grouped = with_event_date(views).groupBy("event_date", "department_name")
    totals = grouped.agg(
        count("*").alias("views"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("item_id").alias("viewed_items"),
        F.sum(price).alias("viewed_value"),
        avg(price).alias("mean_price"),
    )
    daily_total = F.sum("views").over(Window.partitionBy("event_date"))
    return totals.withColumn("day_share", col("views") / daily_total)


def top_viewed_items(views: DataFrame, top: int = 10) -> DataFrame:
    """Return each department's `top` items by views, breaking ties by ascending item id."""
    items = views.groupBy("department_name", "item_id").agg(
        count("*").alias("views"), count_distinct("visitor_id").alias("visitors")
    )
    ranked = top_per_key(
        items, ["department_name"], [desc("views"), "item_id"], top, "item_rank"
    )
    return ranked.select("department_name", "item_rank", "item_id", "views", "visitors")


def top_trending_items(views: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's `top` items by increase in views over the previous calendar day."""
    dated_views = with_event_date(views.filter(col("event_timestamp").isNotNull()))
    daily = dated_views.groupBy("item_id", "event_date").agg(count("*").alias("views"))
    item_window = Window.partitionBy("item_id").orderBy(unix_date("event_date"))
    previous_views = F.sum("views").over(item_window.rangeBetween(-1, -1))
    day_over_day = daily.withColumn("previous_views", zeroifnull(previous_views))
    gain = col("views") - col("previous_views")
    trending = day_over_day.filter(gain > 0)
    ranked = top_per_key(
        trending, ["event_date"], [gain.desc(), "item_id"], top, "item_rank"
    )
    return ranked.select(
        "event_date", "item_rank", "item_id", "views", "previous_views"
    )


def traffic_by_day_device_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the traffic cube from the production table."""
    return build_traffic_cube(read_input(spark, sf_dir, "prod_clicks"))


def department_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily department traffic from the production table."""
    return aggregate_daily_department_traffic(read_input(spark, sf_dir, "prod_clicks"))


def top_items_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most viewed items per department in the production table."""
    return top_viewed_items(read_input(spark, sf_dir, "prod_clicks"))


def trending_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten trending items per day in the production table."""
    return top_trending_items(read_input(spark, sf_dir, "prod_clicks"))
