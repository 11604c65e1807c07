"""Compare two tables by their rows or by their counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct

_IS_LEFT = "_is_left"


def table_diff(left: DataFrame, right: DataFrame, as_sets: bool = False) -> DataFrame:
    """The distinct rows that occur unequally often, with `left_copies` and `right_copies`.

    Nulls equal each other. With `as_sets`, only rows that one side lacks are reported. Both
    directions come from one aggregation, where `EXCEPT` would take a join each way.
    """
    counted = (
        _stacked(left, right)
        .groupBy(*left.columns)
        .agg(
            count_if(col(_IS_LEFT)).alias("left_copies"),
            count_if(~col(_IS_LEFT)).alias("right_copies"),
        )
    )
    if as_sets:
        return counted.filter(least("left_copies", "right_copies") == 0)
    return counted.filter(col("left_copies") != col("right_copies"))


def compare_counts(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Per column, the rows and non-null values on each side and whether they all agree."""
    in_source = col(_IS_LEFT)
    per_column = [
        struct(
            lit(name).alias("column_name"),
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("sink_rows"),
            count_if(in_source & col(name)).alias("source_filled"),
            count_if(~in_source & col(name)).alias("sink_filled"),
        )
        for name in source.columns
    ]
    filled = [col(name).isNotNull().alias(name) for name in source.columns]
    both = _stacked(source.select(*filled), sink.select(*filled))
    counts = both.agg(array(*per_column).alias("columns"))
    same_rows = col("source_rows") == col("sink_rows")
    same_filled = col("source_filled") == col("sink_filled")
    return counts.select(inline("columns")).withColumn(
        "agrees", same_rows & same_filled
    )


def _stacked(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged = left.withColumn(_IS_LEFT, lit(True))
    return tagged.unionByName(right.withColumn(_IS_LEFT, lit(False)))
