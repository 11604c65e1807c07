"""Standalone reports for each data-quality check on the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clicksieve.datasets import CLICKS, REQUIRED_IN_PRODUCTION
from clicksieve.operators.quality import duplicate_report, null_report
from clicksieve.sources.inputs import SCHEMAS, read_input

_CLICK_TABLES = ("click_log", "staged_clicks", "prod_clicks")


def row_count_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row count of every stored table; `passed` is false for empty tables."""
    reports = {
        name: read_input(spark, sf_dir, name).agg(count("*").alias("total_rows"))
        for name in SCHEMAS
    }
    return _union_labelled_reports(reports).withColumn("passed", col("total_rows") > 0)


def dq_null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the quality gate's null check on the raw, staged and production clicks as stored."""
    reports = {
        name: null_report(read_input(spark, sf_dir, name), REQUIRED_IN_PRODUCTION)
        for name in _CLICK_TABLES
    }
    return _union_labelled_reports(reports).withColumn("passed", col("bad_rows") == 0)


def dq_duplicate_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the quality gate's duplicate check on the raw, staged and production clicks as stored."""
    reports = {
        name: duplicate_report(read_input(spark, sf_dir, name), CLICKS.keys)
        for name in _CLICK_TABLES
    }
    return _union_labelled_reports(reports).withColumn(
        "passed", col("surplus_rows") == 0
    )


def _union_labelled_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
