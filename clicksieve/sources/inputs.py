"""Read the shop's input tables, each stored as a Parquet file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.datasets import CLICKS, ENRICHED_SCHEMA, ITEMS
from clicksieve.operators.messages import MESSAGE_SCHEMA
from clicksieve.operators.skew import get_shuffle_partitions, estimate_small_task_count
from clicksieve.session import create_isolated_session
from clicksieve.sources.files import read_files, stream_files, text_schema

SCHEMAS = {
    "click_log": f"{text_schema(CLICKS.columns)}, file_date date",
    "item_catalog": f"{text_schema(ITEMS.columns)}, file_date date",
    "click_topic": MESSAGE_SCHEMA,
    "item_topic": MESSAGE_SCHEMA,
    "prod_clicks": ENRICHED_SCHEMA,
    "staged_clicks": f"{ENRICHED_SCHEMA}, load_date date",
}

# AQE coalesces small shuffle partitions up to this compressed size.
_SMALL_SHUFFLE_PARTITION = "8m"


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its known schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_in_small_tasks(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table for high-cardinality grouping, with nearly as many groups as rows.

    Each task in such a job holds its entire input in memory, at many times the on-disk size.
    Larger tables are therefore read in an isolated session (see `create_isolated_session`) whose
    scans and shuffles use more partitions rather than larger ones.
    """
    df = read_input(spark, folder, table_name)
    num_tasks = estimate_small_task_count(df)
    if num_tasks == 1:
        return df
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(num_tasks, get_shuffle_partitions(df))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SMALL_SHUFFLE_PARTITION,
    }
    return read_input(
        create_isolated_session(spark, partition_settings), folder, table_name
    )


def read_required_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table, raising the same errors as `read_files` if it is missing or empty."""
    return read_files(
        spark, f"{folder}/{table_name}.parquet", "parquet", SCHEMAS[table_name]
    )


def stream_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table as a stream, in no particular order and without copying it."""
    # A streaming path must be a folder or a glob; the braces turn a single file into a glob.
    return stream_files(
        spark, f"{folder}/{{{table_name}.parquet}}", "parquet", SCHEMAS[table_name]
    )
