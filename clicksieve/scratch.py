"""Scratch storage on the cluster's shared file system, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicksieve.session import session_settings
from clicksieve.sources.filesystem import temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A function that materializes a DataFrame and returns the stored result.
Store = Callable[[DataFrame], DataFrame]

# Without this setting, shuffle files remain until their plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/clicksieve/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    This truncates the lineage, snapshots the data and gives the optimizer its actual size.
    """
    return _materialise_to_parquet(df, new_scratch_path(df.sparkSession, label))


def ensure_materialised(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` if needed so that rescans and task retries are deterministic and cheap.

    File scans and local relations with only deterministic projections and filters are returned
    unchanged.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_file_scan = (
        plan.nodeName() == "LogicalRelation" and len(df._jdf.inputFiles()) > 0
    )
    return (
        df
        if is_file_scan or plan.nodeName() == "LocalRelation"
        else materialize(df, label)
    )


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes large intermediate results as temporary tables.

    To free space early, a table's shuffle files are deleted once it is written, and the tables
    are deleted when the context exits.
    """
    with temporary_folder(
        spark, f"{get_shared_folder(spark)}/clicksieve", label
    ) as folder:

        def materialize_temp(df: DataFrame) -> DataFrame:
            with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
                return _materialise_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")

        yield materialize_temp


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context; lost partitions are recomputed.

    The cache is populated eagerly so that size checks inside the context see the actual size.
    """
    was_cached = df.is_cached
    try:
        if not was_cached:
            df.persist().count()
        yield df
    finally:
        if not was_cached:
            df.unpersist()


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
