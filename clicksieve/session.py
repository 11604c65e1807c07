"""Helpers for creating and configuring Spark sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split even files of a few megabytes so that reads use all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs share a lot of generated code; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # On a local disk the default manager starts a shell process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core; `settings` override defaults."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("clicksieve")
    return builder.config(
        map={**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    ).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark` plus `settings`, without affecting other jobs."""
    new_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for name, value in {**dict(inherited_settings), **settings}.items():
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
