"""Streaming sinks that write each row exactly once across query restarts."""

from collections.abc import Callable
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.datasets import Dataset
from clicksieve.operators.cleansing import get_rejected_rows
from clicksieve.operators.keys import rejected_rows
from clicksieve.scratch import cached
from clicksieve.sources import filesystem
from clicksieve.sources.files import get_format_options, text_schema, write_once
from clicksieve.sources.tables import Table, create_empty_df


def folder_sink(
    stream_df: DataFrame, path: str, checkpoint_path: str, file_format: str = "orc"
) -> DataStreamWriter:
    """Append a stream to a directory using Spark's built-in exactly-once file sink."""
    options = get_format_options(
        file_format, path=path, checkpointLocation=checkpoint_path
    )
    return stream_df.writeStream.format(file_format).options(**options)


def read_folder_sink(
    stream_df: DataFrame, path: str, file_format: str = "orc"
) -> DataFrame:
    """Read the rows committed by a `folder_sink`, using the schema of `stream_df`."""
    reader = stream_df.sparkSession.read.options(**get_format_options(file_format))
    return reader.load(path, file_format, stream_df.schema)


def delivery_sink(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    output_mode: str = "append",
    cache: bool = True,
) -> DataStreamWriter:
    """Call `write_batch(batch_df, delivery_name)` for each micro-batch.

    A micro-batch replayed after a restart has the same delivery name, so tables skip it.
    The name includes the query ID, so a query with a new checkpoint is not mistaken for a replay.
    `cache` can be disabled if the stream is stateless and `write_batch` reads each batch once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Stateful operators must run and commit once, however often `write_batch` reads the batch.
        with cached(batch_df) if cache else nullcontext():
            write_batch(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_path)


def table_sink(
    stream_df: DataFrame, table: Table, checkpoint_path: str, keep_earlier: bool = True
) -> DataStreamWriter:
    """Append each micro-batch to a table, or overwrite the table if `keep_earlier` is False."""
    write_batch = (
        table.append if keep_earlier else lambda batch_df, _: table.replace(batch_df)
    )
    return delivery_sink(stream_df, write_batch, checkpoint_path)


class RejectConfig(NamedTuple):
    """Output settings for rejected rows: one directory per dataset under `path`, in `file_format`.

    The path defaults to `topic-rejects` in the job's directory.
    """

    path: str | None = None
    file_format: str = "orc"

    def folder_of(self, dataset: Dataset, job_folder: str) -> str:
        """Return the directory for the dataset's rejected rows."""
        return f"{self.path or job_folder + '/topic-rejects'}/{dataset.name}"


def reject_sink(
    raw_df: DataFrame,
    dataset: Dataset,
    folder: str,
    reject_config: RejectConfig = RejectConfig(),
) -> DataStreamWriter:
    """Append the stream's rejected rows to the reject directory, checkpointing under `folder`."""
    rejected_df = get_rejected_rows(raw_df.select(*dataset.columns), dataset)
    checkpoint_path = f"{folder}/checkpoints/{dataset.name}-rejects"
    return folder_sink(
        rejected_df,
        reject_config.folder_of(dataset, folder),
        checkpoint_path,
        reject_config.file_format,
    )


def make_reject_writer(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    reject_config: RejectConfig = RejectConfig(),
) -> Callable[[DataFrame, str], None]:
    """Build a `reject_sink` equivalent for use inside `delivery_sink`, avoiding a second read.

    The returned function takes a micro-batch of cleaned rows and writes the rejected ones.

    Raises:
        ValueError: A `reject_sink` has used the same path; its metadata log would hide other files.
    """
    path = reject_config.folder_of(dataset, folder)
    if filesystem.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a streaming file sink; choose another folder"
        )
    filesystem.make_folder(spark, path)

    def write_rejects(cleaned_df: DataFrame, delivery_name: str) -> None:
        rejected_df = rejected_rows(cleaned_df.select(*dataset.columns), dataset.keys)
        write_once(
            rejected_df, f"{path}/delivery={delivery_name}", reject_config.file_format
        )

    return write_rejects


def read_stream_rejects(
    spark: SparkSession,
    dataset: Dataset,
    folder: str,
    reject_config: RejectConfig = RejectConfig(),
) -> DataFrame:
    """Read the rejected rows written by a `reject_sink` or an ingestion job."""
    schema_df = get_rejected_rows(
        create_empty_df(spark, text_schema(dataset.columns)), dataset
    )
    rejected_df = read_folder_sink(
        schema_df, reject_config.folder_of(dataset, folder), reject_config.file_format
    )
    return rejected_df.select(*schema_df.columns)
