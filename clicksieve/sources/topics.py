"""Message topics backed by Kafka or a directory. Both return rows with `MESSAGE_SCHEMA`."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from clicksieve.operators.messages import MESSAGE_SCHEMA
from clicksieve.sources import filesystem
from clicksieve.sources.files import stream_files
from clicksieve.sources.tables import validate_delivery_name

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_PARTITIONS_PER_DELIVERY = 10**7

# Maximum number of messages that one micro-batch reads from a Kafka backlog.
_MESSAGES_PER_DELIVERY = 10**9


class Topic(Protocol):
    """An append-only message store."""

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        """Append the `value` column, unless a delivery with this name was already published."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest retained one."""


@dataclass(frozen=True)
class FolderTopic:
    """A brokerless topic stored as Parquet files, with one subdirectory per delivery."""

    spark: SparkSession
    path: str

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        """Append the `value` column. Each task writes to its own topic partition."""
        target_path = f"{self._folder()}/{validate_delivery_name(delivery_name)}"
        if filesystem.exists(self.spark, target_path):
            return
        delivery_count = len(filesystem.matching(self.spark, f"{self._folder()}/*"))
        first_partition = lit(delivery_count * _PARTITIONS_PER_DELIVERY).cast("bigint")
        staging_path = f"{self.path}/incoming/{uuid.uuid4().hex}"
        messages.select(
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            (first_partition + spark_partition_id()).alias("msg_partition"),
            current_timestamp().alias("msg_time"),
            col("value").cast("string").cast("binary").alias("msg_value"),
        ).write.parquet(staging_path)
        filesystem.publish_folder(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        return reader.parquet(self._folder(), recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Return all messages as a streaming DataFrame."""
        folder = self._folder()
        return stream_files(
            self.spark, folder, "parquet", MESSAGE_SCHEMA, recursiveFileLookup=True
        )

    def _folder(self) -> str:
        folder = f"{self.path}/messages"
        filesystem.make_folder(self.spark, folder)
        return folder


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka writes are at-least-once; duplicates are removed during ingestion.

    Attributes:
        servers: Comma-separated `host:port` list of brokers.
        receipts: Directory of completion markers for fully published deliveries.
        options: Additional options for Spark's Kafka connector, such as `maxOffsetsPerTrigger`.
    """

    spark: SparkSession
    servers: str
    name: str
    receipts: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        """Publish the `value` column as strings, without a message key."""
        marker_path = f"{self.receipts}/{validate_delivery_name(delivery_name)}"
        if filesystem.exists(self.spark, marker_path):
            return
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values_df = messages.select(col("value").cast("string"))
        values_df.write.save(format="kafka", mode="append", **options)
        filesystem.make_folder(self.spark, marker_path)

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return self._subscribe(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream all messages, skipping offsets that are no longer available on the brokers."""
        return self._subscribe(
            self.spark.readStream, maxOffsetsPerTrigger=str(_MESSAGES_PER_DELIVERY)
        )

    def _subscribe(self, reader, **rate_limits: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **rate_limits,
            **self.options,
        }
        return reader.load(format="kafka", **options).select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("msg_partition"),
            col("timestamp").alias("msg_time"),
            col("value").alias("msg_value"),
        )
