"""Tests for topics and replays."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from clicksieve.sources.topics import FolderTopic, KafkaTopic
from tests.build import START, time_at, make_df
from tests.compare import assert_rows, collect_rows

# Placeholder broker address. The Kafka tests mock the connector and never open a connection.
BROKER = "broker.invalid:9092"


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss(
    spark, folder, monkeypatch
):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    captured_options = {}

    def mock_load(_, **options):
        captured_options.update(options)
        return make_df(spark, kafka_schema, [(None, b"x", 2, 7, START)])

    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    messages = KafkaTopic(
        spark, BROKER, "clicks", folder, {"maxOffsetsPerTrigger": "9"}
    ).stream()
    assert messages.dtypes == FolderTopic(spark, folder).read().dtypes
    assert_rows(messages, [(7, 2, START, b"x")])
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": BROKER,
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_topic_publishes_only_value_column_once_per_batch(
    spark, folder, monkeypatch
):
    published = []

    def mock_save(writer, **options):
        published.append(
            (options["format"], options["topic"], collect_rows(writer._df))
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    topic = KafkaTopic(spark, BROKER, "clicks", folder)
    for _ in range(2):
        topic.publish(make_df(spark, "other int, value int", [(1, 2)]), "first")
    assert published == [("kafka", "clicks", [("2",)])]
