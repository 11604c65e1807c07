"""Tests for streaming job lifecycle, failure handling and sinks."""

import datetime as dt
import time

import pytest
from pyspark.sql.functions import col
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.sinks import delivery_sink, table_sink
from tests.build import START, make_failing_df
from tests.compare import assert_rows


@pytest.fixture
def texts(clicks):
    return clicks.stream.select(col("msg_value").cast("string").alias("text"))


def test_table_sink_can_keep_only_latest_batch(spark, clicks, texts, new_table, folder):
    table = new_table("t")
    writer = table_sink(texts, table, f"{folder}/checkpoint", keep_earlier=False)
    job = StreamJob(spark, [writer], table.read)
    for text in "ab":
        clicks.send((START, text))
        assert_rows(job.drain(), [(text,)])


def test_state_partition_count_is_independent_of_initial_core_count(spark, folder):
    partition_counts, session = [], spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    session.range(1).write.parquet(f"{folder}/in")

    def record_partition_count(batch_df, _):
        partition_counts.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    stream_df = session.readStream.schema("id bigint").parquet(f"{folder}/in")
    StreamJob(
        session,
        [delivery_sink(stream_df, record_partition_count, f"{folder}/checkpoint")],
        list,
    ).run()
    assert partition_counts == ["200"]


@pytest.mark.parametrize("is_compressed", [False, True])
def test_micro_batch_cache_is_compressed_only_when_configured(
    spark, folder, is_compressed
):
    buffer_sizes = []
    session = spark.newSession()
    row_count = 10_000
    if is_compressed:
        session.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "true")
    session.range(row_count, numPartitions=1).write.parquet(f"{folder}/in")

    def record_buffer_size(batch_df, _):
        cache = (
            batch_df.select("id")._jdf.queryExecution().optimizedPlan().cacheBuilder()
        )
        buffer_sizes.append(len(cache.cachedColumnBuffers().first().buffers()[0]))

    stream_df = session.readStream.schema("id bigint").parquet(f"{folder}/in")
    StreamJob(
        session,
        [delivery_sink(stream_df, record_buffer_size, f"{folder}/checkpoint")],
        list,
    ).run()
    assert [size < 8 * row_count for size in buffer_sizes] == [is_compressed]
