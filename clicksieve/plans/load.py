"""End-to-end load: publish files to topics, cleanse, enrich, stage, validate and promote."""

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from clicksieve.datasets import CLICKS, ENRICHED_SCHEMA, ITEMS, Dataset
from clicksieve.errors import UnfinishedIngestError
from clicksieve.operators.columns import require_columns
from clicksieve.operators.messages import JSON, Encoding
from clicksieve.parallel import run_concurrently
from clicksieve.plans.promotion import Verdict, promote, purge_staging
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.files import read_files
from clicksieve.sources.inputs import read_input
from clicksieve.sources.tables import FolderTable, Table
from clicksieve.sources.topics import FolderTopic, Topic
from clicksieve.streaming.ingest import ingest_job
from clicksieve.streaming.sinks import RejectConfig, read_stream_rejects


def read_feed(
    spark: SparkSession, path: str, dataset: Dataset, file_format: str
) -> DataFrame:
    """Read a dataset's columns by name as strings. Raise if the input is missing or empty."""
    df = read_files(spark, path, file_format)
    require_columns(df, dataset.columns)
    return df.select(*(col(name).cast("string") for name in dataset.columns))


@dataclass(frozen=True)
class Load:
    """The load pipeline: its topics, tables and steps.

    Attributes:
        folder: Durable directory for checkpoints, rejects and clicks awaiting a matching item.
        encoding: The serialisation format for topic messages.
        rejects: The storage location and file format for rejected rows.
    """

    spark: SparkSession
    folder: str
    click_topic: Topic
    item_topic: Topic
    staging: Table
    production: Table
    encoding: Encoding = JSON
    rejects: RejectConfig = RejectConfig()

    @classmethod
    def under(cls, spark: SparkSession, folder: str, **overrides) -> "Load":
        """Create a load with file-based topics and tables under `folder`, unless overridden."""
        defaults = {
            "click_topic": FolderTopic(spark, f"{folder}/topics/{CLICKS.name}"),
            "item_topic": FolderTopic(spark, f"{folder}/topics/{ITEMS.name}"),
            "staging": FolderTable(spark, f"{folder}/staging", ENRICHED_SCHEMA),
            "production": FolderTable(spark, f"{folder}/production", ENRICHED_SCHEMA),
        }
        return cls(spark, folder, **{**defaults, **overrides})

    def run(
        self,
        click_files: str,
        item_files: str,
        run_name: str,
        file_format: str = "csv",
        timeout: dt.timedelta | None = None,
    ) -> Verdict:
        """Load both inputs end to end. The result reports whether production was replaced.

        To resume an interrupted run, call again with the same `run_name`; completed steps are
        skipped.

        Raises:
            UnfinishedIngestError: Ingestion exceeded `timeout`; production is unchanged.
        """
        self.publish_files(click_files, item_files, run_name, file_format)
        self._drain(timeout)
        return promote(self.staging, self.production)

    def recover(
        self,
        corrections_df: DataFrame,
        run_name: str,
        timeout: dt.timedelta | None = None,
    ) -> Verdict:
        """Recover from a failed quality gate: drain topics, `purge`, ingest corrections, promote.

        `corrections_df` holds click messages in its `value` column. Only corrections for purged or
        new keys are staged. To resume an interrupted run, call again with the same `run_name`.

        Raises:
            UnfinishedIngestError: An ingestion step exceeded `timeout`; production is unchanged.
        """
        self._drain(timeout)
        self.purge(run_name)
        self.click_topic.publish(corrections_df, f"{run_name}-corrections")
        self._drain(timeout)
        return promote(self.staging, self.production)

    def publish_files(
        self, click_files: str, item_files: str, run_name: str, file_format: str = "csv"
    ) -> None:
        """Publish both inputs, or neither if one is missing or empty."""
        clicks_df, listings_df = run_concurrently(
            self.spark,
            lambda: read_feed(self.spark, click_files, CLICKS, file_format),
            lambda: read_feed(self.spark, item_files, ITEMS, file_format),
        )
        self.publish(clicks_df, listings_df, run_name)

    def publish(
        self, clicks_df: DataFrame, listings_df: DataFrame, run_name: str
    ) -> None:
        """Publish each raw row as one message to its dataset's topic."""

        def publish_dataset(df: DataFrame, dataset: Dataset, topic: Topic) -> None:
            topic.publish(
                df.select(self.encoding.pack(dataset.columns).alias("value")), run_name
            )

        run_concurrently(
            self.spark,
            lambda: publish_dataset(clicks_df, CLICKS, self.click_topic),
            lambda: publish_dataset(listings_df, ITEMS, self.item_topic),
        )

    def ingest(self, timeout: dt.timedelta | None = None) -> bool:
        """Ingest new messages into staging and the reject folders. Return False on timeout."""
        clicks_df = self.encoding.unpack(self.click_topic.stream(), CLICKS.columns)
        listings_df = self.encoding.unpack(self.item_topic.stream(), ITEMS.columns)
        purged_df = self.purged.read() if self.purged.deliveries() else None
        job = ingest_job(
            clicks_df,
            listings_df,
            self.staging,
            self.folder,
            None,
            purged_df,
            self.rejects,
        )
        return job.run(timeout)

    @property
    def purged(self) -> FolderTable:
        """The table of rows that `purge` removed from staging."""
        return FolderTable(self.spark, f"{self.folder}/purged")

    def purge(self, run_name: str) -> None:
        """Remove rows that fail the null check from staging so that corrections can be ingested."""
        purge_staging(self.staging, self.purged, run_name)

    def published(self) -> DataFrame:
        """Return the decoded rows from both topics, labelled with their `dataset`."""
        clicks_df, listings_df = (
            self.encoding.unpack(topic.read(), dataset.columns).select(
                lit(dataset.name).alias("dataset"), "*"
            )
            for dataset, topic in ((CLICKS, self.click_topic), (ITEMS, self.item_topic))
        )
        return clicks_df.unionByName(listings_df, allowMissingColumns=True)

    def totals(self) -> DataFrame:
        """Return one row with the current record counts of the topics, rejects and staging."""
        stores = {
            "click_messages": self.click_topic.read(),
            "item_messages": self.item_topic.read(),
            "click_rejects": read_stream_rejects(
                self.spark, CLICKS, self.folder, self.rejects
            ),
            "item_rejects": read_stream_rejects(
                self.spark, ITEMS, self.folder, self.rejects
            ),
            "staged_rows": self.staging.read(),
        }
        label_dfs = (df.select(lit(name).alias("store")) for name, df in stores.items())
        count_exprs = (count_if(col("store") == name).alias(name) for name in stores)
        return reduce(DataFrame.union, label_dfs).agg(*count_exprs)

    def _drain(self, timeout: dt.timedelta | None) -> None:
        if not self.ingest(timeout):
            raise UnfinishedIngestError(f"The topics were not drained within {timeout}")


def rerun_after_republish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and ingest the stored feeds twice, and report the `Load.totals` after each run.

    The second run doubles the message and reject counts but must leave staging unchanged.
    """
    load = Load.under(spark, new_scratch_path(spark, "rerun"))
    audit_table = FolderTable(spark, f"{load.folder}/audit")
    click_log_df = read_input(spark, sf_dir, "click_log")
    catalog_df = read_input(spark, sf_dir, "item_catalog")
    for run_number in (1, 2):
        load.publish(click_log_df, catalog_df, f"run-{run_number}")
        load.ingest()
        audit_table.append(
            load.totals().select(lit(run_number).alias("run_number"), "*"),
            f"run-{run_number}",
        )
    return audit_table.read()
