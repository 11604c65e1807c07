"""Archive raw click records unchanged, partitioned so they can be read one day at a time."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, xxhash64

from clicksieve.datasets import CLICKS
from clicksieve.functions.dates import utc_date
from clicksieve.functions.parsing import parse_time
from clicksieve.plans.load import read_feed
from clicksieve.sources import filesystem
from clicksieve.sources.files import text_schema, write_once
from clicksieve.sources.tables import validate_delivery_name, create_empty_df

_SCHEMA = f"{text_schema(CLICKS.columns)}, event_date date"


@dataclass(frozen=True)
class ClickArchive:
    """A plain Parquet directory of raw clicks, partitioned by `delivery` and `event_date`.

    `event_date` is the UTC date of the click's timestamp, with no range check, or null if the
    timestamp cannot be parsed. Values are stored as is, including duplicates and invalid keys.
    """

    spark: SparkSession
    path: str

    def add(self, click_file: str, delivery: str | None = None) -> None:
        """Atomically archive all records of a CSV file, unless it is already archived.

        Files are identified by a content fingerprint, so renamed files are also recognised.
        Passing a `delivery` name avoids the scan needed to compute the fingerprint.

        Raises:
            MissingInputError: The file does not exist.
            EmptyInputError: The file contains no records.
        """
        clicks_df = read_feed(self.spark, click_file, CLICKS, "csv")
        delivery_name = validate_delivery_name(
            delivery or self._fingerprint(click_file)
        )
        dated_df = clicks_df.withColumn(
            "event_date", utc_date(parse_time(trim("event_timestamp")))
        )
        # Rebalance to avoid small files for sparse dates while splitting large dates across tasks.
        rebalanced_df = dated_df.hint("rebalance", "event_date")
        write_once(
            rebalanced_df,
            f"{self.path}/delivery={delivery_name}",
            "parquet",
            ["event_date"],
        )

    def read(self) -> DataFrame:
        """Read all archived clicks. Filters on `event_date` benefit from partition pruning."""
        if not filesystem.exists(self.spark, f"{self.path}/delivery=*"):
            return create_empty_df(self.spark, _SCHEMA)
        archive_df = self.spark.read.schema(f"{_SCHEMA}, delivery string").parquet(
            self.path
        )
        return archive_df.drop("delivery")

    def read_day(self, event_date: dt.date | None) -> DataFrame:
        """Read the clicks for one date, or those with a null `event_date` if given `None`."""
        return self.read().filter(col("event_date").eqNullSafe(event_date))

    def _fingerprint(self, click_file: str) -> str:
        lines_df = self.spark.read.text(click_file, lineSep="\n")
        hash_sum = F.sum(xxhash64("value").cast("decimal(28, 0)"))
        line_count, checksum = lines_df.agg(count("*"), hash_sum).first()
        return f"lines-{line_count}-{int(checksum) % 2**64:016x}"
