"""Incremental deduplication by key across batches."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from clicksieve.operators.dedup import keep_any
from clicksieve.operators.joins import new_rows
from clicksieve.operators.skew import estimate_sort_partitions
from clicksieve.scratch import cached
from clicksieve.session import session_settings
from clicksieve.sources.tables import FolderTable

# Extra key column: a unique id for rows exempt from deduplication, and -1 for all others.
_COPY = "_copy"


class SeenKeyStore:
    """Persistent key state for incremental deduplication.

    A streaming state store reads and writes one key at a time, slows down as it outgrows its
    cache, and has its partition count fixed on the first run. This class instead sorts each batch
    and joins it to a table of previously seen keys, with a partition count sized to the batch.
    The trade-off is that every batch scans that table.

    Attributes:
        table: The keys of all committed batches.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.table = FolderTable(spark, f"{folder}/seen-keys")
        self._keys = [*keys, _COPY]

    @contextmanager
    def unseen(
        self, df: DataFrame, batch_id: str, is_exempt: Column
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame with one complete row per key not seen in any committed batch.

        Write the result inside the `with` block. The batch is committed only when the block exits
        without an error; until then, a retry yields the same keys. `df` is read once, and a
        retried task must read its rows in the same order, as it does for files and topics.

        Args:
            is_exempt: Condition for rows that bypass deduplication and whose keys are not
                recorded. Only these rows may have null keys.
        """
        copy_id = when(is_exempt, monotonically_increasing_id()).otherwise(-1)
        keyed_df = df.withColumn(_COPY, copy_id)
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(estimate_sort_partitions(df))
        }
        with session_settings(df.sparkSession, shuffle_settings), ExitStack() as stack:
            deduped_df = stack.enter_context(cached(keep_any(keyed_df, self._keys)))
            if self.table.live_folders():
                seen_df = self.table.read()
                deduped_df = stack.enter_context(
                    cached(new_rows(deduped_df, seen_df, self._keys))
                )
            yield deduped_df.drop(_COPY)
            self.table.append(
                deduped_df.filter(col(_COPY) < 0).select(*self._keys), batch_id
            )
