"""Delete the clicks of visitors who have been inactive for longer than the retention period."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from clicksieve.functions.dates import utc_date
from clicksieve.functions.text import normalize_text
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.keys import valid_rows
from clicksieve.scratch import working_tables
from clicksieve.sources.tables import FolderTable

_VISITOR = "_visitor"


def erase_visitors(
    raw: FolderTable, staging: FolderTable, production: FolderTable, cutoff: dt.date
) -> list[str]:
    """Delete all rows of visitors whose latest activity across all tables is before `cutoff`.

    The activity date is `file_date` in `raw`, `load_date` in `staging`, and the UTC date of
    `event_timestamp` in `production`. Visitor ids are trimmed and uppercased for comparison.
    Rows without a valid visitor id are retained, as are visitors with no activity date. Tables
    with nothing to delete are not rewritten.

    Safe to rerun after an interruption. No list of erased visitors is retained after the call.

    Returns:
        The sorted folders of old table versions from earlier runs that still contain rows. Their
        owner must empty them to complete the erasure. Old versions from this run are emptied here.

    Raises:
        ValueError: A table has `initial` rows, which are read in place and cannot be deleted.
    """
    # Process production first, since only it can have rows without a date. After an interrupted
    # run, a visitor's remaining rows then still identify them as inactive.
    table_dates = [
        (production, utc_date("event_timestamp")),
        (staging, col("load_date")),
        (raw, col("file_date")),
    ]
    if any(table.initial is not None for table, _ in table_dates):
        raise ValueError("Rows that a table only reads in place cannot be erased")
    with working_tables(raw.spark, "erasure") as materialize_temp:
        inactive_df = materialize_temp(_find_inactive_visitors(table_dates, cutoff))
        affected_mask = inactive_df.agg(bit_or("tables")).first()[0] or 0
        for index, (table, _) in enumerate(table_dates):
            if affected_mask >> index & 1:
                table.replace(
                    _exclude_visitors(table.read(), inactive_df.select(_VISITOR))
                )
    return sorted(
        folder for table, _ in table_dates for folder in table.empty_old_versions()
    )


def _find_inactive_visitors(
    table_dates: Sequence[tuple[FolderTable, Column]], cutoff: dt.date
) -> DataFrame:
    """Return inactive visitors with `tables`, a bitmask of the tables that contain their rows."""
    visitor_key = normalize_text("visitor_id").alias(_VISITOR)
    activity_dfs = (
        table.read().select(
            visitor_key, date_col.alias("day"), lit(1 << index).alias("tables")
        )
        for index, (table, date_col) in enumerate(table_dates)
    )
    return (
        valid_rows(reduce(DataFrame.union, activity_dfs), [_VISITOR])
        .groupBy(_VISITOR)
        .agg(F.max("day").alias("day"), bit_or("tables").alias("tables"))
        .filter(col("day") < cutoff)
        .drop("day")
    )


def _exclude_visitors(df: DataFrame, visitors_df: DataFrame) -> DataFrame:
    keyed_df = df.withColumn(_VISITOR, normalize_text("visitor_id"))
    return join_lookup(keyed_df, visitors_df, [_VISITOR], "anti").select(*df.columns)
