"""Apply a dataset's cleansing rules to batch or streaming DataFrames."""

from pyspark.sql import DataFrame

from clicksieve.datasets import Dataset
from clicksieve.operators import columns
from clicksieve.operators.keys import rejected_rows, valid_rows


def clean(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast, trim and case-normalize the dataset's columns, keeping all rows and other columns.

    Lower-case columns are upper-cased first, so that spellings such as `Straße` and
    `STRASSE` normalize to the same value.
    """
    string_columns = [name for name in dataset.columns if name not in dataset.types]
    return (
        raw_df.transform(columns.cast, dataset.types)
        .transform(columns.trim, string_columns)
        .transform(columns.upper, string_columns)
        .transform(columns.lower, dataset.lower_case)
    )


def get_accepted_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the cleaned rows with a valid key, including duplicates."""
    return valid_rows(clean(raw_df, dataset), dataset.keys)


def get_rejected_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the cleaned rows with an invalid key, flagged for quarantine."""
    return rejected_rows(clean(raw_df, dataset), dataset.keys)
