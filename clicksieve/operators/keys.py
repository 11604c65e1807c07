"""Detect rows with null or null-like keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from clicksieve.functions.text import is_null_like
from clicksieve.operators.columns import quoted_col

NULL_FLAG = "null_flag"


def has_null_key(keys: Sequence[str], whole_value: bool = False) -> Column:
    """Return whether any key column is null-like, as defined by `is_null_like`."""
    if not keys:
        raise ValueError("At least one key column is needed")
    return reduce(
        operator.or_, (is_null_like(quoted_col(key), whole_value) for key in keys)
    )


def valid_rows(
    df: DataFrame, keys: Sequence[str], whole_value: bool = False
) -> DataFrame:
    """Return the rows with a valid key, the complement of `rejected_rows`."""
    return df.filter(~has_null_key(keys, whole_value))


def rejected_rows(
    df: DataFrame, keys: Sequence[str], whole_value: bool = False
) -> DataFrame:
    """Return the rows with a null-like key, marked with `null_flag` for quarantine."""
    return df.filter(has_null_key(keys, whole_value)).withColumn(NULL_FLAG, lit(True))
