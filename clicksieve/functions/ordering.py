"""Sort expressions for deterministic tie-breaking."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, struct


def ascending_nulls_last(*columns: Column | str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for window ordering."""
    return [asc_nulls_last(column) for column in columns]


def sort_key(**columns: Column) -> Column:
    """Build a struct that sorts like `ascending_nulls_last`, for use in `min` and `max`.

    Each keyword becomes a struct field, so its value can be read from the aggregated result.
    """
    fields = []
    for name, column in columns.items():
        fields += [column.isNull().alias(f"{name}_is_null"), column.alias(name)]
    return struct(*fields)
