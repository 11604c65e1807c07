"""Trim, case-convert and cast columns. Each is a single projection, for batch or streaming."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StringType

from clicksieve.functions.parsing import TIME_FORMAT, parse_value


def quoted_col(name: str) -> Column:
    """Reference a top-level column by quoted name, since file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the named columns is missing from `df`."""
    available = df.columns
    if missing := [name for name in names if name not in available]:
        raise ValueError(f"Unknown columns {missing}; the rows have {available}")


def trim(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces from `columns` (default: all string columns).

    As in `upper` and `lower`, any non-string column listed in `columns` is cast to string.
    """
    return _transform_string_columns(df, columns, F.trim)


def upper(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Upper-case `columns` (default: all string columns)."""
    return _transform_string_columns(df, columns, F.upper)


def lower(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Lower-case `columns` (default: all string columns)."""
    return _transform_string_columns(df, columns, F.lower)


def cast(
    df: DataFrame,
    types: Mapping[str, str],
    time_format: str = TIME_FORMAT,
    failure_flag: str | None = None,
) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null.

    Args:
        types: Spark type name for each column, such as `{"item_price": "decimal(12,2)"}`.
        time_format: Datetime pattern for parsing strings as `timestamp`.
        failure_flag: Name of a column to add, true where a non-null value became null.

    Raises:
        ValueError: A column or a type is unknown.
    """
    require_columns(df, types)
    converted, cast_failed = {}, lit(False)
    for name, type_name in types.items():
        source = quoted_col(name)
        target_type = _parse_data_type(type_name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        converted[name] = (
            parse_value(source, target_type, time_format)
            if is_string
            else source.try_cast(target_type)
        )
        cast_failed |= source.isNotNull() & converted[name].isNull()
    if failure_flag:
        converted[failure_flag] = cast_failed
    return df.withColumns(converted)


def _parse_data_type(type_name: str) -> DataType:
    try:
        return DataType.fromDDL(type_name)
    except PySparkException as error:
        raise ValueError(f"Unknown type {type_name!r}") from error


def _transform_string_columns(
    df: DataFrame, columns: Sequence[str] | None, func: Callable[[Column], Column]
) -> DataFrame:
    if columns is None:
        columns = [name for name, type_name in df.dtypes if type_name == "string"]
    require_columns(df, columns)
    return df.withColumns(
        {name: func(quoted_col(name).cast("string")) for name in columns}
    )
