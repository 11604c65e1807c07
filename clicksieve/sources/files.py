"""Read and write files in any format that Spark supports."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.errors import EmptyInputError, MissingInputError
from clicksieve.operators.quality import require_rows
from clicksieve.sources import filesystem
from clicksieve.sources.csv import read_csv

# Maximum bytes that one micro-batch reads from a backlog of files.
DELIVERY_BYTES = 256 * 2**30

# CSV follows RFC 4180 and preserves leading and trailing whitespace.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "enforceSchema": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
    },
    "json": {"primitivesAsString": True, "timeZone": "UTC"},
}


def text_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


def get_format_options(file_format: str, **options) -> dict:
    """Return the default reader and writer options for a format, overridden by `options`."""
    return {**_FORMAT_OPTIONS.get(file_format.lower(), {}), **options}


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read a file, folder or glob without type inference. CSV column names come from the header.

    CSV is read with `read_csv`, unless custom `options` are given, which require Spark's reader.

    Raises:
        MissingInputError: `path` does not exist.
        EmptyInputError: The input contains no rows.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    if file_format.lower() == "csv" and not options:
        return read_csv(spark, path, schema)
    reader = spark.read.options(**get_format_options(file_format, **options))
    try:
        df = reader.load(path, file_format, schema)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyInputError(f"{path} has no data files") from error
        raise
    return require_rows(df, path)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Read existing and newly arriving files in a folder as a stream."""
    stream_options = {
        "maxBytesPerTrigger": DELIVERY_BYTES,
        **get_format_options(file_format, **options),
    }
    return spark.readStream.options(**stream_options).load(path, file_format, schema)


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Append `df` to a folder, using format options compatible with `read_files`."""
    writer = df.write.options(**get_format_options(file_format, **options))
    writer.save(path, file_format, "append", list(partition_by) or None)


def write_once(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write `df` to `path` unless it exists. The folder is published only once it is complete."""
    if not filesystem.exists(df.sparkSession, path):
        # Spark's readers skip names that begin with an underscore.
        staging_path = f"{path.rpartition('/')[0]}/_incoming-{uuid.uuid4().hex}"
        write_files(df, staging_path, file_format, partition_by, **options)
        filesystem.publish_folder(df.sparkSession, staging_path, path)
