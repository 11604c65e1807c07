"""Exceptions that callers may want to handle separately."""


class MissingInputError(Exception):
    """An input file, folder or table does not exist."""


class EmptyInputError(Exception):
    """An input exists but contains no rows."""


class QualityCheckError(Exception):
    """Rows failed a null or duplicate check."""


class IncompleteWriteError(Exception):
    """The rows in the database do not match the rows sent; the target table is unchanged."""


class UnfinishedIngestError(Exception):
    """Ingestion timed out before the topics were drained; repeat the same run to resume."""
