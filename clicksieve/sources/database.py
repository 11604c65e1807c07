"""Read and write relational database tables over JDBC.

Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried task
can insert duplicates. Each load is therefore validated by row count before it is published: a
replacement by swapping in a staging table, an append by updating one row in a ledger table.
"""

import datetime as dt
import itertools
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clicksieve.errors import IncompleteWriteError, MissingInputError
from clicksieve.operators.quality import require_rows
from clicksieve.scratch import materialize, ensure_materialised, is_local_mode
from clicksieve.sources.tables import validate_delivery_name, create_empty_df

URL_SETTING = "spark.clicksieve.jdbc.url"

_MAX_LOAD_ATTEMPTS = 3
_LOAD_NUMBER = "load_number"

# Histogram ranges are subdivided until this many fit in one task's target row count.
_RANGES_PER_TASK = 4

# Table rename syntax, keyed by the database type in the JDBC URL.
_STANDARD_RENAME = "ALTER TABLE {old} RENAME TO {new_table}"
_RENAME_STATEMENTS = {
    "db2": "RENAME TABLE {old} TO {new_table}",
    "derby": "RENAME TABLE {old} TO {new_table}",
    "mariadb": "RENAME TABLE {old} TO {new}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new_table}'",
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection.

    Attributes:
        properties: User, password and any other options for Spark's JDBC source.
        connections: Maximum number of tasks that read or write concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database at `spark.clicksieve.jdbc.url`, or an embedded one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database. It is process-local, so it requires local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        url = f"jdbc:derby:memory:clicksieve{uuid.uuid4().hex};create=true"
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        return cls(spark, url, {"pushDownPredicate": "false"}, connections=4)

    @property
    def dialect(self):
        """Spark's JDBC dialect for this database."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def first_row(self, query: str) -> list[str | None]:
        """Return the first result row as strings, or an empty list if there are no rows."""
        return next(iter(self.fetch(query, 1)), [])

    def fetch(self, query: str, limit: int) -> list[list[str | None]]:
        """Return up to `limit` result rows, with values as strings."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(query)
            rows = []
            column_count = result_set.getMetaData().getColumnCount()
            while len(rows) < limit and result_set.next():
                rows.append([result_set.getString(i + 1) for i in range(column_count)])
            return rows

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. Other errors, such as a failed login, propagate."""
        try:
            self.first_row(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if self.dialect.isObjectNotFoundException(error.java_exception):
                return False
            raise
        return True

    @contextmanager
    def _transaction(self):
        # Connect the same way as Spark's JDBC reader, with the same jars, options and credentials.
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.properties))
        )
        with closing(
            self.dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that supports full overwrites and idempotent appends of named deliveries.

    Appended rows have an indexed `load_number` and are committed once the `<name>_loads` ledger
    records a delivery for that number. `read` filters out uncommitted rows, and any other reader
    should do the same.

    Attributes:
        name: `table` or `schema.table`, unquoted.
        split_by: Numeric, date or timestamp column used to partition parallel reads evenly.
            If omitted, a single task reads the table.
        schema: If set, a table that was never written is treated as empty rather than missing.
    """

    database: Database
    name: str
    split_by: str | None = None
    schema: StructType | str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", self.name):
            raise ValueError(f"{self.name!r} is not a plain table name")

    def read(self) -> DataFrame:
        """Read the committed rows lazily. Each action queries the database again."""
        database = self.database
        if not database.has_table(self.name):
            if self.schema is None:
                raise MissingInputError(f"Table {self.name} does not exist")
            return create_empty_df(database.spark, self.schema)
        predicates = self._even_ranges() if self.split_by else ["1 = 1"]
        if self._has_load_numbers():
            load_column = database.dialect.quoteIdentifier(_LOAD_NUMBER)
            committed_loads = (
                f"SELECT load_number FROM {self._ledger} WHERE delivery IS NOT NULL"
            )
            is_committed = (
                f"{load_column} IS NULL OR {load_column} IN ({committed_loads})"
            )
            predicates = [
                f"{predicate} AND ({is_committed})" for predicate in predicates
            ]
        return self._select(predicates).drop(_LOAD_NUMBER)

    def read_required(self) -> DataFrame:
        """Read the table, raising `EmptyInputError` if it has no rows."""
        return require_rows(self.read(), f"Table {self.name}")

    def snapshot(self) -> DataFrame:
        """Materialize the table in the shared folder so that it is fetched only once."""
        return materialize(self.read(), "snapshot")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. The table is recreated, so indexes and grants are lost.

        The swap is atomic on databases with transactional DDL. On others, the table is briefly
        missing between two renames, and the old data is dropped only after both succeed.
        """
        with self._side_table(df) as staging_table:
            statements = [self._rename(staging_table, self.name)]
            if self.database.has_table(self.name):
                backup_table = f"{staging_table}_old"
                statements = [
                    self._rename(self.name, backup_table),
                    *statements,
                    f"DROP TABLE {backup_table}",
                ]
            self.database.execute(*statements)

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append `df` directly to the table in parallel, unless the delivery is in the ledger."""
        database, ledger = self.database, self._ledger
        delivery_literal = f"'{validate_delivery_name(delivery)}'"
        self._prepare_for_appends(df)
        if database.first_row(
            f"SELECT load_number FROM {ledger} WHERE delivery = {delivery_literal}"
        ):
            return
        df = df if df.is_cached else ensure_materialised(df, "load")
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            load_number = self._discard_unfinished_load() + 1
            database.execute(
                f"INSERT INTO {ledger} (load_number) VALUES ({load_number})"
            )
            self._write(df.withColumn(_LOAD_NUMBER, lit(load_number)), self.name)
            if (
                int(
                    database.first_row(f"SELECT COUNT(*) {self._rows_of(load_number)}")[
                        0
                    ]
                )
                == expected_count
            ):
                load_filter = f"load_number = {load_number}"
                database.execute(
                    f"UPDATE {ledger} SET delivery = {delivery_literal} WHERE {load_filter}"
                )
                return
        self._discard_unfinished_load()
        raise IncompleteWriteError(
            f"Could not load exactly {expected_count} rows for {self.name}"
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys` by rewriting the whole table."""
        existing_df = self.read()
        unmatched_df = existing_df.join(df, list(keys), "anti").select(
            *existing_df.columns
        )
        self.replace(unmatched_df.unionByName(df))

    @property
    def _ledger(self) -> str:
        return f"{self.name}_loads"

    def _select(self, predicates: list[str]) -> DataFrame:
        database = self.database
        options = {"fetchsize": "10000", **database.properties}
        reader = database.spark.read
        return reader.jdbc(
            database.url, self.name, predicates=predicates, properties=options
        )

    def _has_load_numbers(self) -> bool:
        return _LOAD_NUMBER in self._select([]).columns

    def _rows_of(self, load_number: int) -> str:
        column = self.database.dialect.quoteIdentifier(_LOAD_NUMBER)
        return f"FROM {self.name} WHERE {column} = {load_number}"

    def _prepare_for_appends(self, df: DataFrame) -> None:
        database = self.database
        if not database.has_table(self._ledger):
            columns = "load_number INTEGER NOT NULL PRIMARY KEY, delivery VARCHAR(128)"
            database.execute(f"CREATE TABLE {self._ledger} ({columns})")
        if not database.has_table(self.name):
            self._write(df.limit(0), self.name)
        if not self._has_load_numbers():
            column = database.dialect.quoteIdentifier(_LOAD_NUMBER)
            database.execute(
                f"ALTER TABLE {self.name} ADD {column} INTEGER",
                f"CREATE INDEX loads_{uuid.uuid4().hex[:12]} ON {self.name} ({column})",
            )

    def _discard_unfinished_load(self) -> int:
        """Delete the latest load's rows if it was never committed, and return its load number."""
        latest_load_query = f"SELECT load_number, delivery FROM {self._ledger} ORDER BY load_number DESC"
        load_number, delivery = self.database.first_row(latest_load_query) or ("0", "")
        if delivery is None:
            self.database.execute(f"DELETE {self._rows_of(int(load_number))}")
        return int(load_number)

    @contextmanager
    def _side_table(self, df: DataFrame) -> Iterator[str]:
        """Load `df` into a new staging table, validate the row count and yield the table name.

        The staging table is dropped on exit unless it was renamed.
        """
        database = self.database
        df = df if df.is_cached else ensure_materialised(df, "load")
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
            try:
                self._write(df, staging_table)
                if (
                    int(database.first_row(f"SELECT COUNT(*) FROM {staging_table}")[0])
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                if database.has_table(staging_table):
                    database.execute(f"DROP TABLE {staging_table}")
        raise IncompleteWriteError(
            f"Could not load exactly {expected_count} rows for {self.name}"
        )

    def _write(self, df: DataFrame, table_name: str) -> None:
        database = self.database
        options = {"numPartitions": str(database.connections), **database.properties}
        df.write.jdbc(database.url, table_name, "append", options)

    def _rename(self, old_name: str, new_name: str) -> str:
        template = _RENAME_STATEMENTS.get(
            self.database.url.split(":")[1], _STANDARD_RENAME
        )
        return template.format(
            old=old_name, new=new_name, new_table=new_name.rpartition(".")[2]
        )

    def _even_ranges(self) -> list[str]:
        """Build predicates that partition the table on `split_by` into similar row counts.

        The database counts rows per range, and oversized ranges are subdivided and recounted, so
        outliers cost an extra query. Only rows that share the same value cannot be split.
        """
        column = self.database.dialect.quoteIdentifier(self.split_by)
        buckets = self._histogram(column, [])
        rows_per_task = sum(b.rows for b in buckets) / self.database.connections
        max_rows = max(1, rows_per_task / _RANGES_PER_TASK)
        while oversized := [b for b in buckets if b.rows > max_rows and b.low < b.high]:
            bounds = {
                bound
                for b in oversized
                for bound in b.cuts(2 * math.ceil(b.rows / max_rows))
            }
            refined_buckets = self._histogram(
                column, sorted(bounds | {b.low for b in buckets})
            )
            if len(refined_buckets) == len(buckets):
                break
            buckets = refined_buckets

        row_offsets = itertools.accumulate((b.rows for b in buckets), initial=0)
        partitions = itertools.groupby(
            zip(buckets, row_offsets), lambda pair: pair[1] // rows_per_task
        )
        bounds = [_to_sql_literal(next(group)[0].low) for _, group in partitions][1:]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in itertools.pairwise(bounds)
        )
        return [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _histogram(self, column: str, bounds: list) -> list["_Range"]:
        def build_bucket_expr(first: int, last: int) -> str:
            if first == last:
                return str(first)
            middle = (first + last) // 2
            lower_expr = build_bucket_expr(first, middle)
            upper_expr = build_bucket_expr(middle + 1, last)
            return f"CASE WHEN {column} < {_to_sql_literal(bounds[middle])} THEN {lower_expr} ELSE {upper_expr} END"

        bucket_query = f"SELECT {column} AS v, {build_bucket_expr(0, len(bounds))} AS p FROM {self.name}"
        query = f"SELECT MIN(v), MAX(v), COUNT(*) FROM ({bucket_query}) t WHERE v IS NOT NULL GROUP BY p"
        rows = self.database.fetch(query, len(bounds) + 1)
        return sorted(
            _Range(_parse_jdbc_value(low), _parse_jdbc_value(high), int(count))
            for low, high, count in rows
        )


class _Range(NamedTuple):
    low: Decimal | dt.date
    high: Decimal | dt.date
    rows: int

    def cuts(self, num_splits: int) -> list[Decimal | dt.date]:
        """Return evenly spaced split points. The last is `high`, which guarantees progress."""
        offsets = [
            (self.high - self.low) * i / num_splits for i in range(1, num_splits)
        ]
        if isinstance(self.low, Decimal):
            offsets = [round(offset, 6) for offset in offsets]
        return [*(self.low + offset for offset in offsets), self.high]


def _parse_jdbc_value(text: str) -> Decimal | dt.date:
    """Parse a JDBC string value as a number, date or timestamp."""
    if not re.match(r"\d{4}-\d\d-", text):
        return Decimal(text)
    if len(text) == len("yyyy-mm-dd"):
        return dt.date.fromisoformat(text)
    padded = re.sub(r"\.(\d+)", lambda fraction: f".{fraction[1]:0<6.6}", text)
    return dt.datetime.fromisoformat(padded)


def _to_sql_literal(value: Decimal | dt.date) -> str:
    return f"{value:f}" if isinstance(value, Decimal) else f"'{value}'"
