"""JDBC access to staging tables in a relational database."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.loads import LoadCounts, filter_new_rows
from ledgerloom.schemas import LONG, TEXT, layout
from ledgerloom.session import is_local
from ledgerloom.sources.frames import create_small_df
from ledgerloom.workspace import materialize_with_metric

JDBC_CONFIG_PREFIX = "spark.ledgerloom.jdbc."

# Ids are mostly UUIDs, so their leading hex digit partitions a table evenly. These bounds sort the same in any collation.
KEY_SPLITS = ("2", "4", "6", "8", "a", "c", "e")
MAX_UPLOADS = 3

# A failed insert is much slower than a successful one, so search a range in many chunks instead of bisecting it.
ERROR_SEARCH_CHUNKS = 128

# SQLSTATE classes for connection, transaction, statement and server errors, as opposed to row-level errors.
NON_ROW_SQLSTATE_CLASSES = ("08", "25", "28", "40", "42", "53", "57", "58", "HY")

_ROW_ERROR_SCHEMA = layout(load_row=LONG, error=TEXT)

logger = logging.getLogger(__name__)


class RejectedRowError(RuntimeError):
    """Raised when the database rejects a load. ``row`` holds the rejected row's values, lineage and ``error``."""

    def __init__(self, table: str, row: dict):
        super().__init__(f"{table} refused the row {row}")
        self.row = row


@dataclass(frozen=True)
class DatabaseTable:
    """A table with a string ``key`` column. ``properties`` are JDBC connection properties, including any credentials."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    name: str
    key: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str, key: str) -> "DatabaseTable":
        """Build an instance from the session's ``spark.ledgerloom.jdbc.url`` and ``.table`` settings.

        ``.user`` and ``.password`` are passed to the connection. A local session without a URL gets a new in-memory
        Derby database, visible only to its own process.
        """
        settings = {
            option: spark.conf.get(JDBC_CONFIG_PREFIX + option, None)
            for option in ("url", "table", "user", "password")
        }
        url = settings.pop("url") or _in_memory_url(spark)
        name = settings.pop("table") or name
        return cls(
            spark,
            url,
            name,
            key,
            {option: value for option, value in settings.items() if value is not None},
        )

    def read(self) -> DataFrame:
        """Read all rows using one connection per key range. Only the selected columns are fetched."""
        key = self._quote(self.key)
        predicates = [
            f"{key} >= '{low}' AND {key} < '{high}'"
            for low, high in pairwise(KEY_SPLITS)
        ]
        predicates += [
            f"{key} < '{KEY_SPLITS[0]}' OR {key} IS NULL",
            f"{key} >= '{KEY_SPLITS[-1]}'",
        ]
        return self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=dict(self.properties)
        )

    def create_if_missing(
        self,
        df: DataFrame,
        key_length: int = 4000,
        checks: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table from ``df``, whose keys must not be null. Do nothing if the table already exists.

        ``checks`` maps columns to CHECK constraint conditions, such as ``">= 0"``.
        """
        if self._exists():
            return
        self._write(
            df,
            "errorifexists",
            createTableColumnTypes=f"{self.key} VARCHAR({key_length})",
        )
        for column, condition in (checks or {}).items():
            self._execute(
                f"ALTER TABLE {self.name} ADD CHECK ({self._quote(column)} {condition})"
            )

    def load_new_rows(
        self, df: DataFrame, keys: Sequence[str] = (), origin: Sequence[str] = ()
    ) -> LoadCounts:
        """:meth:`append` rows whose ``keys`` are not already in the table. ``keys`` defaults to the table's key.

        Keys are compared in Spark, so case and trailing spaces are significant regardless of the database's collation.
        """
        batch, extracted_count = materialize_with_metric(df, "count(1)")
        counts = LoadCounts(
            extracted_count,
            self.append(
                filter_new_rows(batch, self.read(), keys or [self.key]), origin
            ),
        )
        logger.info("%s: %s", self.name, counts._asdict())
        return counts

    def append(self, df: DataFrame, origin: Sequence[str] = ()) -> int:
        """Insert ``df`` in one transaction using an explicit column list, and return the inserted row count.

        The ``origin`` lineage columns are not stored. They identify a row's source in :class:`RejectedRowError`.
        """
        inserted_count, rejected_df = self.append_loads(df, [], origin)
        if not inserted_count and (row := rejected_df.first()):
            raise RejectedRowError(self.name, row.asDict())
        return inserted_count

    def append_loads(
        self, df: DataFrame, load_keys: Sequence[str], origin: Sequence[str]
    ) -> tuple[int, DataFrame]:
        """Group rows into loads by ``load_keys`` and insert each load atomically, leaving validation to the database.

        Returns the inserted row count and the first rejected row of each failed load, ordered by ``origin``, with
        the database's ``error``.

        Spark commits each partition independently, so rows are numbered and uploaded in parallel to a scratch table,
        then copied within the database by ``INSERT ... SELECT``. A task retried after committing leaves duplicates
        in the scratch table; a row count check detects this and restarts the upload.
        """
        sorted_df = df.orderBy(*load_keys, *origin, self.key).withColumn(
            "load_row", F.monotonically_increasing_id()
        )
        numbered_df, (row_count, max_row_id) = materialize_with_metric(
            sorted_df, "array(count(1), max(load_row))"
        )
        load_bounds = numbered_df.groupBy(*load_keys).agg(
            F.expr("min(load_row) AS load_start"), F.expr("max(load_row) AS load_end")
        )
        global_bounds = {
            "load_start": F.lit(0).cast(LONG),
            "load_end": F.lit(max_row_id).cast(LONG),
        }
        upload_df = (
            lookup_join(numbered_df, load_bounds, load_keys)
            if load_keys
            else numbered_df.withColumns(global_bounds)
        ).drop(*origin)

        inserted_count, rejections = 0, []
        if row_count:
            with self._uploaded(upload_df, row_count) as scratch:
                inserted_count, rejections = self._move_loads(
                    scratch, df.drop(*origin).columns, max_row_id
                )
        logger.info(
            "%s: %s of %s rows inserted, %s loads refused",
            self.name,
            inserted_count,
            row_count,
            len(rejections),
        )
        return inserted_count, numbered_df.join(
            create_small_df(self.spark, rejections, _ROW_ERROR_SCHEMA), "load_row"
        ).drop("load_row")

    def _move_loads(
        self, scratch: "DatabaseTable", columns: Sequence[str], max_row_id: int
    ) -> tuple[int, list[dict]]:
        """Try to insert all loads at once. If one is rejected, commit the preceding loads and resume after it.

        After a rejection, the batch size resets to one load and doubles with each successful insert, so the cost of
        a rejection does not depend on how many rows follow it.
        """
        column_list, row_id_column = ", ".join(map(self._quote, columns)), self._quote(
            "load_row"
        )
        inserted_count, rejections, start, batch_size = 0, [], 0, max_row_id
        with self._connect() as connection:
            connection.setAutoCommit(False)
            insert_statement = connection.prepareStatement(
                f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {scratch.name} WHERE {row_id_column} BETWEEN ? AND ?"
            )
            # Row ids have gaps between partitions; an id in a gap resolves to the next row.
            bounds_statement = connection.prepareStatement(
                f"SELECT {self._quote('load_start')}, {self._quote('load_end')} FROM {scratch.name} "
                f"WHERE {row_id_column} = (SELECT MIN({row_id_column}) FROM {scratch.name} WHERE {row_id_column} >= ?)"
            )

            def get_load_bounds(row_id: int) -> tuple[int, int]:
                bounds_statement.setLong(1, row_id)
                try:
                    with closing(bounds_statement.executeQuery()) as result:
                        result.next()
                        return result.getLong(1), result.getLong(2)
                finally:
                    connection.rollback()

            def try_insert(low: int, high: int, commit: bool = False) -> str | None:
                nonlocal inserted_count
                insert_statement.setLong(1, low)
                insert_statement.setLong(2, high)
                try:
                    row_count = insert_statement.executeUpdate()
                    if commit:
                        connection.commit()
                        inserted_count += row_count
                except Py4JJavaError as exc:
                    if (exc.java_exception.getSQLState() or "").startswith(
                        NON_ROW_SQLSTATE_CLASSES
                    ):
                        raise
                    return exc.java_exception.toString()
                finally:
                    connection.rollback()
                return None

            while start <= max_row_id:
                end = (
                    get_load_bounds(start + batch_size)[1]
                    if start + batch_size < max_row_id
                    else max_row_id
                )
                if not try_insert(start, end, commit=True):
                    start, batch_size = end + 1, 2 * (end + 1 - start)
                    continue
                rejected_row_id, error = _first_refused(try_insert, start, end)
                load_start, load_end = get_load_bounds(rejected_row_id)
                if not error or try_insert(start, load_start - 1, commit=True):
                    raise RuntimeError(
                        f"{self.name} refuses rows only together: {try_insert(start, end)}"
                    )
                rejections.append({"load_row": rejected_row_id, "error": error})
                start, batch_size = load_end + 1, 0
        return inserted_count, rejections

    @contextmanager
    def _uploaded(
        self, df: DataFrame, expected_count: int
    ) -> Iterator["DatabaseTable"]:
        for _ in range(MAX_UPLOADS):
            suffix = f"load_{uuid.uuid4().hex[:12]}"
            scratch = replace(self, name=f"{self.name}_{suffix}")
            scratch._write(df.limit(0), "errorifexists")
            try:
                scratch._write(df, "append")
                if self._numbers(f"SELECT COUNT(*) FROM {scratch.name}") == [
                    expected_count
                ]:
                    self._execute(
                        f"CREATE INDEX {suffix} ON {scratch.name} ({self._quote('load_row')})"
                    )
                    yield scratch
                    return
            finally:
                self._execute(f"DROP TABLE {scratch.name}")
        raise RuntimeError(
            f"{MAX_UPLOADS} uploads for {self.name} did not hold exactly {expected_count} rows"
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.write.options(numPartitions=self.connections, **options)
        writer.jdbc(self.url, self.name, mode, dict(self.properties))

    def _quote(self, column: str) -> str:
        return (
            getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _execute(self, statement: str) -> None:
        with self._connect() as connection:
            connection.createStatement().executeUpdate(statement)

    def _numbers(self, query: str) -> list[int]:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(1 + index)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _exists(self) -> bool:
        """Return whether the table exists. Unrelated query errors also return False and surface during table creation."""
        try:
            return bool(self._numbers(f"SELECT COUNT(*) FROM {self.name} WHERE 1 = 0"))
        except Py4JJavaError:
            return False


def _first_refused(
    try_insert: Callable[[int, int], str | None], low: int, high: int
) -> tuple[int, str | None]:
    """Return the id and error of the first rejected row in a failed range.

    The error is None if no row fails on its own. Every trial insert is rolled back.
    """
    chunk_size = (high - low) // ERROR_SEARCH_CHUNKS + 1
    for chunk_start in range(low, high + 1, chunk_size):
        chunk_end = min(chunk_start + chunk_size - 1, high)
        if error := try_insert(chunk_start, chunk_end):
            return (
                (chunk_start, error)
                if chunk_start == chunk_end
                else _first_refused(try_insert, chunk_start, chunk_end)
            )
    return low, None


def _in_memory_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach."
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:staging_{uuid.uuid4().hex};create=true"
