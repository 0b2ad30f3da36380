"""Relational database tables accessed over JDBC.

Executors cannot share a transaction, so each write batch-inserts into its own staging table. A single
database transaction then copies the rows to the target table, where constraints are enforced.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallystar.scratch import is_local_mode, new_scratch_path
from tallystar.sources.tables import ColumnMaxima, Table, TableSpec

JDBC_URL_KEY = "spark.tallystar.jdbc.url"
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types for indexable text, regular text, unbounded text and timestamps without time zone.

    Some databases ignore trailing spaces when comparing strings. For those, ``length_of`` defines a computed
    length column that is added to the unique key, so that IDs differing only in trailing spaces remain distinct.
    """

    key_text: str
    text: str
    long_text: str
    timestamp: str
    length_of: str | None = None


# Keyed by JDBC URL subprotocol.
DIALECTS = {
    "derby": Dialect(
        "VARCHAR(1024)",
        "VARCHAR(32672)",
        "CLOB",
        "TIMESTAMP",
        "INT GENERATED ALWAYS AS (LENGTH({}))",
    ),
    "postgresql": Dialect("TEXT", "TEXT", "TEXT", "TIMESTAMP"),
    "sqlserver": Dialect(
        "NVARCHAR(255) COLLATE Latin1_General_BIN2",
        "NVARCHAR(MAX)",
        "NVARCHAR(MAX)",
        "DATETIME2",
        "AS DATALENGTH({})",
    ),
}


@dataclass(frozen=True)
class Database:
    """A database accessible to all executors. ``properties``, including credentials, apply to every connection."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect, determined from the JDBC URL."""
        match = re.match(r"jdbc:(\w+):", self.url)
        if match is None or match[1] not in DIALECTS:
            raise ValueError(
                f"the URL must start with jdbc: and one of {sorted(DIALECTS)}"
            )
        return DIALECTS[match[1]]

    def table(self, spec: TableSpec) -> "DatabaseTable":
        """Return the table for ``spec``. It does not need to exist yet."""
        return DatabaseTable(self, spec)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers. Nulls are returned as 0."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._transaction() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
            return False


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``JDBC_URL_KEY``, or a new embedded one in the scratch directory if unset.

    The embedded database is Spark's bundled Derby. It opens no port, so it is only accessible in-process.
    """
    if url := spark.conf.get(JDBC_URL_KEY, None):
        yield Database(spark, url)
        return
    database_dir = new_scratch_path(spark, "database")
    if not (is_local_mode(spark) and database_dir.startswith("file:")):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    path = database_dir.removeprefix("file:")
    for name, value in {
        "derby.stream.error.file": f"{path}.log",
        "derby.storage.pageCacheSize": "16000",
    }.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    Database(spark, f"jdbc:derby:{path};create=true").execute()
    try:
        yield Database(spark, f"jdbc:derby:{path}")
    finally:
        # Derby reports a clean shutdown as an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"jdbc:derby:{path};shutdown=true").execute()


def _quote_identifiers(*names: str) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


class DatabaseTable(Table):
    """A database table that enforces the constraints in its spec."""

    def __init__(self, database: Database, spec: TableSpec):
        super().__init__(database.spark, spec)
        self._database = database
        self._name = _quote_identifiers(spec.name)

    def exists(self) -> bool:
        return self._database.has_table(self.spec.name)

    def create(self) -> None:
        if self.exists():
            return
        spec = self.spec
        length_template = self._database.dialect.length_of
        padded_cols = [
            name
            for name in spec.unique
            if length_template and spec.schema[name] == "string"
        ]
        length_cols = {
            f"{name}_length": length_template.format(_quote_identifiers(name))
            for name in padded_cols
        }
        key_constraints = {
            "PRIMARY KEY": spec.key,
            "UNIQUE": (*spec.unique, *length_cols),
        }
        not_null = dict.fromkeys(spec.never_null, "NOT NULL")
        clauses = [
            *[
                f"{_quote_identifiers(name)} {self._type_of(name)} {not_null.get(name, '')}"
                for name in spec.schema
            ],
            *[
                f"{_quote_identifiers(name)} {definition}"
                for name, definition in length_cols.items()
            ],
            *[
                f"{constraint} ({_quote_identifiers(*keys)})"
                for constraint, keys in key_constraints.items()
                if keys
            ],
            *[
                f"FOREIGN KEY ({_quote_identifiers(key)}) REFERENCES {_quote_identifiers(parent.name)}"
                for key, parent in spec.parents.items()
            ],
        ]
        self._database.execute(f"CREATE TABLE {self._name} ({', '.join(clauses)})")

    def drop(self) -> None:
        if self.exists():
            self._database.execute(f"DROP TABLE {self._name}")

    def read(self) -> DataFrame:
        """Read the table, in parallel by range if it has an integer key. Filters and projections are pushed down."""
        options = {
            **self._options(self._name),
            "fetchsize": self._database.batch_size,
            "preferTimestampNTZ": True,
        }
        if self.spec.key and self.spec.schema[key := self.spec.key[0]] == "bigint":
            min_key, max_key = self._database.numbers(
                f"SELECT MIN({_quote_identifiers(key)}), MAX({_quote_identifiers(key)}) FROM {self._name}"
            )
            num_partitions = min(
                self._database.connections,
                (max_key - min_key) // self._database.batch_size + 1,
            )
            options |= {
                "partitionColumn": key,
                "lowerBound": min_key,
                "upperBound": max_key + 1,
                "numPartitions": num_partitions,
            }
        return self.spec.conform(
            self.spark.read.format("jdbc").options(**options).load()
        )

    def append(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        with self._staged(df) as staging_table:
            self._database.execute(self._insert_from(staging_table))

    def replace(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        with self._staged(df) as staging_table:
            self._database.execute(
                f"DELETE FROM {self._name}", self._insert_from(staging_table)
            )

    def upsert(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        """Update, then insert, in one transaction, so that expiring a row version and adding the next is atomic."""
        keys = self.spec.key
        join_condition = " AND ".join(
            f"s.{_quote_identifiers(key)} = {self._name}.{_quote_identifiers(key)}"
            for key in keys
        )
        with self._staged(df) as staging_table:
            self._database.execute(
                f"CREATE UNIQUE INDEX {_quote_identifiers(uuid4().hex)} ON {staging_table} ({_quote_identifiers(*keys)})"
            )
            match_clause = f"FROM {staging_table} s WHERE {join_condition}"
            non_key_cols = [name for name in self.spec.schema if name not in keys]
            assignments = [
                f"{_quote_identifiers(name)} = (SELECT {self._staged_value(name)} {match_clause})"
                for name in non_key_cols
            ]
            self._database.execute(
                f"UPDATE {self._name} SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 {match_clause})",
                f"{self._insert_from(staging_table)} WHERE NOT EXISTS (SELECT 1 FROM {self._name} WHERE {join_condition})",
            )

    def _type_of(self, name: str) -> str:
        spec = self.spec
        dialect = self._database.dialect
        if spec.schema[name] != "string":
            return (
                dialect.timestamp
                if spec.schema[name] == "timestamp_ntz"
                else spec.schema[name].upper()
            )
        if name in (*spec.key, *spec.unique, *spec.parents):
            return dialect.key_text
        return dialect.long_text if name in spec.long_text else dialect.text

    def _options(self, table: str) -> dict[str, object]:
        return {
            **self._database.properties,
            "url": self._database.url,
            "dbtable": table,
        }

    def _staged_value(self, name: str) -> str:
        """Return the SQL expression for a staging column, with a cast where needed.

        Spark stages all strings as the unbounded text type, which some databases do not convert implicitly.
        """
        is_short_text = (
            self.spec.schema[name] == "string" and name not in self.spec.long_text
        )
        return (
            f"CAST(s.{_quote_identifiers(name)} AS {self._database.dialect.text})"
            if is_short_text
            else f"s.{_quote_identifiers(name)}"
        )

    def _insert_from(self, staging_table: str) -> str:
        values = ", ".join(map(self._staged_value, self.spec.schema))
        return f"INSERT INTO {self._name} ({_quote_identifiers(*self.spec.schema)}) SELECT {values} FROM {staging_table} s"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the quoted name of a new staging table containing each row exactly once, and drop it on exit.

        A task that is lost just after committing is retried and inserts duplicates. A row count check detects
        this, and the write is then retried with a new staging table.
        """
        database = self._database
        df = self.spec.conform(df)
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            name = f"staging_{uuid4().hex}"
            try:
                writer = df.write.format("jdbc").options(
                    **self._options(_quote_identifiers(name))
                )
                writer.options(
                    batchsize=database.batch_size, numPartitions=database.connections
                ).save()
                if database.numbers(
                    f"SELECT COUNT(*) FROM {_quote_identifiers(name)}"
                ) == [expected_count]:
                    yield _quote_identifiers(name)
                    return
            finally:
                if database.has_table(name):
                    database.execute(f"DROP TABLE {_quote_identifiers(name)}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.spec.name}"
        )
