"""JDBC source and sink for relational databases."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.blotter.jdbc."
MAX_WRITE_ATTEMPTS = 3
ROWS_PER_BATCH = 10_000


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


@dataclass(frozen=True)
class Database:
    """A database with transactional DDL, such as PostgreSQL. Its JDBC driver must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create an instance from ``spark.blotter.jdbc.url``, ``.user`` and ``.password``, or None if no URL is set."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        url = settings.pop("url")
        return (
            cls(spark, url, {name: value for name, value in settings.items() if value})
            if url
            else None
        )

    @classmethod
    def in_process(cls, spark: SparkSession, name: str) -> "Database":
        """Return an in-memory Derby database for experiments. It is only visible in-process, so requires local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors cannot reach an in-process database; set {SETTINGS_PREFIX}url"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def read_table(
        self, schema: str, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a table, using parallel connections if ``split_on`` names an integer partition column."""
        qualified_name = _quote_identifier(schema, table)
        partition_options = {}
        if split_on:
            partition_column = _quote_identifier(split_on)
            min_value, max_value = self._numbers(
                f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {qualified_name}"
            )
            partition_options = {
                "column": partition_column,
                "lowerBound": min_value,
                "upperBound": max_value + 1,
                "numPartitions": self.connections,
            }
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=ROWS_PER_BATCH
        )
        return reader.jdbc(
            self.url,
            qualified_name,
            properties=dict(self.credentials),
            **partition_options,
        )

    def replace_tables(self, schema: str, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace tables atomically by loading staging tables and swapping them in within one transaction."""
        with self._transaction() as connection:
            if not _result_set_contains(
                connection.getMetaData().getSchemas(None, schema), "TABLE_SCHEM", schema
            ):
                _execute(connection, f"CREATE SCHEMA {_quote_identifier(schema)}")
        for table, df in tables.items():
            self._fill(_quote_identifier(schema, f"{table}__incoming"), df)
        rename_template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as connection:
            for table in tables:
                if _result_set_contains(
                    connection.getMetaData().getTables(None, schema, table, None),
                    "TABLE_NAME",
                    table,
                ):
                    _execute(
                        connection, f"DROP TABLE {_quote_identifier(schema, table)}"
                    )
                _execute(
                    connection,
                    rename_template.format(
                        _quote_identifier(schema, f"{table}__incoming"),
                        _quote_identifier(table),
                    ),
                )

    def _fill(self, qualified_name: str, df: DataFrame) -> None:
        """Write all rows exactly once, retrying on a row count mismatch.

        If an executor is lost just after a task commits, the task is rerun and inserts duplicate rows.
        The row count check detects this.
        """
        expected_count = df.count()
        writer = df.write.mode("overwrite").options(
            numPartitions=self.connections, batchsize=ROWS_PER_BATCH
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, qualified_name, properties=dict(self.credentials))
            if self._numbers(f"SELECT COUNT(*) FROM {qualified_name}") == [
                expected_count
            ]:
                return
        raise RuntimeError(
            f"{qualified_name} did not receive exactly {expected_count} rows in {MAX_WRITE_ATTEMPTS} attempts"
        )

    def _numbers(self, query: str) -> list[int]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.PythonUtils.toScalaMap(dict(self.credentials))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        # Use Spark's connection factory because it also finds JDBC drivers added with --jars or --packages.
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _execute(connection, statement: str) -> None:
    connection.createStatement().executeUpdate(statement)


def _result_set_contains(result_set, column: str, value: str) -> bool:
    try:
        while result_set.next():
            if result_set.getString(column) == value:
                return True
        return False
    finally:
        result_set.close()
