"""Run SQL against a JDBC database, a data warehouse or the Spark catalog."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# JDBC constant for the strictest isolation level.
_TRANSACTION_SERIALIZABLE = 8


def read_database(
    spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Push a query down to a JDBC database and return the result with the database's schema.

    ``options`` are Spark's JDBC options. The query is sent as a subquery, so that
    ``partitionColumn``, its bounds and ``numPartitions`` can parallelize a large read.
    """
    reader = spark.read.format("jdbc").options(**(options or {}))
    return reader.options(url=url, dbtable=f"({query}) pushed_query").load()


def read_query(
    spark: SparkSession,
    query: str,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a query against warehouse or catalog tables and return the result.

    ``connector`` can be any data source format with a ``query`` option. If set, the query is pushed
    down to that warehouse. Otherwise Spark runs it against the tables in its own catalog.
    """
    if connector is None:
        return spark.sql(query)
    return (
        spark.read.format(connector)
        .options(**(options or {}))
        .option("query", query)
        .load()
    )


@dataclass(frozen=True)
class Transaction:
    """An open JDBC transaction whose statements are applied atomically."""

    connection: Any
    dialect: Any

    def quoted(self, *columns: str) -> str:
        """Return comma-separated column names, quoted as Spark does when it creates a table."""
        return ", ".join(map(self.dialect.quoteIdentifier, columns))

    def run(self, sql: str, *parameters: str | int) -> int | None:
        """Execute a statement and return the first column of its first row as an integer.

        Returns 0 if that value is NULL, or None if the statement returns no rows.
        """
        with closing(self.connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(parameters, 1):
                bind = (
                    statement.setString if isinstance(value, str) else statement.setLong
                )
                bind(position, value)
            if statement.execute() and (result_set := statement.getResultSet()).next():
                return result_set.getLong(1)
            return None


@contextmanager
def transaction(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[Transaction]:
    """Open a transaction using Spark's JDBC options. Commit on success and roll back on error."""
    jvm = spark._jvm
    scala_options = jvm.PythonUtils.toScalaMap(
        {key: str(value) for key, value in options.items()}
    )
    jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
        scala_options
    )
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(jdbc_options.url())
    with closing(dialect.createConnectionFactory(jdbc_options).apply(-1)) as connection:
        connection.setTransactionIsolation(_TRANSACTION_SERIALIZABLE)
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection, dialect)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()
