"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from offblock.schemas import LEG_KEY, MAX_TEXT_LENGTHS, Table
from offblock.scratch import new_folder

URL_SETTING = "spark.offblock.jdbc.url"
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``properties`` holds the user, password and other Spark JDBC options."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_rows: int = 10_000

    def replace_rows(
        self, table: Table, df: DataFrame, name: str | None = None
    ) -> None:
        """Truncate and reload the database table, keeping its definition. Create it if missing.

        Each task inserts in one transaction. If an executor is lost just after the commit, Spark
        retries the task and inserts duplicates, so the load is retried on a row count mismatch.
        """
        name = name or table.name
        expected_count = df.count()
        connections = min(self.max_connections, expected_count // self.batch_rows + 1)
        writer = (
            table.conform(df)
            .repartition(connections)
            .write.format("jdbc")
            .mode("overwrite")
        )
        writer = writer.options(**self._options(), dbtable=name, truncate="true")
        if code_types := _code_column_types(table):
            writer = writer.option("createTableColumnTypes", code_types)
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.save()
            (actual_count,) = self._first_row(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {name}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows that were written to it"
        )

    def read(
        self, spark: SparkSession, table: Table, name: str | None = None
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first key column."""
        name, column = name or table.name, table.key[0]
        bounds_query = (
            f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {name}'
        )
        low, high = self._first_row(spark, bounds_query)
        reader = spark.read.format("jdbc").options(**self._options(), dbtable=name)
        if low is not None:
            reader = reader.options(
                partitionColumn=column, lowerBound=low, upperBound=high
            )
        return table.conform(reader.load())

    def _first_row(self, spark: SparkSession, query: str) -> Row:
        return (
            spark.read.format("jdbc")
            .options(**self._options(), query=query)
            .load()
            .first()
        )

    def _options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.max_connections),
            "batchsize": str(self.batch_rows),
            "fetchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.properties,
        }


def _code_column_types(table: Table) -> str:
    """Return indexable VARCHAR types for the leg key's codes, sized for UTF-16 code units."""
    code_columns = [
        name for name in LEG_KEY if name in table.columns and name in MAX_TEXT_LENGTHS
    ]
    return ", ".join(
        f"{name} VARCHAR({2 * MAX_TEXT_LENGTHS[name]})" for name in code_columns
    )


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.offblock.jdbc.url``, or a new embedded Derby one if unset.

    Derby ships with Spark and runs inside one JVM, so it only works for local sessions.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    # Prevent Derby from writing its log to the working directory.
    log_property = "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.getProperties().putIfAbsent(*log_property)
    db_uri = urlsplit(new_folder(spark, "derby"))
    storage = "directory" if db_uri.scheme in ("", "file") else "memory"
    return Database(f"jdbc:derby:{storage}:{db_uri.path};create=true")
