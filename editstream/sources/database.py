"""Relational database access through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from editstream.session import is_local_mode, create_work_dir

SETTING_PREFIX = "spark.editstream.database."

# Stop embedded Derby from logging to the working directory and from syncing writes to disk.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials. `connections` limits the number of parallel connections."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None, user: str | None = None
    ) -> Database:
        """Build from `spark.editstream.database.url`, `.user`, `.password` and `.connections`.

        Explicit `url` and `user` arguments take precedence over the settings.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        if not (url := url or get_setting("url")):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors reach"
            )
        connections = int(get_setting("connections") or cls.connections)
        return cls(
            url, user or get_setting("user"), get_setting("password"), connections
        )

    @classmethod
    def from_settings_or_embedded(cls, spark: SparkSession) -> Database:
        """Use the configured database, falling back to a new temporary Derby one in local mode.

        Embedded Derby opens no port, so it is only accessible from this process.
        """
        if spark.conf.get(f"{SETTING_PREFIX}url", None) or not is_local_mode(spark):
            return cls.from_settings(spark)
        for name, value in _EMBEDDED_PROPERTIES.items():
            spark._jvm.System.setProperty(name, value)
        return cls(
            f"jdbc:derby:{urlsplit(create_work_dir(spark, 'database')).path}/edits;create=true"
        )

    def _options(self, table: str) -> dict[str, object]:
        options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    def append(self, rows: DataFrame, table: str) -> None:
        """Append `rows`, creating the table if it is absent. Each task is one transaction."""
        writer = rows.write.format("jdbc").options(**self._options(table))
        writer.save(mode="append", numPartitions=self.connections, batchsize=10_000)

    def create(
        self, rows: DataFrame, table: str, key: str, indexed: Sequence[str] = ()
    ) -> None:
        """Create a table with the schema of `rows` and a unique `key`, if it does not exist.

        The key must be an integer or short string. The table and its indexes are created in one
        transaction. An empty staging table with the same schema is also created for `merge`.
        """
        spark = rows.sparkSession
        staging = _staging_table_name(table)
        if self._exists(spark, table):
            return
        writer = rows.limit(0).write.format("jdbc").options(**self._options(staging))
        if dict(rows.dtypes)[key] == "string":
            writer = writer.option("createTableColumnTypes", f"{key} VARCHAR(64)")
        writer.save(mode="ignore")

        def build_index_sql(
            table_name: str, column: str, index_type: str = "INDEX"
        ) -> str:
            return f'CREATE {index_type} {table_name.rpartition(".")[2]}_{column} ON {table_name} ("{column}")'

        self._execute(
            spark,
            f"CREATE TABLE {table} AS SELECT * FROM {staging} WITH NO DATA",
            *(
                build_index_sql(table_name, key, "UNIQUE INDEX")
                for table_name in (table, staging)
            ),
            *(build_index_sql(table, column) for column in indexed),
        )

    def merge(
        self, rows: DataFrame, table: str, key: str, overwrite: bool = False
    ) -> None:
        """Insert rows with a new `key` into a table made by `create`, or upsert if `overwrite`.

        Spark tasks load the staging table, then the database merges it in one transaction. The
        operation is idempotent, and its cost scales with `rows` rather than the target table.
        """
        staging = _staging_table_name(table)
        self._stage(rows, staging)
        delete_sql = (
            f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {staging})'
        )
        self._execute(
            rows.sparkSession,
            *([delete_sql] if overwrite else []),
            f"INSERT INTO {table} SELECT * FROM {staging} s"
            f' WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t."{key}" = s."{key}")',
            f"TRUNCATE TABLE {staging}",
        )

    def _stage(self, rows: DataFrame, staging: str, max_attempts: int = 3) -> None:
        """Truncate and load the staging table, retrying on failure.

        A task lost after its commit is rerun and violates the unique key, forcing a full reload.
        """
        for attempts_left in reversed(range(max_attempts)):
            self._execute(rows.sparkSession, f"TRUNCATE TABLE {staging}")
            try:
                return self.append(rows, staging)
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def read(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel ranges of the integer column `partition_col` if given."""
        reader = spark.read.format("jdbc").options(
            **self._options(table), fetchsize=10_000
        )
        if partition_col is None:
            return reader.load()
        bound_queries = (
            f'SELECT {agg}("{partition_col}") FROM {table}' for agg in ("MIN", "MAX")
        )
        lower_bound, upper_bound = (
            self._number(spark, query) for query in bound_queries
        )
        return reader.load(
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def count(self, spark: SparkSession, table: str) -> int:
        return self._number(spark, f"SELECT COUNT(*) FROM {table}")

    def _exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self._number(spark, f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers missing tables; re-raise others, such as connection errors.
            if (error.java_exception.getSQLState() or "").startswith("42"):
                return False
            raise
        return True

    def _number(self, spark: SparkSession, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 for null."""
        with self._transaction(spark) as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, spark: SparkSession, *commands: str) -> None:
        with self._transaction(spark) as statement:
            for command in commands:
                statement.execute(command)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        manager = getattr(spark._jvm, "java.sql.DriverManager")
        with closing(
            manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


def _staging_table_name(table: str) -> str:
    return f"{table}_staged"
