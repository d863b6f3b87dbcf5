"""Read and write bars and metrics in a relational database over JDBC.

Tasks never write directly to the target. They load a staging table whose rows are then copied in one transaction,
so a failure leaves the target unchanged. For ``replace``, this requires transactional DDL, as in PostgreSQL.

JDBC converts timestamps through the JVM's time zone, which loses an hour a year if that zone has daylight saving
time. Timestamps are therefore transferred as strings and converted by the database.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY
from candlemill.sources.filesystem import resolve_hadoop_path
from candlemill.sources.scratch import new_scratch_path

URL_SETTING = "spark.candlemill.jdbc.url"
TABLE_SETTING = "spark.candlemill.jdbc.table"
METRICS_TABLE_SETTING = "spark.candlemill.jdbc.metricsTable"
DEFAULT_TABLE = "raw_data"
DEFAULT_METRICS_TABLE = "bar_metrics"
JDBC_BATCH_SIZE = 10_000

# Databases may ignore case or trailing spaces when comparing strings, so the primary key uses a hash of the ticker.
TICKER_DIGEST_COLUMN = "ticker_digest"
SQL_TYPES = {
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
    "double": "DOUBLE PRECISION",
    "bigint": "BIGINT",
}

# Without large pages and log buffers, bulk loads into the embedded database take nearly twice as long.
EMBEDDED_SETTINGS = {
    "derby.storage.pageSize": 32_768,
    "derby.storage.pageCacheSize": 4_000,
    "derby.storage.logBufferSize": 4_000_000,
    "derby.storage.logSwitchInterval": 32_000_000,
    "derby.storage.checkpointInterval": 128_000_000,
}


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed through a JDBC ``url``. ``properties`` holds extra JDBC options, such as user and password.

    At most ``connections`` tasks access the database concurrently, regardless of cluster size.
    """

    url: str = field(repr=False)
    name: str = DEFAULT_TABLE
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Return the table specified in the session config.

        A local session without a URL gets a new embedded Derby database, visible only to its own process.
        """
        table_name = spark.conf.get(TABLE_SETTING, DEFAULT_TABLE)
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url, table_name)
        fs, hadoop_path = resolve_hadoop_path(
            spark, new_scratch_path(spark, "database")
        )
        if (
            spark.sparkContext.master.partition("[")[0] != "local"
            or fs.getScheme() != "file"
        ):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        fs.mkdirs(hadoop_path)
        path = hadoop_path.toUri().getPath()
        for key, value in (
            EMBEDDED_SETTINGS | {"derby.stream.error.file": f"{path}/derby.log"}
        ).items():
            spark._jvm.System.getProperties().putIfAbsent(key, str(value))
        return cls(f"jdbc:derby:{path}/bars;create=true", table_name)

    def beside(self, table_name: str) -> Self:
        """Return another table in the same database."""
        return replace(self, name=table_name)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists in the database."""
        with closing(self._connect(spark)) as connection:
            return _get_jdbc_package(spark).JdbcUtils.tableExists(
                connection, self._options(spark)
            )

    def replace(self, df: DataFrame) -> None:
        """Create or replace the table with the bars or metrics in ``df``."""
        spark = df.sparkSession
        with self._staging(df) as staging:
            drop_statements = [f"DROP TABLE {self.name}"] if self.exists(spark) else []
            self._transact(spark, *drop_statements, *staging.copy_to(self.name))

    def create_keyed(self, bars_df: DataFrame) -> None:
        """Create the table from ``bars_df``, with a primary key that enforces one row per date and ticker."""
        with self._staging(_with_ticker_digest(bars_df)) as staging:
            self._transact(
                bars_df.sparkSession,
                *staging.copy_to(self.name, key=("date", TICKER_DIGEST_COLUMN)),
            )

    def merge(self, bars_df: DataFrame) -> None:
        """Atomically upsert ``bars_df`` into a table created by ``create_keyed``. Other rows are left unchanged."""
        with self._staging(_with_ticker_digest(bars_df)) as staging:
            self._transact(
                bars_df.sparkSession,
                staging.merge_into(self.name, key=("date", TICKER_DIGEST_COLUMN)),
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel, partitioned by ``date`` range."""
        quote = self._dialect(spark).quoteIdentifier
        dtypes = dict(
            spark.read.jdbc(self.url, self.name, properties=self._read_options)
            .drop(TICKER_DIGEST_COLUMN)
            .dtypes
        )
        jdbc_exprs = [quote(name) for name in dtypes]
        spark_exprs = dict(zip(dtypes, dtypes))
        for name in (
            name for name, dtype in dtypes.items() if dtype == "timestamp_ntz"
        ):
            jdbc_exprs.append(
                f"CAST(CAST({quote(name)} AS DATE) AS CHAR(10)) AS {quote(f'{name}_day')}"
            )
            jdbc_exprs.append(
                f"CAST(CAST({quote(name)} AS TIME) AS CHAR(8)) AS {quote(f'{name}_clock')}"
            )
            timestamp_expr = (
                f"concat({name}_day, ' ', {name}_clock, date_format({name}, '.SSSSSS'))"
            )
            spark_exprs[name] = f"CAST({timestamp_expr} AS timestamp_ntz) AS {name}"

        date_col = quote("date")
        min_date, max_date = self._ask(
            spark, f"MIN({date_col}) AS first_date, MAX({date_col}) AS last_date"
        )
        fractions = (
            [i / self.connections for i in range(1, self.connections)]
            if min_date
            else []
        )
        jdbc_escape = "ts" if isinstance(min_date, datetime) else "d"
        upper_bounds = [
            f"{date_col} < {{{jdbc_escape} '{min_date + (max_date - min_date) * fraction}'}}"
            for fraction in fractions
        ]
        # The first and last ranges are unbounded, so each row is read exactly once even if the database interprets
        # the boundaries in another time zone.
        predicates = [
            f"NOT ({lower}) AND {upper}"
            for lower, upper in pairwise(["1 = 0", *upper_bounds, "1 = 1"])
        ]
        query = f"(SELECT {', '.join(jdbc_exprs)} FROM {self.name}) stored"
        raw_df = spark.read.jdbc(
            self.url, query, predicates=predicates, properties=self._read_options
        )
        return raw_df.selectExpr(*spark_exprs.values())

    @contextmanager
    def _staging(self, df: DataFrame) -> Iterator["_Staging"]:
        """Load ``df`` into a new staging table and drop the table on exit.

        Tasks commit independently, so a task lost just after its commit inserts duplicates on retry. The row count
        is verified after the write, and the table is rewritten once on a mismatch.
        """
        spark, dtypes = df.sparkSession, dict(df.dtypes)
        staging_table = self.beside(f"{self.name}_{uuid.uuid4().hex[:12]}")
        expected_count, varchar_length = df.selectExpr(
            "count(*)", "greatest(max(octet_length(ticker)), 255)"
        ).first()
        string_cols = [
            name
            for name, dtype in dtypes.items()
            if dtype in ("string", "date", "timestamp_ntz")
        ]
        staging_df = df.repartition(self.connections, *BAR_KEY).withColumns(
            {c: F.col(c).cast("string") for c in string_cols}
        )
        writer = staging_df.write.options(
            batchsize=JDBC_BATCH_SIZE,
            createTableColumnTypes=", ".join(
                f"{name} VARCHAR({varchar_length})" for name in string_cols
            ),
        )
        try:
            for _ in range(2):
                writer.jdbc(
                    self.url,
                    staging_table.name,
                    mode="overwrite",
                    properties=self.properties,
                )
                if (
                    actual_count := staging_table._ask(spark, "COUNT(*) AS row_count")[
                        0
                    ]
                ) == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"The database took {actual_count} rows for {self.name} instead of {expected_count}."
                )
            sql_types = {
                name: (SQL_TYPES | {"string": f"VARCHAR({varchar_length})"})[dtype]
                for name, dtype in dtypes.items()
            }
            quoted_names = {
                name: self._dialect(spark).quoteIdentifier(name) for name in dtypes
            }
            yield _Staging(
                staging_table.name,
                sql_types,
                quoted_names,
                self.url.startswith("jdbc:derby"),
            )
        finally:
            if staging_table.exists(spark):
                self._transact(spark, f"DROP TABLE {staging_table.name}")

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self, spark: SparkSession) -> JavaObject:
        return (
            self._dialect(spark).createConnectionFactory(self._options(spark)).apply(-1)
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _options(self, spark: SparkSession) -> JavaObject:
        return _get_jdbc_package(spark).JdbcOptionsInWrite(
            self.url, self.name, spark._jvm.PythonUtils.toScalaMap(self.properties)
        )

    @property
    def _read_options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": str(JDBC_BATCH_SIZE),
        } | self.properties

    def _ask(self, spark: SparkSession, aggregates: str) -> Row:
        query = f"(SELECT {aggregates} FROM {self.name}) answer"
        return spark.read.jdbc(
            self.url, query, properties=self._read_options
        ).collect()[0]


@dataclass(frozen=True)
class _Staging:
    """A loaded staging table. Builds the SQL to copy or merge its rows into a target, cast to ``types``."""

    name: str
    types: dict[str, str]
    quoted: dict[str, str]
    is_derby: bool

    def copy_to(self, target: str, key: Sequence[str] = ()) -> list[str]:
        column_defs = (
            f"{self.quoted[name]} {sql_type}{' NOT NULL' * (name in key)}"
            for name, sql_type in self.types.items()
        )
        return [
            f"CREATE TABLE {target} ({', '.join(column_defs)})",
            f"INSERT INTO {target} SELECT {', '.join(map(self._value, self.types))} FROM {self.name} incoming",
            *(
                [
                    f"ALTER TABLE {target} ADD PRIMARY KEY ({', '.join(map(self.quoted.get, key))})"
                ]
                if key
                else []
            ),
        ]

    def merge_into(self, target: str, key: Sequence[str]) -> str:
        merge_condition = " AND ".join(
            f"held.{self.quoted[name]} = {self._value(name)}" for name in key
        )
        updates = ", ".join(
            f"{self.quoted[name]} = {self._value(name)}"
            for name in self.types
            if name not in key
        )
        columns = ", ".join(self.quoted.values())
        values = ", ".join(map(self._value, self.types))
        return f"""MERGE INTO {target} held USING {self.name} incoming ON {merge_condition}
                   WHEN MATCHED THEN UPDATE SET {updates} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"""

    def _value(self, name: str) -> str:
        if self.is_derby and self.types[name] == "TIMESTAMP":
            # Derby's CAST converts through the JVM's time zone; its TIMESTAMP function does not.
            return f"TIMESTAMP(incoming.{self.quoted[name]})"
        return f"CAST(incoming.{self.quoted[name]} AS {self.types[name]})"


def _with_ticker_digest(bars_df: DataFrame) -> DataFrame:
    return bars_df.withColumn(TICKER_DIGEST_COLUMN, F.md5("ticker"))


def _get_jdbc_package(spark: SparkSession) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
