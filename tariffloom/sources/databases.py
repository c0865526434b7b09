"""Named JDBC sources for relational databases.

A source named ``billing`` is configured by the session settings
``spark.tariffloom.source.billing.<option>``, one for each of Spark's JDBC options, such as ``url``,
``user`` and ``password``.

Only the ``embedded`` source works without configuration. It defaults to the in-memory Derby engine
that ships with Spark, for trying out jobs. It is not visible to other processes, so it requires a
local session.
"""

from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tariffloom.sources.checked_tables import SchemaValidatedTable
from tariffloom.sources.workspace import is_local

SETTING_PREFIX = "spark.tariffloom.source"
EMBEDDED = "embedded"
_EMBEDDED_URL = "jdbc:derby:memory:tariffloom;create=true"
BATCH_ROWS = 10_000
DEFAULT_CONNECTIONS = 8

# SQLSTATE codes for a missing table or schema in Derby, MySQL, PostgreSQL, SQL Server, Db2 and
# Oracle, paired with the vendor error code where the SQLSTATE alone is ambiguous.
_TABLE_NOT_FOUND_CODES = {
    "42X05",
    "42Y07",
    "42S02",
    "42P01",
    "S0002",
    "42704",
    ("42000", 942),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database with a per-job limit on concurrent ``connections``."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Return the source configured as ``name``. Its ``numPartitions`` limits connections."""
        prefix = f"{SETTING_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            if name != EMBEDDED or not is_local(spark):
                raise LookupError(
                    f"Set {prefix}url to a database that all executors can reach."
                )
            # Disable predicate pushdown: Spark stores strings as CLOBs, which Derby cannot compare.
            options |= {"url": _get_embedded_url(spark), "pushDownPredicate": "false"}
        connections = int(options.pop("numPartitions", DEFAULT_CONNECTIONS))
        return cls(spark, options, connections)

    @property
    def is_embedded(self) -> bool:
        """Whether this is the in-memory database, which is lost when the application exits."""
        return self.options["url"] == _EMBEDDED_URL

    def table(self, name: str) -> "DatabaseTable":
        """Return the table ``name``, given in the database's own syntax. It need not exist yet."""
        return DatabaseTable(self, name)

    def query(
        self, sql: str, schema: str | None = None, *, split_by: str | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database, renaming and casting the result columns to ``schema``.

        ``split_by`` is an integer partition column, given in the database's own syntax. Its range
        is split across the connections; without it a single task reads the whole result.
        """
        reader = self._reader(sql)
        if split_by is not None:
            bounds_sql = f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM ({sql}) bounded"
            lower_bound, upper_bound = self.query(bounds_sql).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        if schema is None:
            return reader.load()
        target_schema = StructType.fromDDL(schema)
        return reader.load().toDF(*target_schema.names).to(target_schema)

    def execute(self, statement: str) -> None:
        """Execute and commit a statement that returns no rows."""
        with closing(self.connect()) as connection:
            connection.createStatement().execute(statement)

    def connect(self) -> JavaObject:
        """Open a JDBC connection in autocommit mode. The caller must close it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        return java.sql.DriverManager.getConnection(self.options["url"], properties)

    def _reader(self, sql: str) -> DataFrameReader:
        options = {"fetchsize": BATCH_ROWS, "preferTimestampNTZ": True, **self.options}
        return self.spark.read.format("jdbc").options(
            **options, dbtable=f"({sql}) extracted"
        )


@dataclass(frozen=True)
class DatabaseTable(SchemaValidatedTable):
    """A database table, written in batches over multiple connections.

    Each connection commits its partition in one transaction, so a failed task leaves no partial
    write. A task that is lost just after committing is retried and inserts duplicate rows.
    """

    database: Database
    name: str

    def exists(self) -> bool:
        with closing(self.database.connect()) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {self.name} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                sql_exception = error.java_exception
                state = sql_exception.getSQLState()
                code = sql_exception.getErrorCode()
                if (
                    state in _TABLE_NOT_FOUND_CODES
                    or (state, code) in _TABLE_NOT_FOUND_CODES
                ):
                    return False
                raise
            return True

    def read(self) -> DataFrame:
        return self.database.query(f"SELECT * FROM {self.name}")

    def row_count(self) -> int:
        count_sql = f"SELECT COUNT(*) AS row_count FROM {self.name}"
        return int(self.database.query(count_sql).first()[0]) if self.exists() else 0

    def replace(self, df: DataFrame) -> None:
        """Recreate the table with the schema and data of ``df``."""
        self._write(df, "overwrite")

    def _insert(self, df: DataFrame) -> None:
        self._write(df, "append")

    def _execute(self, statement: str) -> None:
        self.database.execute(statement)

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {"batchsize": BATCH_ROWS, **self.database.options}
        writer = df.write.format("jdbc").options(**options, dbtable=self.name)
        writer.save(mode=mode, numPartitions=self.database.connections)


def _get_embedded_url(spark: SparkSession) -> str:
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return _EMBEDDED_URL
