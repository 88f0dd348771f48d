"""JDBC access to a relational database that holds the client list or serves results to downstream systems."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from casemill.sources.warehouse import WriteMode

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


@dataclass(frozen=True)
class Database:
    """A JDBC connection. The driver JAR must be on Spark's classpath. The password is excluded from ``repr``."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_rows: int = 1000

    def read(self, spark: SparkSession, table: str, partition_expr: str) -> DataFrame:
        """Read a table in parallel, with one partition per connection.

        ``partition_expr`` is an integer expression in the database's SQL dialect that is used to assign rows to
        partitions, such as ``hashtext(profile_id)`` in PostgreSQL.
        """
        bucket_expr = f"coalesce(abs(mod({partition_expr}, {self.connections})), 0)"
        predicates = [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def write(self, table: str, df: DataFrame, mode: WriteMode = "replace") -> None:
        """Write in batches. Unlike a warehouse write, this is not atomic: each connection commits independently."""
        df.write.jdbc(self.url, table, _SAVE_MODES[mode], self._properties())

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        """Create a schema if missing. Uses a dummy query, as Spark only runs ``sessionInitStatement`` before a read."""
        credentials = {
            name: value
            for name, value in self._properties().items()
            if name in ("user", "password")
        }
        init_options = {"sessionInitStatement": f"CREATE SCHEMA IF NOT EXISTS {schema}"}
        spark.read.jdbc(
            self.url,
            "(SELECT 1 AS one) AS probe",
            properties=credentials | init_options,
        ).collect()

    def _properties(self) -> dict[str, str]:
        properties = {
            "user": self.user,
            "password": self.password,
            "numPartitions": self.connections,
            "batchsize": self.batch_rows,
            "fetchsize": self.batch_rows,
        }
        return {
            name: str(value) for name, value in properties.items() if value is not None
        }
