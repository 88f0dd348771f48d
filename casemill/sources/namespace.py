"""Registration of a warehouse's tables and views in the Spark SQL catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.errors import TableExistsError


class Namespace:
    """A database in Spark's catalog, visible to other sessions if the catalog is backed by a metastore.

    Its tables are external, so dropping one does not delete any data. Each table or view is also registered as a
    temporary view, so this session can query it by its unqualified name.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = location

    def qualified(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    def names(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self.name):
            return []
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return [table.tableName for table in tables if not table.isTemporary]

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def put_view(self, name: str, query: str) -> None:
        self._create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        self.read(name).createOrReplaceTempView(name)

    def put_table(self, name: str, path: str, schema: StructType) -> None:
        """Create or update an external Parquet table. The update is atomic if the schema is unchanged."""
        self._create()
        table = self.qualified(name)
        catalog = self.spark.catalog
        table_exists = catalog.tableExists(table)
        if table_exists and catalog.getTable(table).tableType != "EXTERNAL":
            raise TableExistsError(
                f"{table} is a view or a managed table that this warehouse did not create"
            )
        if table_exists and self.read(name).schema == schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": path})
        else:
            if table_exists:
                self.spark.sql(f"DROP TABLE {table}")
            catalog.createTable(table, path, "parquet", schema)
        self.read(name).createOrReplaceTempView(name)

    def use(self) -> None:
        """Register each table and view in this namespace as a temporary view under its unqualified name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def clear(self) -> None:
        """Drop all views and external tables. Skip managed tables, since dropping them would delete their data."""
        table_types = {
            name: self.spark.catalog.getTable(self.qualified(name)).tableType
            for name in self.names()
        }
        for name, table_type in table_types.items():
            if table_type in ("VIEW", "EXTERNAL"):
                self.spark.catalog.dropTempView(name)
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(name)}"
                )

    def _create(self) -> None:
        if not self.spark.catalog.databaseExists(self.name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :path",
                {"path": self.location},
            )
