"""Stable Spark catalog names that remain queryable while a job replaces the underlying files.

The catalog cannot swap two tables atomically. Each set of files is therefore registered as its own
external table, and the stable name is a view that is repointed with a single `ALTER VIEW`.
"""

import hashlib
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from promolake.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from promolake.session import ConfigurationError


class Catalog:
    """Manages the views and external tables of one database."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self._spark, self._database = spark, database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_string(location)}"
        )

    def qualified(self, name: str) -> str:
        return f"`{self._database}`.`{name}`"

    def publish_view(
        self, name: str, query: str, commented_columns: Sequence[str] = ()
    ) -> str:
        """Create or update a view and return its qualified name.

        `CREATE OR REPLACE` drops the view first, while `ALTER VIEW` loses the comments on computed columns.
        A view is therefore replaced only if it has `commented_columns` and its query has changed.
        """
        view = self.qualified(name)
        if not self._is_view(view):
            self._drop_external(view)
        elif not commented_columns:
            self._spark.sql(f"ALTER VIEW {view} AS {query}")
            return view
        elif (
            self._spark.sql(f"SHOW CREATE TABLE {view}")
            .first()[0]
            .rstrip()
            .endswith(query)
        ):
            return view
        columns = ", ".join(
            f"{col} COMMENT {quote_sql_string(COLUMN_DESCRIPTIONS[col])}"
            for col in commented_columns
        )
        comment = (
            f" COMMENT {quote_sql_string(TABLE_DESCRIPTIONS[name])}"
            if name in TABLE_DESCRIPTIONS
            else ""
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view}{columns and f' ({columns})'}{comment} AS {query}"
        )
        return view

    def publish_files(
        self,
        name: str,
        definition: str,
        partitions: Mapping[str, str],
        retained: Mapping[str, int],
    ) -> str:
        """Register an external table and its partitions, repoint the view to it, and return the table's name.

        `retained` maps the table definitions of earlier versions to the minimum file size to include in the view.
        The previously published table stays registered for in-flight queries. Older tables are dropped.
        """
        view = self.qualified(name)
        if self._is_view(view):
            view_ddl = self._spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
            for row in self._spark.sql(
                f"SHOW TABLES IN `{self._database}` LIKE '{name}__files_*'"
            ).collect():
                if row.tableName not in view_ddl:
                    self._drop_external(self.qualified(row.tableName))

        table = self._declare(name, definition)
        clauses = [
            f"PARTITION ({_partition_spec(part)}) LOCATION {quote_sql_string(path)}"
            for part, path in partitions.items()
        ]
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        retained_queries = [
            self._large_files(self._declare(name, ddl), min_bytes)
            for ddl, min_bytes in retained.items()
        ]
        self.publish_view(
            name, " UNION ALL ".join([f"SELECT * FROM {table}", *retained_queries])
        )
        return table

    def _declare(self, name: str, definition: str) -> str:
        table = self.qualified(
            f"{name}__files_{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition}")
        return table

    def _large_files(self, table: str, min_bytes: int) -> str:
        """Build a query over a table's files of at least `min_bytes`. Spark prunes the rest without opening them."""
        if any(column.isPartition for column in self._spark.catalog.listColumns(table)):
            self._spark.catalog.recoverPartitions(table)
        self._spark.catalog.refreshTable(table)
        return f"SELECT * FROM {table} WHERE _metadata.file_size >= {min_bytes}"

    def _is_view(self, name: str) -> bool:
        return (
            self._spark.catalog.tableExists(name)
            and self._spark.catalog.getTable(name).tableType == "VIEW"
        )

    def _drop_external(self, name: str) -> None:
        """Drop an external table if it exists. Raise for other table types, as dropping them would delete data."""
        if not self._spark.catalog.tableExists(name):
            return
        if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ConfigurationError(
                f"{name} exists and is not an external table; choose another database"
            )
        self._spark.sql(f"DROP TABLE {name}")


def build_table_definition(
    schema_ddl: str,
    location: str,
    file_format: str,
    options: Mapping[str, str],
    partition_by: Sequence[str],
) -> str:
    """Build the DDL that follows an external table's name in `CREATE TABLE`."""
    options_sql = ", ".join(
        f"{quote_sql_string(key)} {quote_sql_string(value)}"
        for key, value in options.items()
    )
    return (
        f"({schema_ddl}) USING {file_format}"
        + (f" OPTIONS ({options_sql})" if options_sql else "")
        + (f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "")
        + f" LOCATION {quote_sql_string(location)}"
    )


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partition_path: str) -> str:
    """Convert a partition path, such as `month_date=2024-05-01/load_no=2`, to a SQL partition spec."""
    values = dict(segment.split("=") for segment in partition_path.split("/"))
    return ", ".join(
        f"{column} = {'NULL' if value == '__HIVE_DEFAULT_PARTITION__' else quote_sql_string(unquote(value))}"
        for column, value in values.items()
    )
