"""Register stored tables in the Spark catalog so they can be queried with SQL.

Each write directory is registered as a partition of an external table, and a permanent view named
after the table selects the live partitions. A single ALTER VIEW switches versions atomically, so
readers never see a partial update. Partition pruning works as usual.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from salestrata.schemas import Schema, to_ddl
from salestrata.sources.paths import SharedPath

if TYPE_CHECKING:
    from salestrata.sources.tables import Table

FILES_DATABASE = "salestrata_files"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish(table: Table, database: str) -> None:
    """Create or update the `<database>.<name>` view to expose the table's current snapshot."""
    spark = table.spark
    partition_cols = ["write_id", *filter(None, [table.partition_by])]
    external_table = register_external_table(
        spark,
        table.data_folder,
        {**table.schema, "write_id": "string"},
        f"PARTITIONED BY ({_quote_identifiers(partition_cols)})",
        [path for write in table.writes for path in write.paths()],
    )
    view_name = f"`{database}`.`{table.name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    view_query = f"SELECT {_quote_identifiers(table.columns)} FROM {external_table} WHERE {live_rows_predicate(table)}"
    spark.sql(f"{command} VIEW {view_name} AS {view_query}")


def register_external_table(
    spark: SparkSession,
    location: str,
    schema: Schema,
    layout_clause: str,
    partitions: Iterable[str],
) -> str:
    """Register an external Parquet table with the given partitions and return its name."""
    quoted_location = _quote_literal(SharedPath(spark, location).qualified())
    definition = (
        f"({to_ddl(schema)}) USING parquet {layout_clause} LOCATION {quoted_location}"
    )
    name = f"{FILES_DATABASE}.files_{sha256(definition.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {FILES_DATABASE}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    registered = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    if missing := [
        _partition_clause(path) for path in partitions if path not in registered
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(missing)}")
    return name


def live_rows_predicate(table: Table) -> str:
    """Build a SQL predicate on `write_id` and the partition column for the current snapshot."""
    write_ids = [
        write.folder.removeprefix("write_id=")
        for write in table.writes
        if write.paths()
    ]
    if not write_ids:
        return "false"
    condition = f"write_id IN ({', '.join(map(_quote_literal, write_ids))})"
    if not table.partition_by:
        return condition
    value_expr = f"nvl(string(`{table.partition_by}`), '{NULL_PARTITION}')"
    path_expr = f"concat('write_id=', write_id, '/{table.partition_by}=', {value_expr})"
    paths = [path for write in table.writes for path in write.paths()]
    return f"{condition} AND {path_expr} IN ({', '.join(map(_quote_literal, paths))})"


def _partition_clause(path: str) -> str:
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    values = [
        f"`{name}` = {'null' if v == NULL_PARTITION else _quote_literal(v)}"
        for name, v in pairs
    ]
    return f"PARTITION ({', '.join(values)})"


def _quote_identifiers(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
