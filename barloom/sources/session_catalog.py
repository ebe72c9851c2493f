"""Register keyed tables in Spark's session catalog, which needs no external metastore.

Each table has two entries. ``<name>_files`` is an external Parquet table whose partitions point at
the published folders, so Spark can prune partitions before listing files and can use bucketing.
``<name>`` is a view over it with exactly the declared columns, which prevents writes that would
bypass the key constraint.
"""

from functools import partial

from pyspark.sql import SparkSession

from barloom.sources.keyed_table import KeyedTable
from barloom.sources.published import UNDATED_PARTITION, Version

_FOLDER = "barloom.folder"
_VERSION = "barloom.version"


def is_registered(table: KeyedTable, database: str) -> bool:
    """Return whether the table is registered in ``database``."""
    return table.spark.catalog.tableExists(
        _qualify_name(database, f"{table.spec.name}_files")
    )


def register_table(table: KeyedTable, database: str) -> str:
    """Register or refresh a published table in ``database`` and return its qualified view name."""
    spark, version = table.spark, table.version()
    view, files_table = (
        _qualify_name(database, table.spec.name + suffix) for suffix in ("", "_files")
    )
    is_new = not spark.catalog.tableExists(view)
    if is_new:
        _create_table(table, version, database, files_table)
    properties = _get_table_properties(spark, files_table)
    if properties.get(_FOLDER) != table.folder.path:
        raise ValueError(
            f"{view} is not the table in {table.folder.path}; choose another database"
        )
    if properties.get(_VERSION) != version.stamp:
        _update_locations(table, version, properties.get(_VERSION), files_table)
        spark.sql(
            f"ALTER TABLE {files_table} SET TBLPROPERTIES ('{_VERSION}' = '{version.stamp}')"
        )
    if is_new:
        columns = ", ".join(map(_quote_identifier, table.spec.schema.names))
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM {files_table}"
        )
    return view


def _create_table(
    table: KeyedTable, version: Version, database: str, files_table: str
) -> None:
    spec, path = table.spec, table.folder.path
    # Dropping a database deletes its location, so use an empty folder next to the tables.
    database_location = _quote_literal(f"{path.rpartition('/')[0]}/database")
    table.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    if spec.dated_by:
        layout = f"PARTITIONED BY ({_quote_identifier(spec.dated_by)}) LOCATION {_quote_literal(path)}"
    else:
        layout = _location_clause(table, version, UNDATED_PARTITION)
    if version.buckets:
        bucket_key = _quote_identifier(spec.keys[0])
        layout += f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {version.buckets} BUCKETS"
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files_table} ({spec.stored_schema.toDDL()}) USING parquet {layout} "
        f"TBLPROPERTIES ('{_FOLDER}' = {_quote_literal(path)})"
    )


def _update_locations(
    table: KeyedTable, version: Version, registered_stamp: str | None, files_table: str
) -> None:
    """Sync catalog locations with the changes since ``registered_stamp``. No files are moved."""
    spark = table.spark
    location = partial(_location_clause, table, version)

    def format_partition(name: str) -> str:
        return f"PARTITION ({_quote_identifier(table.spec.dated_by)} = '{name}')"

    if not table.spec.dated_by:
        spark.sql(f"ALTER TABLE {files_table} SET {location(UNDATED_PARTITION)}")
        return
    catalog_partitions = _list_partitions(spark, files_table)
    for name in sorted(version.written_after(registered_stamp) & catalog_partitions):
        spark.sql(
            f"ALTER TABLE {files_table} {format_partition(name)} SET {location(name)}"
        )
    if new_partitions := sorted(version.partitions.keys() - catalog_partitions):
        add_clauses = " ".join(
            f"{format_partition(name)} {location(name)}" for name in new_partitions
        )
        spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {add_clauses}")
    if stale_partitions := sorted(catalog_partitions - version.partitions.keys()):
        spark.sql(
            f"ALTER TABLE {files_table} DROP IF EXISTS {', '.join(map(format_partition, stale_partitions))}"
        )


def _location_clause(table: KeyedTable, version: Version, partition: str) -> str:
    return "LOCATION " + _quote_literal(
        f"{table.folder.path}/{version.partitions[partition]}"
    )


def _get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table_name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())


def _list_partitions(spark: SparkSession, files_table: str) -> set[str]:
    return {
        name.partition("=")[2]
        for (name,) in spark.sql(f"SHOW PARTITIONS {files_table}").collect()
    }


def _qualify_name(database: str, name: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
