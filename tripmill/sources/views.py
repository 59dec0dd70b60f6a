"""Register versioned tables in the catalog so they can be queried with plain SQL.

Each table is exposed as a view that selects the active folders from an external Parquet table,
which has a partition for every folder ever published. Partitions are only added, so altering
the view switches readers to the next version atomically.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripmill.errors import ArgumentError, MissingInputError

_LOCATION_PROPERTY = "'tripmill.location'"


def split_table_name(name: str) -> tuple[str, str]:
    """Validate a qualified table name and split it into namespace and table."""
    if not (match := re.fullmatch(r"([a-z_][a-z0-9_]*)\.([a-z_][a-z0-9_]*)", name)):
        raise ArgumentError(
            f"A table name has the form namespace.table in lower case, not {name}."
        )
    return match[1], match[2]


def get_table_location(spark: SparkSession, name: str) -> str:
    """Look up a table's storage location in the catalog."""
    split_table_name(name)
    if spark.catalog.tableExists(name):
        properties_df = spark.sql(f"SHOW TBLPROPERTIES {name}")
        if location_row := properties_df.filter(f"key = {_LOCATION_PROPERTY}").first():
            return location_row.value
    raise MissingInputError(f"The catalog has no stored table named {name}.")


def publish(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_columns: Sequence[str],
    partitions: Mapping[str, Sequence[str | None]],
) -> None:
    """Create or update the view ``name`` to expose exactly the given partitions.

    ``partitions`` maps each partition's path to its values for ``partition_columns``.
    """
    namespace, _ = split_table_name(name)
    database_location = _to_sql_literal(location.rpartition("/")[0])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {database_location}")

    data_schema = StructType(
        [
            column
            for column in schema.toNullable()
            if column.name not in partition_columns
        ]
    )
    table_ddl = (
        f"({data_schema.toDDL()}) USING parquet LOCATION {_to_sql_literal(f'{location}/data')}"
        f" PARTITIONED BY ({', '.join(f'{column} string' for column in partition_columns)})"
    )
    external_table = f"{name}_files_{zlib.crc32(table_ddl.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")

    partition_clauses = []
    for path, values in sorted(partitions.items()):
        spec = list(zip(partition_columns, map(_to_sql_literal, values), strict=True))
        partition_clauses.append(
            f"PARTITION ({', '.join(map('='.join, spec))}) LOCATION {_to_sql_literal(path)}"
        )
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    active_keys = sorted(
        _to_sql_literal("/".join(filter(None, values)))
        for values in partitions.values()
    )
    select_list = ", ".join(
        "`{}`".format(column.replace("`", "``")) for column in schema.names
    )
    query = (
        f"SELECT {select_list} FROM {external_table}"
        f" WHERE concat_ws('/', {', '.join(partition_columns)}) IN ({', '.join(active_keys) or 'NULL'})"
    )
    if not spark.catalog.tableExists(name):
        location_property = f"{_LOCATION_PROPERTY} = {_to_sql_literal(location)}"
        spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ({location_property}) AS {query}")
    elif get_table_location(spark, name) == location:
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        raise ArgumentError(
            f"{name} already names the table at {get_table_location(spark, name)}."
        )


def _to_sql_literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
