"""Tables that are published as versions.

Every write of a table goes to a folder of its own, and one change in the
catalog then makes it the table. A reader sees the old version or the new one,
never a mix and never nothing; a frame or view opened before a new version came
goes on reading its own. A write that stops half-way changes no table.

Old versions stay until whoever runs the storage removes them, for example by
age. How long that may take is for the readers to say, not for the writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, location: str) -> str:
    """Write ``df`` as a new version below ``location``; the version's folder."""
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def publish(spark: SparkSession, database: str, versions: Mapping[str, str], properties: Mapping[str, str] | None = None) -> None:
    """Make the folders in ``versions`` (table name -> folder) the tables of
    ``database``, which is created if need be. A table whose columns are still
    the same only changes its location; one with other columns is made anew.

    ``properties`` are kept with each table. They are taken away before its
    location changes and set after it, so that they never speak of another version."""
    described = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    forgotten = ", ".join(f"'{k}'" for k in properties or {})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in versions.items():
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            if spark.table(table).dtypes == spark.read.parquet(path).dtypes:
                if forgotten:
                    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({forgotten})")
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                spark.catalog.refreshTable(f"{database}.{name}")
                if described:
                    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({described})")
                continue
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'" + (f" TBLPROPERTIES ({described})" if described else ""))
