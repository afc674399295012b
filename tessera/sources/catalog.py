"""Tables of the session catalog, which any later job finds by name.

Each data folder has a database of its own. Its tables lie in the shared folder, so a
new session that creates them again finds the rows that are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import kept_dir


def database(spark: SparkSession, folder: str) -> str:
    """The name of the database for the jobs over the tables in ``folder``."""
    name = f"tessera_{kept_dir(spark, folder).rsplit('/', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def declared_table(spark: SparkSession, folder: str, name: str, declared: list[tuple[str, str]]) -> str:
    """The full name of a table with the ``declared`` columns (name, type and default), created on first use."""
    columns = ", ".join(" ".join(column) for column in declared)
    full = f"{database(spark, folder)}.{name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet "
              f"LOCATION '{kept_dir(spark, folder)}/catalog/{name}'")
    return full


def insert(df: DataFrame, table: str) -> None:
    """Append ``df``; columns that it lacks get their declared default."""
    df.createOrReplaceTempView("rows_to_insert")
    columns = ", ".join(df.columns)
    df.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM rows_to_insert")
    df.sparkSession.catalog.dropTempView("rows_to_insert")
