"""Reading and writing whole tables.

A table is a Parquet dataset addressed by a folder and a name
(``<folder>/<name>.parquet``). Reads stay lazy so that Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the rows and schema at ``path`` with ``df``; return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (created on first use)."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan ``path``, or an empty frame of ``schema`` when nothing is there yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _versions(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """Numbers of all versions under ``path``, and of those written to the end."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], []
    found = {int(s.getPath().getName()[1:]): s.getPath() for s in fs.listStatus(root)
             if s.getPath().getName()[:1] == "v"}
    done = [n for n, p in found.items() if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(found), sorted(done)


def save_version(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as the next version of the table at ``path``; return a scan of it.

    ``df`` may read an earlier version. A version that a failed run left
    unfinished is never read, and its number is not used again.
    """
    spark = df.sparkSession
    number = max(_versions(spark, path)[0], default=0) + 1
    return overwrite(df, f"{path}/v{number:08d}")


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan the last complete version at ``path``, or an empty frame of ``schema``."""
    done = _versions(spark, path)[1]
    if done:
        return spark.read.schema(schema).parquet(f"{path}/v{done[-1]:08d}")
    return spark.createDataFrame([], schema)


def read_all_versions(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan every complete version at ``path``: a table that grows by whole batches."""
    done = _versions(spark, path)[1]
    if done:
        return spark.read.schema(schema).parquet(*[f"{path}/v{n:08d}" for n in done])
    return spark.createDataFrame([], schema)
