"""Streaming reads of Parquet tables.

A file stream source needs a folder; a single-file table is read as its
folder with a file-name filter, and new files added to the folder arrive as
new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    With ``name``, reads ``<folder>/<name>.parquet`` (a file or a folder of
    part files); without, every Parquet file under ``folder``.
    """
    path = folder.rstrip("/")
    sample_path = f"{path}/{name}.parquet" if name else path
    schema = spark.read.parquet(sample_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(sample_path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.getFileStatus(jvm_path).isDirectory():
            return reader.parquet(sample_path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
    return reader.option("recursiveFileLookup", "true").parquet(path)
