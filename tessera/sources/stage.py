"""Staged files: listing, selection, line splitting and delimited parsing,
with whole-file rejection and a load error report.

A stage is a set of files, each seen as a row ``(file_path, size_bytes,
modified_at, content)``. The rows come either from a table of uploads (one
row per upload; the stage holds each path's latest upload) or from a real
folder or object-store location (:func:`read_location`). Everything after
that is the same DataFrame plan:

* lines are produced with ``split`` + ``posexplode`` inside the task that
  holds the file, so no file crosses the network as lines before parsing;
* a file's outcome is one partially aggregated ``groupBy`` over its records,
  and good rows are kept with a semi-join against the (small) set of good
  files, which Spark broadcasts when its size estimate allows;
* only the file list is ever handled on the driver.

The unit of failure is the file: one bad record rejects every record of its
file, unlike Spark's row-level ``DROPMALFORMED``.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten positional fields of a contact file, after the id.
CONTACT_FIELDS = ["last_name", "first_name", "company", "email", "workphone", "cellphone",
                  "streetaddress", "city", "postalcode"]
# The same positions in the all-text external contacts table.
EXTERNAL_CONTACT_FIELDS = ["id", "lastname", "firstname", "company", "email", "workphone",
                           "cellphone", "streetaddress", "city", "postalcode"]

STAGE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

LOADED, SKIPPED, EMPTY = "loaded", "skipped", "empty"


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The stage as it stands: per path, the upload with the latest
    ``modified_at`` (ties: higher ``file_id``).

    The winner is chosen from the small columns only (path, time, id); the
    uploads are then kept by a semi-join on (path, id), so file bodies never
    go through the aggregation, and are not shuffled at all when the winners'
    keys are small enough for Spark to broadcast.
    """
    winners = uploads.groupBy("file_path").agg(
        F.max(F.struct("modified_at", "file_id")).alias("w")).select(
        "file_path", F.col("w.file_id").alias("file_id"))
    kept = uploads.join(winners, ["file_path", "file_id"], "left_semi")
    return kept.select(
        "file_path", F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "content")


def stage_listing(files: DataFrame) -> DataFrame:
    """Path, size in bytes and modification time of every file, empty ones included."""
    return files.select("file_path", "size_bytes", "modified_at")


def whole_path_match(path: Column, pattern: str) -> Column:
    """True when the regular expression matches the entire path (case-sensitive)."""
    return path.rlike(rf"^(?:{pattern})\z")


def select_files(files: DataFrame, pattern: str, prefix: str | None = None) -> DataFrame:
    """Files whose whole path matches ``pattern`` (and starts with ``prefix``)."""
    cond = whole_path_match(F.col("file_path"), pattern)
    if prefix:
        cond = cond & F.col("file_path").startswith(prefix)
    return files.where(cond)


def select_by_patterns(files: DataFrame, patterns: list[str]) -> DataFrame:
    """One row per (pattern, selected file)."""
    parts = [select_files(files, p).select(F.lit(p).alias("pattern"), "file_path", "size_bytes")
             for p in patterns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_lines(files: DataFrame, keys: list[str]) -> DataFrame:
    """One row per physical line: ``keys``, ``line_no`` (1-based) and ``line``.

    Lines split at LF; one trailing CR per line is dropped, and the empty
    piece after a final newline (or an empty file) is no line.
    """
    pieces = files.select(*keys, F.split(F.col("content"), "\n", -1).alias("_pieces"))
    exploded = pieces.select(*keys, F.size("_pieces").alias("_n"),
                             F.posexplode("_pieces").alias("_pos", "_piece"))
    kept = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")))
    return kept.select(*keys, (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                       F.regexp_replace("_piece", r"\r\z", "").alias("line"))


@dataclasses.dataclass(frozen=True)
class DelimitedFormat:
    """How to read a delimited contact file."""
    delimiter: str = "|"
    n_fields: int = 10
    header_lines: int = 1
    typed_id: bool = True           # the first field must be a bigint
    null_tokens: tuple[str, ...] = ("",)  # fields that become NULL, compared exactly


PIPE_CONTACTS = DelimitedFormat()
COMMA_CONTACTS = DelimitedFormat(delimiter=",", null_tokens=("", "NULL", "null"))
TEXT_CONTACTS = DelimitedFormat(typed_id=False)


def _split_literal(line: Column, delimiter: str) -> Column:
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(line, escaped, -1)


def parse_records(lines: DataFrame, keys: list[str], fmt: DelimitedFormat) -> DataFrame:
    """Records of the given lines with ``fields`` and an ``error_code``.

    ``error_code`` is ``FIELD_COUNT`` when the field count is wrong, else
    ``BAD_ID`` when the first field is not a base-10 integer that fits a
    bigint (optional sign, digits only), else NULL.
    """
    return with_fields(lines.where(F.col("line_no") > fmt.header_lines), fmt)


def with_fields(lines: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """``lines`` with ``fields`` and ``error_code``, see :func:`parse_records`."""
    records = lines.withColumn("fields", _split_literal(F.col("line"), fmt.delimiter))
    first = F.col("fields")[0]
    bad_id = ~first.rlike(r"^[+-]?[0-9]+\z") | first.try_cast("bigint").isNull()
    error = F.when(F.size("fields") != fmt.n_fields, F.lit("FIELD_COUNT"))
    if fmt.typed_id:
        error = error.when(bad_id, F.lit("BAD_ID"))
    return records.withColumn("error_code", error)


def _field(fields: Column, i: int, fmt: DelimitedFormat) -> Column:
    value = fields[i]
    return F.when(~value.isin(*fmt.null_tokens), value)


@dataclasses.dataclass
class LoadResult:
    """Rows of good files, bad records, and one outcome per selected file."""
    rows: DataFrame
    errors: DataFrame
    outcomes: DataFrame


def load_delimited(files: DataFrame, fmt: DelimitedFormat, keys: list[str] | None = None,
                   id_column: str = "id", field_names: list[str] | None = None,
                   staging: str | None = None) -> LoadResult:
    """Parse selected files with whole-file rejection.

    ``keys`` identify a file (default ``file_path``; an upload ledger adds
    ``modified_at`` and ``size_bytes``). A file with any bad record loads
    nothing; empty and header-only files load nothing and are not errors.
    With ``staging``, the parsed records are written there once and the rows,
    errors and outcomes are all read from that table, so each file is split
    and parsed once however many results are written.
    """
    keys = keys or ["file_path"]
    records = parse_records(file_lines(files, keys), keys, fmt)
    if staging:
        records.write.mode("overwrite").parquet(staging)
        records = files.sparkSession.read.parquet(staging)
    return judge_files(records, files, fmt, keys, id_column, field_names)


def judge_files(records: DataFrame, files: DataFrame, fmt: DelimitedFormat, keys: list[str] | None = None,
                id_column: str = "id", field_names: list[str] | None = None) -> LoadResult:
    """The result of loading parsed ``records`` (:func:`parse_records`) of ``files``."""
    keys = keys or ["file_path"]
    names = field_names or CONTACT_FIELDS
    file_counts = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("error_code").isNotNull()).alias("bad_records"))
    good = file_counts.where(F.col("bad_records") == 0).select(*keys)
    id_value = F.col("fields")[0].cast("bigint") if fmt.typed_id else _field(F.col("fields"), 0, fmt)
    rows = records.join(good, keys, "left_semi").select(
        id_value.alias(id_column),
        *[_field(F.col("fields"), i + 1, fmt).alias(n) for i, n in enumerate(names)],
        *keys, "line_no")
    errors = records.where(F.col("error_code").isNotNull()).select(
        *keys, "line_no", "error_code",
        F.when(F.col("error_code") == "BAD_ID", F.lit(id_column)).alias("column_name"),
        F.col("line").alias("rejected_record"))
    outcomes = files.select(*keys).join(file_counts, keys, "left").select(
        *keys,
        F.when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit(EMPTY))
        .when(F.col("bad_records") > 0, F.lit(SKIPPED))
        .otherwise(F.lit(LOADED)).alias("outcome"),
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        F.coalesce(F.col("bad_records"), F.lit(0)).alias("bad_records"))
    return LoadResult(rows, errors, outcomes)


def list_location(spark: SparkSession, uri: str) -> list[tuple[str, int, int]]:
    """Every file under ``uri`` (recursively) as (path, bytes, mtime in ms).

    Listed with the Hadoop FileSystem API, so names starting with ``_`` or
    ``.`` and zero-byte files are included; Spark's file sources skip those.
    A location that does not exist holds no files.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(uri)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    if not fs.exists(root):
        return found
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found


def _arrow_uri(path: str) -> str:
    """Hadoop-style URI to one Arrow's filesystems understand."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path


def open_file(uri: str):
    """A byte stream of the file at ``uri``, for use inside tasks."""
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(_arrow_uri(uri))
    return fs.open_input_stream(inner)


def _read_files(batches):
    import pandas as pd

    for pdf in batches:
        contents = []
        for path in pdf["uri"]:
            with open_file(path) as stream:
                contents.append(stream.read().decode("utf-8"))
        yield pd.DataFrame({"uri": pdf["uri"], "content": contents})


def file_bodies(uris: DataFrame, count: int) -> DataFrame:
    """(uri, content) of each of ``count`` files, read whole, one partition per file."""
    return uris.repartition(max(1, min(count, 4096)), "uri").mapInPandas(_read_files, "uri string, content string")


def location_listing(spark: SparkSession, uri: str) -> DataFrame:
    """The files under ``uri``: uri, file_path (relative to ``uri``), size_bytes, modified_at."""
    base = spark._jvm.org.apache.hadoop.fs.Path(uri)
    base = base.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/") + "/"
    listed = spark.createDataFrame(list_location(spark, uri), "uri string, size_bytes bigint, mtime_ms bigint")
    return listed.select(
        "uri", F.when(F.col("uri").startswith(base), F.substring("uri", len(base) + 1, 1 << 30))
        .otherwise(F.col("uri")).alias("file_path"),
        "size_bytes", F.timestamp_millis("mtime_ms").cast("timestamp_ntz").alias("modified_at"))


def read_location(spark: SparkSession, uri: str) -> DataFrame:
    """The files under ``uri`` in the stage shape, paths relative to ``uri``.

    The file list is built on the driver; file bodies are read inside tasks
    (one partition per file) and never pass through the driver.
    """
    files = location_listing(spark, uri)
    return files.join(file_bodies(files.select("uri"), len(list_location(spark, uri))), "uri").select(
        "file_path", "size_bytes", "modified_at", "content")
