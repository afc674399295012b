"""Contact file loads from the stage: typed pipe files, comma files with NULL
tokens, JSON documents, whole-location text loads, incremental loads with an
upload ledger, and the append of loaded contacts as new customers.

The stage here is the ``stage_files`` table of uploads; the same plans run on
a real folder through :func:`tessera.sources.stage.read_location`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.schema import assign_ids_in_file_order, check_lengths
from tessera.session import kept_dir, run_dir
from tessera.sources import documents as D
from tessera.sources import stage as S
from tessera.sources.splits import load_location
from tessera.sources.tables import append, read_or_empty, read_table, save_version

# Path patterns (whole-path regular expressions) of the contact file kinds.
PIPE_CONTACT_PATTERN = r".*/contacts[0-9]+\.csv"
COMMA_CONTACT_PATTERN = r".*/contacts_[0-9]+\.csv"
COMMA_CONTACT_PREFIX = "stage/csv/"
JSON_CONTACT_PATTERN = r".*/contacts_[0-9]+\.json"
EXTERNAL_CONTACT_PATTERN = r".*\.csv"
EXTERNAL_CONTACT_PREFIX = "stage/contacts/"
# The two patterns the file selection is checked with.
SELECT_PATTERNS = [".*contacts[1-5].csv.*", r".*\.csv"]


def stage(spark: SparkSession, folder: str) -> DataFrame:
    """The stage as it stands, from the table of uploads."""
    return S.latest_uploads(read_table(spark, folder, "stage_files"))


# --- listing and selection --------------------------------------------------

STAGE_LISTING_SQL = """
SELECT file_path, octet_length(encode(content))::BIGINT AS size_bytes, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM stage_files) WHERE rn = 1
"""


def stage_listing(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_listing(stage(spark, folder))


STAGE_FILE_SELECT_SQL = """
WITH s AS (""" + STAGE_LISTING_SQL + """)
SELECT '.*contacts[1-5].csv.*' AS pattern, file_path, size_bytes FROM s
 WHERE regexp_full_match(file_path, '.*contacts[1-5].csv.*')
UNION ALL
SELECT '.*\\.csv', file_path, size_bytes FROM s WHERE regexp_full_match(file_path, '.*\\.csv')
"""


def stage_file_select(spark: SparkSession, folder: str,
                      patterns: list[str] | None = None) -> DataFrame:
    return S.select_by_patterns(stage(spark, folder), patterns or SELECT_PATTERNS)


# --- pipe-delimited typed contacts ------------------------------------------


def load_pipe_contacts(files: DataFrame, staging: str | None = None) -> S.LoadResult:
    return S.load_delimited(S.select_files(files, PIPE_CONTACT_PATTERN), S.PIPE_CONTACTS,
                            staging=staging)


def run_contact_load(spark: SparkSession, files: DataFrame, target: str) -> S.LoadResult:
    """Load the selected pipe files: append good rows to ``target``/contacts,
    save the error report and the per-file outcomes under ``target``.
    """
    result = load_pipe_contacts(files, staging=f"{target}/_parsed")
    append(result.rows, f"{target}/contacts")
    result.errors.write.mode("overwrite").parquet(f"{target}/load_errors")
    result.outcomes.write.mode("overwrite").parquet(f"{target}/load_outcomes")
    return S.LoadResult(
        spark.read.parquet(f"{target}/contacts"),
        spark.read.parquet(f"{target}/load_errors"),
        spark.read.parquet(f"{target}/load_outcomes"))


def contact_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed contacts of every good pipe file matching the pattern."""
    return load_into_kept(spark, stage(spark, folder), f"{kept_dir(spark, folder)}/pipe_contacts")


def load_into_kept(spark: SparkSession, files: DataFrame, target: str, pattern: str = PIPE_CONTACT_PATTERN,
                   fmt: S.DelimitedFormat = S.PIPE_CONTACTS) -> DataFrame:
    """Load the files that the table at ``target`` doesn't have yet; return the rows of all of ``files``."""
    incremental_load(spark, files, target, pattern, fmt)
    return loaded_contacts(spark, target).join(
        files.select("file_path", "modified_at"), ["file_path", "modified_at"], "left_semi").select(
        "id", *S.CONTACT_FIELDS, "file_path", "line_no")


def contact_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected pipe file: loaded, skipped (a bad record) or empty, with
    its record and bad-record counts."""
    return run_contact_load(spark, stage(spark, folder), run_dir(spark, "contact_load")).outcomes


def contact_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the pipe file load rejected, with file, line and reason."""
    return run_contact_load(spark, stage(spark, folder), run_dir(spark, "contact_load")).errors


ERRORS_SCHEMA = ("file_id bigint, file_path string, line_no bigint, error_code string, "
                 "column_name string, rejected_record string, load_id string")


def report_errors(uploads: DataFrame, report_path: str) -> None:
    """Save the bad records of one or more loads under their load ids.

    ``uploads`` has ``load_id`` and ``file_id`` beside a file's columns. A load
    that is run again replaces its own rows; other loads keep theirs.
    """
    keys = ["load_id", "file_id", "file_path"]
    errors = S.load_delimited(S.select_files(uploads, PIPE_CONTACT_PATTERN), S.PIPE_CONTACTS, keys=keys).errors
    # A load without errors still replaces what an earlier run of it reported.
    loads = uploads.select("load_id").distinct()
    (errors.unionByName(loads, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(report_path))


def past_errors(spark: SparkSession, report_path: str, load_id: str | None = None) -> DataFrame:
    """The saved errors of one load, or of all."""
    found = spark.read.schema(ERRORS_SCHEMA).parquet(report_path).where("error_code IS NOT NULL").select(
        "load_id", "file_id", "file_path", "line_no", "error_code", "column_name", "rejected_record")
    return found if load_id is None else found.where(F.col("load_id") == load_id)


def past_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of the loads of all months, one load per month of upload."""
    report = f"{run_dir(spark, 'past_load_errors')}/load_errors"
    report_errors(read_table(spark, folder, "stage_files").withColumn(
        "load_id", F.date_format("modified_at", "yyyy-MM")), report)
    return past_errors(spark, report)


# --- comma-delimited contacts -----------------------------------------------


def comma_contact_load(spark: SparkSession, folder: str) -> DataFrame:
    files = S.select_files(stage(spark, folder), COMMA_CONTACT_PATTERN, COMMA_CONTACT_PREFIX)
    return load_into_kept(spark, files, f"{kept_dir(spark, folder)}/comma_contacts", COMMA_CONTACT_PATTERN, S.COMMA_CONTACTS)


# --- external (all-text) contacts -------------------------------------------


class BadLoadError(ValueError):
    """A bulk load found a bad record; nothing was written."""


def load_external_contacts(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """All-or-nothing load of every ``stage/contacts/**.csv`` into text columns.

    Any record without exactly ten fields fails the whole load before anything
    is written; otherwise all rows are appended in one write.
    """
    selected = S.select_files(files, EXTERNAL_CONTACT_PATTERN, EXTERNAL_CONTACT_PREFIX)
    return append_all(spark, S.load_delimited(selected, S.TEXT_CONTACTS, field_names=S.EXTERNAL_CONTACT_FIELDS[1:]), target)


def append_all(spark: SparkSession, result: S.LoadResult, target: str) -> DataFrame:
    """Append all rows of a load to ``target``, or raise if it has a bad record."""
    bad = result.errors.select("file_path").limit(1).collect()
    if bad:
        raise BadLoadError(f"bad record in {bad[0].file_path}; nothing loaded")
    append(result.rows, target)
    return spark.read.parquet(target)


def load_external_location(spark: SparkSession, uri: str, target: str) -> DataFrame:
    """:func:`load_external_contacts` over the files under ``uri``, large ones read by several tasks."""
    result = load_location(spark, uri, f"{EXTERNAL_CONTACT_PREFIX}{EXTERNAL_CONTACT_PATTERN}", S.TEXT_CONTACTS,
                           f"{run_dir(spark, 'external-load')}/staging", S.EXTERNAL_CONTACT_FIELDS[1:])
    return append_all(spark, result, target)


# --- JSON contacts ----------------------------------------------------------


def json_contact_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, bad files) of the selected JSON contact files."""
    selected = S.select_files(files, JSON_CONTACT_PATTERN)
    docs, bad = D.documents(selected, ["file_path"], "content")
    return docs.select(
        "file_path", "element_index",
        D.integer_at(F.col("doc"), "$.id").alias("contact_id"),
        D.text_at(F.col("doc_text"), "$.email").alias("email"),
        D.text_at(F.col("doc_text"), "$.address.city").alias("city"),
        F.col("doc").alias("json_data")), bad


def json_contact_load(spark: SparkSession, folder: str) -> DataFrame:
    target = kept_dir(spark, folder)
    docs, bad = json_contact_documents(stage(spark, folder))
    save_version(bad, f"{target}/json_contacts_bad_files")
    return save_version(docs, f"{target}/json_contacts")


# --- incremental loads with an upload ledger --------------------------------

UPLOAD_KEYS = ["file_path", "size_bytes", "modified_at"]


def incremental_load(spark: SparkSession, uploads: DataFrame, target: str, pattern: str = PIPE_CONTACT_PATTERN,
                     fmt: S.DelimitedFormat = S.PIPE_CONTACTS) -> DataFrame:
    """Load uploads not yet in the ledger; return this run's outcome per upload.

    An upload is identified by (path, size, modification time), so a later
    upload of the same path loads again. Rows are appended before the ledger
    records the upload: if a run dies between the two writes, the next run
    removes nothing and reloads that upload into a fresh ``run=`` folder,
    and readers take rows only from uploads recorded in the ledger, whose
    entry names the folder that holds them.
    """
    import uuid

    ledger_path = f"{target}/ledger"
    ledger_schema = "file_path string, size_bytes bigint, modified_at timestamp_ntz, " \
                    "outcome string, run string"
    ledger = read_or_empty(spark, ledger_path, ledger_schema)
    offered = uploads.select(
        "file_path", F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "content").dropDuplicates(UPLOAD_KEYS)
    new = offered.join(ledger.select(*UPLOAD_KEYS), UPLOAD_KEYS, "left_anti")
    selected = S.select_files(new, pattern)
    run = uuid.uuid4().hex
    result = S.load_delimited(selected, fmt, keys=UPLOAD_KEYS,
                              staging=f"{target}/_parsed/run={run}")
    rows_path = f"{target}/contacts/run={run}"
    result.rows.write.mode("overwrite").parquet(rows_path)
    result.errors.write.mode("overwrite").parquet(f"{target}/load_errors/run={run}")
    outcomes = result.outcomes.select(*UPLOAD_KEYS, "outcome", F.lit(run).alias("run"))
    outcomes.write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path).where(F.col("run") == run)


def loaded_contacts(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every upload the ledger records as loaded."""
    ledger = spark.read.parquet(f"{target}/ledger").where(F.col("outcome") == S.LOADED)
    rows = spark.read.parquet(f"{target}/contacts")
    return rows.join(ledger.select(*UPLOAD_KEYS, "run"), [*UPLOAD_KEYS, "run"], "left_semi").select(
        "id", *S.CONTACT_FIELDS, "file_path", "line_no", "modified_at")


def loaded_errors(spark: SparkSession, target: str) -> DataFrame:
    """Bad records of every upload the ledger records; a run that died before
    its ledger entry reports nothing, as the next run loads its uploads again."""
    ledger = spark.read.parquet(f"{target}/ledger").select(*UPLOAD_KEYS, "run")
    return spark.read.parquet(f"{target}/load_errors").join(ledger, [*UPLOAD_KEYS, "run"], "left_semi")


def incremental_contact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Offer every upload, then rerun: the rerun finds nothing new and adds nothing."""
    target = run_dir(spark, "incremental_contact_load")
    uploads = read_table(spark, folder, "stage_files")
    incremental_load(spark, uploads, target)
    incremental_load(spark, uploads, target)
    return loaded_contacts(spark, target)


# --- contacts to customers --------------------------------------------------

# Declared lengths of the customers table's text columns.
CUSTOMER_LENGTHS = {"first_name": 50, "last_name": 50, "email": 100}


def append_contacts_as_customers(spark: SparkSession, contacts: DataFrame,
                                 customers: DataFrame, target: str) -> DataFrame:
    """Append contacts as new customers with dense ids after the current maximum.

    Ids follow (file_path, line_no) order. Every new row is checked against
    the declared lengths first; if any is too long, nothing is written.
    """
    start = customers.agg(F.max("customer_id")).first()[0] or 0
    new = assign_ids_in_file_order(contacts, start, "customer_id").select(
        "customer_id", "first_name", "last_name", "email",
        F.lit(None).cast("date").alias("signup_date"),
        F.col("file_path").alias("source_file"), F.col("line_no").alias("source_line"))
    check_lengths(new, CUSTOMER_LENGTHS)
    append(new, target)
    return spark.read.parquet(target)


def contacts_to_customers(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "contacts_to_customers")
    contacts = run_contact_load(spark, stage(spark, folder), base).rows
    return append_contacts_as_customers(
        spark, contacts, read_table(spark, folder, "customers"), f"{base}/customers_appended")


# --- reference SQL (DuckDB) -------------------------------------------------

_LATEST = """
SELECT file_path, content FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM stage_files) WHERE rn = 1
"""


def _records_sql(where: str, delimiter: str) -> str:
    return r"""
WITH f AS (""" + _LATEST + r""" ),
sel AS (SELECT * FROM f WHERE """ + where + r"""),
p AS (
  SELECT file_path, string_split(content, chr(10)) AS pieces FROM sel
),
l AS (
  SELECT file_path, len(pieces) AS n, unnest(pieces) AS piece,
         unnest(generate_series(1, len(pieces))) AS line_no FROM p
),
r AS (
  SELECT file_path, line_no, regexp_replace(piece, '\r$', '') AS line FROM l
  WHERE NOT (line_no = n AND piece = '') AND line_no > 1
),
rec AS (
  SELECT *, string_split(line, '""" + delimiter + r"""') AS fields FROM r
)
"""


CONTACT_FILE_LOAD_SQL = _records_sql(
    r"regexp_full_match(file_path, '.*/contacts[0-9]+\.csv')", "|") + r"""
, bad AS (
  SELECT *, CASE WHEN len(fields) <> 10 THEN 'FIELD_COUNT'
                 WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL
                 THEN 'BAD_ID' END AS error_code FROM rec
),
goodf AS (SELECT file_path FROM bad GROUP BY file_path HAVING count(error_code) = 0)
SELECT CAST(fields[1] AS BIGINT) AS id,
       nullif(fields[2], '') AS last_name, nullif(fields[3], '') AS first_name,
       nullif(fields[4], '') AS company, nullif(fields[5], '') AS email,
       nullif(fields[6], '') AS workphone, nullif(fields[7], '') AS cellphone,
       nullif(fields[8], '') AS streetaddress, nullif(fields[9], '') AS city,
       nullif(fields[10], '') AS postalcode, file_path, line_no::BIGINT AS line_no
FROM bad WHERE file_path IN (SELECT file_path FROM goodf)
"""

CONTACT_LOAD_ERRORS_SQL = _records_sql(
    r"regexp_full_match(file_path, '.*/contacts[0-9]+\.csv')", "|") + r"""
, bad AS (
  SELECT *, CASE WHEN len(fields) <> 10 THEN 'FIELD_COUNT'
                 WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL
                 THEN 'BAD_ID' END AS error_code FROM rec
)
SELECT file_path, line_no::BIGINT AS line_no, error_code,
       CASE WHEN error_code = 'BAD_ID' THEN 'id' END AS column_name, line AS rejected_record
FROM bad WHERE error_code IS NOT NULL
"""

_NULLS = "CASE WHEN fields[{i}] IN ('', 'NULL', 'null') THEN NULL ELSE fields[{i}] END"

COMMA_CONTACT_LOAD_SQL = _records_sql(
    r"starts_with(file_path, 'stage/csv/') AND regexp_full_match(file_path, '.*/contacts_[0-9]+\.csv')",
    ",") + r"""
, bad AS (
  SELECT *, CASE WHEN len(fields) <> 10 THEN 'FIELD_COUNT'
                 WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL
                 THEN 'BAD_ID' END AS error_code FROM rec
),
goodf AS (SELECT file_path FROM bad GROUP BY file_path HAVING count(error_code) = 0)
SELECT CAST(fields[1] AS BIGINT) AS id, """ + ", ".join(
    _NULLS.format(i=i + 2) + f" AS {n}" for i, n in enumerate(S.CONTACT_FIELDS)) + r""",
       file_path, line_no::BIGINT AS line_no
FROM bad WHERE file_path IN (SELECT file_path FROM goodf)
"""

CONTACTS_TO_CUSTOMERS_SQL = "WITH c AS (" + CONTACT_FILE_LOAD_SQL + r""")
SELECT (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY file_path, line_no) AS customer_id,
       first_name, last_name, email, NULL::DATE AS signup_date, file_path AS source_file, line_no AS source_line
FROM c
"""


EXTERNAL_CONTACT_LOAD_SQL = _records_sql(
    r"starts_with(file_path, 'stage/contacts/') AND regexp_full_match(file_path, '.*\.csv')", "|") + r"""
SELECT """ + ", ".join(f"nullif(fields[{i + 1}], '') AS {n}" for i, n in enumerate(S.EXTERNAL_CONTACT_FIELDS)) + r""",
       file_path, line_no::BIGINT AS line_no
FROM rec WHERE NOT EXISTS (SELECT 1 FROM rec WHERE len(fields) <> 10)
"""

CONTACT_LOAD_OUTCOMES_SQL = _records_sql(
    r"regexp_full_match(file_path, '.*/contacts[0-9]+\.csv')", "|") + r"""
, bad AS (
  SELECT *, CASE WHEN len(fields) <> 10 THEN 'FIELD_COUNT'
                 WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL
                 THEN 'BAD_ID' END AS error_code FROM rec
), v AS (SELECT file_path, count(*) AS records, count(error_code) AS bad_records FROM bad GROUP BY 1)
SELECT f.file_path,
       CASE WHEN coalesce(v.records, 0) = 0 THEN 'empty' WHEN v.bad_records > 0 THEN 'skipped' ELSE 'loaded' END AS outcome,
       coalesce(v.records, 0) AS records, coalesce(v.bad_records, 0) AS bad_records
FROM sel f LEFT JOIN v USING (file_path)
"""
