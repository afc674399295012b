"""Objects at external locations: contact files of other parties, and event logs of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import eventlog as E
from tessera.session import run_dir
from tessera.sources import stage as S
from tessera.sources.tables import overwrite, read_table

CONTACTS = r".*\.csv"
EVENT_LOGS = r"eventlogs/.+"


def latest_objects(objects: DataFrame, pattern: str) -> DataFrame:
    """Per location and matching path, the object with the latest modified_at (ties: higher object_id)."""
    chosen = objects.where(S.whole_path_match(F.col("object_path"), pattern))
    winners = chosen.groupBy("location", "object_path").agg(
        F.max(F.struct("modified_at", "object_id")).alias("w")).select("w.object_id")
    return chosen.join(winners, "object_id", "left_semi")


def load_locations(objects: DataFrame, saved: str) -> DataFrame:
    """Load the contact files of every location, each location all or nothing.

    Rows and refusals (location, a bad object's path) are saved under ``saved``.
    """
    keys = ["location", "object_path"]
    records = overwrite(S.parse_records(S.file_lines(latest_objects(objects, CONTACTS), keys), keys, S.TEXT_CONTACTS),
                        f"{saved}/records")
    refused = overwrite(records.where("error_code IS NOT NULL").groupBy("location").agg(
        F.min("object_path").alias("bad_object")), f"{saved}/refused")
    fields = [F.nullif(F.col("fields")[i], F.lit("")).alias(c) for i, c in enumerate(S.EXTERNAL_CONTACT_FIELDS)]
    return overwrite(records.join(refused, "location", "left_anti").select(*keys, "line_no", *fields), f"{saved}/contacts")


EXTERNAL_LOCATIONS_LOAD_SQL = r"""
WITH f AS (SELECT * FROM external_files WHERE regexp_full_match(object_path, '.*\.csv', 's')
           QUALIFY row_number() OVER (PARTITION BY location, object_path ORDER BY modified_at DESC, object_id DESC) = 1),
p AS (SELECT location, object_path, string_split(content, chr(10)) AS pieces FROM f),
l AS (SELECT location, object_path, len(pieces) AS n, unnest(pieces) AS piece, unnest(generate_series(1, len(pieces))) AS line_no FROM p),
r AS (SELECT location, object_path, line_no, string_split(regexp_replace(piece, '\r$', ''), '|') AS fields FROM l
      WHERE line_no > 1 AND NOT (line_no = n AND piece = ''))
SELECT location, object_path, line_no::BIGINT AS line_no, """ + ", ".join(
    f"nullif(fields[{i + 1}], '') AS {c}" for i, c in enumerate(S.EXTERNAL_CONTACT_FIELDS)) + """
FROM r WHERE location NOT IN (SELECT location FROM r WHERE len(fields) <> 10)
"""


def external_locations_load(spark: SparkSession, folder: str) -> DataFrame:
    """The contacts of every location without a bad record."""
    return load_locations(read_table(spark, folder, "external_files"), run_dir(spark, "external_locations_load"))


# --- event logs -------------------------------------------------------------------


def logged_events(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """The events of all applications' logs, parsed once into ``staging``."""
    logs = latest_objects(read_table(spark, folder, "external_files"), EVENT_LOGS)
    lines = logs.select(F.substring_index("object_path", "eventlogs/", -1).alias("app_log"),
                        F.explode(F.split("content", "\n")).alias("line"))
    return overwrite(E.parse_events(lines), staging)


def statement_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per statement that the applications ran."""
    return E.statements_from_events(logged_events(spark, folder, f"{run_dir(spark, 'statement_log')}/events"))


def stage_task_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the tasks of every stage ran, with the statement they worked for."""
    return E.stage_profile(logged_events(spark, folder, f"{run_dir(spark, 'stage_task_profile')}/events")) \
        .withColumnRenamed("app_log", "app_id")


STAGE_TASK_PROFILE_SQL = """
WITH f AS (SELECT substr(object_path, 11) AS app_id, content FROM external_files WHERE starts_with(object_path, 'eventlogs/')
           QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY modified_at DESC, object_id DESC) = 1),
l AS (SELECT app_id, unnest(string_split(content, chr(10))) AS line FROM f),
e AS (SELECT app_id, line::JSON AS e, line::JSON->>'Event' AS kind FROM l WHERE line != '' AND json_valid(line)),
t AS (SELECT app_id, (e->>'$."Stage ID"')::BIGINT AS stage_id,
        coalesce((e->>'$."Task Info".Failed')::BOOLEAN, false) OR coalesce((e->>'$."Task Info".Killed')::BOOLEAN, false) AS failed,
        coalesce((e->>'$."Task Metrics"."Executor Run Time"')::BIGINT, 0) AS ms,
        coalesce((e->>'$."Task Metrics"."Input Metrics"."Bytes Read"')::BIGINT, 0) AS read,
        coalesce((e->>'$."Task Metrics"."Disk Bytes Spilled"')::BIGINT, 0) AS spilled
      FROM e WHERE kind = 'SparkListenerTaskEnd'),
j AS (SELECT app_id, (e->>'$."Job ID"')::BIGINT AS job, unnest((e->'$."Stage IDs"')::BIGINT[]) AS stage_id,
        (e->>'$.Properties."spark.sql.execution.id"')::BIGINT AS execution_id FROM e WHERE kind = 'SparkListenerJobStart'),
f1 AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY job) = 1),
s AS (SELECT app_id, (e->>'executionId')::BIGINT AS execution_id, e->>'description' AS statement FROM e
      WHERE kind LIKE '%SQLExecutionStart')
SELECT t.app_id, t.stage_id, any_value(f1.execution_id) AS execution_id, any_value(s.statement) AS statement,
       count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       quantile_disc(ms, 0.5) FILTER (NOT failed) AS median_ms, max(ms) FILTER (NOT failed) AS longest_ms,
       sum(ms)::BIGINT AS run_ms, sum(read)::BIGINT AS bytes_read, sum(spilled)::BIGINT AS bytes_spilled
FROM t LEFT JOIN f1 USING (app_id, stage_id) LEFT JOIN s USING (app_id, execution_id) GROUP BY t.app_id, t.stage_id
"""
