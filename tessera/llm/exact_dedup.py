"""Exact duplicates by progressive refinement.

Texts are first grouped by their length and a hash of their first
:data:`PREFIX` characters. Only texts whose group holds another row are hashed
in full. The groups that qualify are marked in a bitmap of :data:`BITS` bits,
which is sent to all tasks: texts stay where they are, and two groups that
share a bit merely cause a full hash too many.

NULL counts as an empty text. Of equal texts the row with the largest id stays.
Rows that repeat both id and text are one group, and all of them are marked as
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

PREFIX = 256
BITS = 1 << 26          # 8 MB


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", every_digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    ``text_sha256`` is NULL for texts that needed no full hash, unless
    ``every_digest`` asks for it.
    """
    text = F.coalesce("text", F.lit(""))
    bit = F.pmod(F.xxhash64(F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX))), F.lit(BITS)) + 1
    repeated = (docs.groupBy(F.octet_length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX)).alias("start"))
                .count().where("count > 1")
                .select((F.pmod(F.xxhash64("length", "start"), F.lit(BITS)) + 1).alias("bit")))
    marks = repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("marks"))
    at = F.bitmap_bit_position(F.col("bit")).cast("int")
    byte = F.conv(F.hex(F.expr("substring(marks, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)")), 16, 10)
    marked = F.coalesce(F.getbit(byte.cast("long"), at % 8) == 1, F.lit(False))
    digest = F.sha2(text, 256)
    looked_at = overwrite(
        docs.select(id_col, "text", bit.alias("bit"))
        .join(F.broadcast(marks), F.bitmap_bucket_number("bit") == F.col("bucket"), "left")
        .select(id_col, marked.alias("marked"),
                (digest if every_digest else F.when(marked, digest)).alias("text_sha256")),
        run_dir(docs.sparkSession, "exact-duplicates"))
    # Grouping by the hash of the key too makes Spark shuffle both sides of the
    # join below, which lets it split the partition of a very common text.
    groups = (looked_at.where("marked").groupBy("text_sha256", F.hash("text_sha256"))
              .agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
              .select("text_sha256", "keep_id", "group_size"))
    columns = [id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    alone = looked_at.where("NOT marked").withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    return looked_at.where("marked").join(groups, "text_sha256").select(columns).unionByName(alone.select(columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return duplicate_groups(read_table(spark, folder, "documents"), every_digest=True)
