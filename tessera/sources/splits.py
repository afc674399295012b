"""Large files read by several tasks: delimited lines in byte ranges, JSON arrays piece by piece.

Spark cuts a text file into blocks at line ends and reads each in a task of its
own, so no task holds a whole file. A line's number is its place in its block plus the
lines of the blocks before it. Only one row per block is needed for that; the lines
themselves are neither sorted nor moved.

A JSON array can't be cut without reading it from the start. Its text is read as a
stream, and each element is handed on as soon as it is complete, so a task holds one
element and one piece of the file at a time. A file that turns out not to be JSON
loads nothing.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources import stage as S
from tessera.sources.documents import compact, refuse_constant
from tessera.sources.tables import overwrite

PIECE = 1 << 20         # bytes read at once
BATCH = 1000            # elements handed on at once


def selected_files(spark: SparkSession, uri: str, pattern: str) -> DataFrame:
    """The files under ``uri`` whose whole path below it matches: uri, file_path, size_bytes, modified_at."""
    return S.location_listing(spark, uri).where(S.whole_path_match(F.col("file_path"), pattern))


def block_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files: uri, block (where it starts), place (rises inside a block) and line."""
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", r"\r\z", "").alias("line")))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Saved ``lines`` (uri, block, place and more) with ``line_no``, from 1."""
    blocks = lines.groupBy("uri", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return (lines.join(blocks.withColumn("before", F.coalesce(before, F.lit(0))), ["uri", "block"])
            .withColumn("line_no", F.col("before") + F.col("place") - F.col("first") + 1)
            .drop("block", "place", "first", "n", "before"))


def load_location(spark: SparkSession, uri: str, pattern: str, fmt: S.DelimitedFormat, staging: str,
                  field_names: list[str] | None = None) -> S.LoadResult:
    """Load the matching delimited files under ``uri``; one bad record rejects its whole file.

    The lines are split and parsed once, into ``staging``. Spark doesn't read files
    whose names start with ``_`` or a dot; these are read whole.
    """
    files = overwrite(selected_files(spark, uri, pattern), f"{staging}/files")
    listed = files.where("size_bytes > 0").select("uri").collect()
    hidden = [r.uri for r in listed if r.uri.rsplit("/", 1)[-1][0] in "_."]
    plain = sorted({r.uri for r in listed} - set(hidden))
    lines = None
    if plain:
        lines = block_lines(spark, plain)
    if hidden:
        whole = S.file_lines(S.file_bodies(files.where(F.col("uri").isin(hidden)).select("uri"), len(hidden)), ["uri"])
        whole = whole.select("uri", F.lit(0).cast("long").alias("block"), F.col("line_no").alias("place"), "line")
        lines = whole if lines is None else lines.unionByName(whole)
    if lines is None:
        lines = spark.createDataFrame([], "uri string, block bigint, place bigint, line string")
    saved = overwrite(S.with_fields(lines, fmt), f"{staging}/lines")
    records = with_line_numbers(saved).where(F.col("line_no") > fmt.header_lines).join(
        files.select("uri", "file_path"), "uri")
    return S.judge_files(records, files, fmt, field_names=field_names)


class Elements:
    """Cuts a JSON text that arrives in pieces into the elements of its outer array, or its one value.

    Only the element at hand is kept. ``feed`` and ``end`` raise ValueError when the
    text is not one JSON value.
    """

    OUTSIDE, INSIDE = re.compile(r'["\[\]{},]'), re.compile(r'["\\]')

    def __init__(self):
        self.text, self.at = "", 0
        self.depth, self.in_string = 0, False
        self.array = self.over = False      # is the value an array, and has it ended?
        self.found = 0

    def feed(self, piece: str) -> Iterator[str]:
        self.text += piece
        while found := (self.INSIDE if self.in_string else self.OUTSIDE).search(self.text, self.at):
            sign = found[0]
            if sign == "\\":
                if found.end() == len(self.text):
                    self.at = found.start()     # what it escapes is in the next piece
                    return
                self.at = found.end() + 1
                continue
            self.at = found.end()
            if sign == '"':
                self.in_string = not self.in_string
            elif sign in "[{":
                if self.depth == 0 and sign == "[" and not self.over and not self.text[:found.start()].strip(" \t\r\n"):
                    self.array = True
                    self._drop()
                self.depth += 1
            elif self.array and self.depth == 1:
                if sign == "}":
                    raise ValueError("an array ends like an object")
                element, self.over = self.text[:found.start()], sign == "]"
                self._drop()
                if self.over:
                    self.depth, self.array = 0, False
                if not self.over or self.found or element.strip(" \t\r\n"):
                    self.found += 1
                    yield self._value(element)
            elif sign in "]}":
                self.depth -= 1
        self.at = len(self.text)

    def end(self) -> Iterator[str]:
        if self.array or self.over and self.text.strip(" \t\r\n"):
            raise ValueError("the text is cut off, or goes on after its value")
        if not self.over:
            yield self._value(self.text)

    def _drop(self) -> None:
        self.text, self.at = self.text[self.at:], 0

    @staticmethod
    def _value(text: str) -> str:
        json.loads(text, parse_constant=refuse_constant)
        return compact(text.strip(" \t\r\n"))


def elements(pieces: Iterable[str]) -> Iterator[str]:
    """The compact texts of a JSON array's elements, or of the one value that the text is."""
    cut = Elements()
    for piece in pieces:
        yield from cut.feed(piece)
    yield from cut.end()


def _pieces(uri: str) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder("utf-8")()
    with S.open_file(uri) as stream:
        while piece := stream.read(PIECE):
            yield decoder.decode(piece)
    yield decoder.decode(b"", True)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(uri: str, first: int, texts: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([uri] * len(texts)), pa.array(range(first, first + len(texts)), pa.int64()),
             pa.array(texts, pa.string())], ["uri", "element_index", "doc_text"])

    for given in batches:
        for uri in given.column(0).to_pylist():
            first, texts, size = 0, [], 0
            try:
                for text in elements(_pieces(uri)):
                    texts.append(text)
                    size += len(text)
                    if len(texts) == BATCH or size > PIECE:
                        yield batch(uri, first, texts)
                        first, texts, size = first + len(texts), [], 0
            except (ValueError, RecursionError):
                yield batch(uri, -1, [None])
                continue
            if texts:
                yield batch(uri, first, texts)


def location_documents(spark: SparkSession, uri: str, pattern: str, staging: str) -> tuple[DataFrame, DataFrame]:
    """The documents of the matching JSON files under ``uri``, and the files that are no JSON.

    Documents have file_path, element_index (from 0), doc (variant) and doc_text.
    """
    files = selected_files(spark, uri, pattern)
    files = overwrite(files.repartition("uri"), f"{staging}/files")
    read = overwrite(files.select("uri").mapInArrow(
        _read_documents, "uri string, element_index bigint, doc_text string"), f"{staging}/elements")
    bad = read.where("element_index < 0").select("uri")
    docs = read.join(bad, "uri", "left_anti").join(files.select("uri", "file_path"), "uri").select(
        "file_path", "element_index", F.try_parse_json("doc_text").alias("doc"), "doc_text")
    return docs, files.join(bad, "uri", "left_semi").select("file_path")
