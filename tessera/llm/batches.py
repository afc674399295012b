"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string
from pyspark.sql.pandas.types import to_arrow_schema

ROWS = 500  # rows handed on at once, so that long texts do not pile up


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[..., Iterator[tuple]]]) -> DataFrame:
    """Apply a row function to ``df`` and return a DataFrame of ``schema``.

    ``start`` runs once per task and returns the row function, which takes the
    row's values in column order and yields any number of output tuples. Only
    one batch of rows is held at a time.
    """
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    arrow = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [out for row in zip(*(c.to_pylist() for c in part.columns)) for out in each(*row)]
                columns = list(zip(*found)) or [()] * len(arrow)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, parsed)
