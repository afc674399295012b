import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators.schema import ConstraintError, apply_defaults, check_lengths, conform
from tessera.plans import retail

DECLARED = [("order_id", "bigint"), ("status", "string"), ("created_at", "timestamp_ntz")]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, "SHIPPED")], "order_id bigint, status string")
    now = datetime.datetime(2024, 5, 1, 12, 0)
    out = apply_defaults(rows, DECLARED, {"status": F.lit("PLACED"),
                                          "created_at": F.lit("2024-05-01 12:00:00").cast("timestamp_ntz")})
    got = sorted(tuple(r) for r in out.collect())
    # The explicit NULL status stays NULL; the omitted timestamp gets its default.
    assert got == [(1, None, now), (2, "SHIPPED", now)]
    omitted = apply_defaults(rows.select("order_id"), DECLARED, {"status": F.lit("PLACED")})
    assert {r.status for r in omitted.collect()} == {"PLACED"}
    assert {r.created_at for r in omitted.collect()} == {None}


def test_insert_orders_stamps_the_given_clock(spark):
    rows = spark.createDataFrame([(1, 7, datetime.date(2024, 1, 2))],
                                 "order_id bigint, customer_id bigint, order_date date")
    now = datetime.datetime(2024, 1, 2, 3, 4, 5)
    row = retail.insert_orders(rows, now).collect()[0]
    assert (row.status, row.created_at, row.updated_at) == ("PLACED", now, now)


def test_conform_casts_and_enforces_not_null_and_lengths(spark):
    good = spark.createDataFrame([("1", "ok")], "order_id string, status string")
    out = conform(good, DECLARED[:2], not_null={"order_id"}, max_lengths={"status": 5})
    assert out.schema["order_id"].dataType.simpleString() == "bigint"
    assert out.collect()[0].order_id == 1
    missing = spark.createDataFrame([(None, "ok")], "order_id string, status string")
    with pytest.raises(PySparkException):
        conform(missing, DECLARED[:2], not_null={"order_id"}).collect()
    too_long = spark.createDataFrame([("1", "toolong")], "order_id string, status string")
    with pytest.raises(PySparkException):
        conform(too_long, DECLARED[:2], max_lengths={"status": 5}).collect()


def test_check_lengths_counts_code_points(spark):
    # Made-up names: four code points with non-ASCII letters fit a limit of four.
    df = spark.createDataFrame([("Łøéß",), ("abcde",)], "name string")
    check_lengths(df.limit(1).where(F.col("name") == "Łøéß"), {"name": 4})
    with pytest.raises(ConstraintError):
        check_lengths(df, {"name": 4})
