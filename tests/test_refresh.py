"""Refresh runs build on the tables that earlier runs saved."""

import os

import pytest

from tessera.operators.schema import ConstraintError
from tessera.plans.loads import stage
from tessera.plans.quality import AUDIT_SCHEMA, CUSTOMER_COLUMNS
from tessera.plans.refresh import refresh_customers
from tessera.sources.tables import read_table, read_version
from tests.compare import rows_of

LINE = "|".join(["{id}", "{name}", "Doe", "{name}@example.org", *["x"] * 6])


def _upload(spark, path, day, *names):
    """A made-up pipe-delimited contact file."""
    lines = ["header", *[LINE.format(id=i, name=n) for i, n in enumerate(names)]]
    text = "\n".join(lines)
    return spark.createDataFrame([(path, len(text), f"2024-01-{day:02}", text)],
                                 "file_path string, size_bytes bigint, modified_at string, content string")


def _run(spark, sf, saved, files):
    tables = [read_table(spark, sf, n) for n in ("customers", "validation_rules", "config_master")]
    return refresh_customers(files, tables[0].where("customer_id <= 40"), *tables[1:], saved)


def _rejects(spark, saved):
    return read_version(spark, f"{saved}/customers_rejects",
                        "customer_id bigint, first_name string, last_name string, email string, signup_date date")


def test_second_run_adds_only_new_uploads(spark, sf, scratch):
    one = _upload(spark, "stage/contacts1.csv", 1, "Ann", "Bob")
    first = rows_of(_run(spark, sf, scratch, one))
    rejects = rows_of(_rejects(spark, scratch))
    again = rows_of(_run(spark, sf, scratch, one))
    assert again == first and rows_of(_rejects(spark, scratch)) == rejects
    more = _run(spark, sf, scratch, one.unionByName(_upload(spark, "stage/contacts2.csv", 2, "Cy")))
    top = read_table(spark, sf, "customers").where("customer_id <= 40").count()
    ids = {r.customer_id for r in more.collect()} | {r.customer_id for r in _rejects(spark, scratch).collect()}
    assert ids == set(range(1, top + 4))
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(f"{scratch}/pipeline_audit_log").orderBy("run_id").collect()
    assert [(r.run_id, r.records_read) for r in audit] == [(1, top + 2), (2, top + 2), (3, top + 3)]


def test_too_long_a_value_saves_nothing(spark, sf, scratch):
    with pytest.raises(ConstraintError):
        _run(spark, sf, scratch, _upload(spark, "stage/contacts1.csv", 1, "Ann", "B" * 51))
    assert os.listdir(scratch) == []


def test_returned_and_rejected_customers_are_everyone(spark, sf, scratch):
    got = _run(spark, sf, scratch, stage(spark, sf))
    assert set(CUSTOMER_COLUMNS[:-1]) <= set(got.columns)
    passed, rejected = ([r.customer_id for r in df.collect()] for df in (got, _rejects(spark, scratch)))
    assert sorted(passed + rejected) == sorted(set(passed + rejected))
