import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators.schema import ConstraintError
from tessera.plans import loads as L
from tessera.sources import stage as S
from tests.compare import rows_of, same_rows

QUERIES = [
    (L.stage_listing, L.STAGE_LISTING_SQL),
    (L.stage_file_select, L.STAGE_FILE_SELECT_SQL),
    (L.contact_file_load, L.CONTACT_FILE_LOAD_SQL),
    (L.contact_load_errors, L.CONTACT_LOAD_ERRORS_SQL),
    (L.contact_load_outcomes, L.CONTACT_LOAD_OUTCOMES_SQL),
    (L.comma_contact_load, L.COMMA_CONTACT_LOAD_SQL),
    (L.contacts_to_customers, L.CONTACTS_TO_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


def _uploads(spark, files):
    rows = [(i + 1, p, len(c.encode()), datetime.datetime(2024, 1, 1 + i), c)
            for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(
        rows, "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp_ntz, "
              "content string")


HEADER = "id|last_name|first_name|company|email|workphone|cellphone|streetaddress|city|postalcode\n"


def _good(start, n):
    # Made-up contacts for the test.
    return "".join(f"{i}|L{i}|F{i}|Co|p{i}@x|1|2|St|Town|000\n" for i in range(start, start + n))


def test_one_broken_file_loads_nothing_and_reports_its_line(spark):
    files = [(f"stage/contacts/contacts{k}.csv", HEADER + _good(3 * k, 3)) for k in (1, 2, 4, 5)]
    broken = HEADER + _good(100, 1) + "101|L|F|Co|e@x|1|2|St|Town|000|extra\r\n" + _good(102, 1)
    files.append(("stage/contacts/contacts3.csv", broken))
    files.append(("stage/contacts/contacts6.csv", ""))
    files.append(("stage/contacts/contacts7.csv", HEADER))
    result = L.load_pipe_contacts(S.latest_uploads(_uploads(spark, files)))
    assert result.rows.count() == 12
    errors = result.errors.collect()
    assert [(e.file_path, e.line_no, e.error_code, e.column_name) for e in errors] == [
        ("stage/contacts/contacts3.csv", 3, "FIELD_COUNT", None)]
    assert errors[0].rejected_record == "101|L|F|Co|e@x|1|2|St|Town|000|extra"
    outcomes = {r.file_path: r.outcome for r in result.outcomes.collect()}
    assert outcomes["stage/contacts/contacts3.csv"] == "skipped"
    assert outcomes["stage/contacts/contacts6.csv"] == "empty"
    assert outcomes["stage/contacts/contacts7.csv"] == "empty"
    assert outcomes["stage/contacts/contacts1.csv"] == "loaded"


@pytest.mark.parametrize("bad_id", ["x1", " 1", "1.0", "99999999999999999999", ""])
def test_bad_ids_reject_the_file(spark, bad_id):
    content = HEADER + _good(1, 1) + f"{bad_id}|L|F|Co|e@x|1|2|St|Town|000\n"
    result = L.load_pipe_contacts(S.latest_uploads(_uploads(spark, [("s/contacts1.csv", content)])))
    assert result.rows.count() == 0
    assert [e.error_code for e in result.errors.collect()] == ["BAD_ID"]


def test_signed_ids_and_empty_fields(spark):
    content = HEADER + "+5|L||Co|e@x|1|2|St|Town|000\n-6|L|F|Co|e@x|1|2|St|Town|"
    rows = L.load_pipe_contacts(S.latest_uploads(_uploads(spark, [("s/contacts1.csv", content)]))).rows
    got = sorted((r.id, r.first_name, r.postalcode) for r in rows.collect())
    assert got == [(-6, "F", None), (5, None, "000")]


def test_latest_upload_wins(spark):
    files = [("s/contacts1.csv", HEADER + _good(1, 2)), ("s/contacts1.csv", HEADER + _good(1, 5))]
    rows = L.load_pipe_contacts(S.latest_uploads(_uploads(spark, files))).rows
    assert rows.count() == 5


def test_incremental_reruns_add_nothing(spark, sf, scratch):
    uploads = spark.read.parquet(f"{sf}/stage_files.parquet")
    target = f"{scratch}/inc"
    ordered = sorted(r.modified_at for r in uploads.select("modified_at").collect())
    cut = ordered[len(ordered) // 2]
    L.incremental_load(spark, uploads.where(F.col("modified_at") <= cut), target)
    first = rows_of(L.loaded_contacts(spark, target))
    L.incremental_load(spark, uploads, target)
    second = rows_of(L.loaded_contacts(spark, target))
    assert len(second) >= len(first)
    again = L.incremental_load(spark, uploads, target)
    assert again.count() == 0
    assert rows_of(L.loaded_contacts(spark, target)) == second
    # Every good selected upload once: the same as loading all uploads in one run.
    one_run = f"{scratch}/one"
    L.incremental_load(spark, uploads, one_run)
    assert rows_of(L.loaded_contacts(spark, one_run)) == second


def test_contacts_to_customers_refuses_long_names(spark, scratch):
    contacts = spark.createDataFrame(
        [("a", 2, "F" * 51, "L", "e@x")],
        "file_path string, line_no bigint, first_name string, last_name string, email string")
    customers = spark.createDataFrame([(10,)], "customer_id bigint")
    with pytest.raises(ConstraintError):
        L.append_contacts_as_customers(spark, contacts, customers, f"{scratch}/cust")
    import os
    assert not os.path.exists(f"{scratch}/cust")


def test_external_load_from_location(spark, scratch):
    import os
    root = f"{scratch}/ext"
    os.makedirs(f"{root}/stage/contacts/p0")
    for name, body in [("contacts1.csv", HEADER + _good(1, 2)), ("_contacts2.csv", HEADER + _good(5, 1)),
                       ("contacts3.csv.bak", "junk"), ("empty.csv", "")]:
        with open(f"{root}/stage/contacts/p0/{name}", "w") as fh:
            fh.write(body)
    out = L.load_external_location(spark, f"file://{root}", f"{scratch}/out")
    got = sorted((r.file_path, r.line_no, r.id) for r in out.collect())
    assert got == [("stage/contacts/p0/_contacts2.csv", 2, "5"),
                   ("stage/contacts/p0/contacts1.csv", 2, "1"),
                   ("stage/contacts/p0/contacts1.csv", 3, "2")]
    with open(f"{root}/stage/contacts/p0/contacts4.csv", "w") as fh:
        fh.write(HEADER + "1|2\n")
    with pytest.raises(L.BadLoadError):
        L.load_external_location(spark, f"file://{root}", f"{scratch}/out2")
    assert not os.path.exists(f"{scratch}/out2")


def test_json_contacts(spark):
    files = [
        ("s/contacts_1.json", '[{"id": 1, "email": "A@x", "address": {"city": "Oslo"}}, {"id": "2"}, {"id": 3.5}]'),
        ("s/contacts_2.json", '[{"id": 4}, {"id": 5'),
        ("s/contacts_3.json", '{"id": 6, "address": {"city": {"n": 1}}}'),
        ("s/contacts_4.json", '[]'),
        ("s/contacts_5.json", '[{"id": 7}] trailing'),
    ]
    docs, bad = L.json_contact_documents(S.latest_uploads(_uploads(spark, files)))
    got = sorted((r.file_path, r.element_index, r.contact_id, r.email, r.city) for r in docs.collect())
    assert got == [("s/contacts_1.json", 0, 1, "A@x", "Oslo"), ("s/contacts_1.json", 1, None, None, None),
                   ("s/contacts_1.json", 2, None, None, None), ("s/contacts_3.json", 0, 6, None, '{"n":1}')]
    assert sorted(r.file_path for r in bad.collect()) == ["s/contacts_2.json", "s/contacts_5.json"]


def test_error_reports_are_kept_per_load(spark, scratch):
    # Made-up uploads; the id with a carriage return in it is no number.
    def upload(load, file_id, body):
        path = f"stage/contacts/a/contacts{file_id}.csv"
        text = "header\n" + body
        return spark.createDataFrame([(load, file_id, path, len(text), datetime.datetime(2024, 1, 1), text)],
                                     "load_id string, file_id long, file_path string, size_bytes long, "
                                     "modified_at timestamp_ntz, content string")

    rest = "|b" * 9
    report = f"{scratch}/errors"
    L.report_errors(upload("2024-01", 1, f"12\r{rest}\r\n7{rest}\r\n"), report)
    L.report_errors(upload("2024-02", 2, "1|2"), report)
    assert [(r.file_id, r.line_no, r.error_code, r.rejected_record) for r in
            L.past_errors(spark, report, "2024-01").collect()] == [(1, 2, "BAD_ID", f"12\r{rest}")]
    L.report_errors(upload("2024-02", 2, f"1{rest}"), report)
    assert [r.load_id for r in L.past_errors(spark, report).collect()] == ["2024-01"]
