import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import history as H
from tessera.plans import loads as L
from tessera.plans import quality as Q
from tessera.sources import stage as S
from tests.compare import rows_of

HEADER = "id|last_name|first_name|company|email|workphone|cellphone|streetaddress|city|postalcode"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mapping_and_validation_are_one_pass_without_python(spark, sf):
    for df in (Q.customer_validation(spark, sf),
               Q.map_table(spark, spark.read.parquet(f"{sf}/customers.parquet"),
                           spark.read.parquet(f"{sf}/config_master.parquet"), "customers")):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dense_ids_bring_only_counts_into_one_task(spark, sf):
    from tessera.operators.schema import assign_ids_in_file_order
    contacts = spark.createDataFrame(
        [(f"f{i % 3}", 2 + i // 3) for i in range(30)], "file_path string, line_no bigint")
    out = assign_ids_in_file_order(contacts, 100, "customer_id")
    plan = _plan(out)
    # What one task gets in whole are the blocks' row counts, straight from an aggregate.
    gathered = plan.split("Exchange SinglePartition")[1:]
    assert len(gathered) == 1 and "Aggregate" in gathered[0].splitlines()[1]
    ids = sorted((r.file_path, r.line_no, r.customer_id) for r in out.collect())
    assert [i for _, _, i in ids] == list(range(101, 131))


# Made-up contact lines: good ones, and defects of each kind.
_good = st.integers(min_value=-10**6, max_value=10**6).map(
    lambda i: f"{i}|Last|First|Co|e{i}@x|1|2|Street|Town|000")
_bad = st.sampled_from(["1|a|b", "x|L|F|Co|e@x|1|2|St|Town|000", "1|L|F|Co|e@x|1|2|St|Town|000|extra", ""])
_file = st.tuples(st.lists(_good, max_size=4), st.lists(_bad, max_size=1), st.booleans(), st.booleans())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(_file, min_size=1, max_size=4))
def test_a_file_loads_wholly_or_not_at_all(spark, files):
    uploads, expected = [], set()
    for k, (good, bad, crlf, trailing_newline) in enumerate(files):
        lines = [HEADER, *good, *bad]
        body = ("\r\n" if crlf else "\n").join(lines) + ("\n" if trailing_newline else "")
        path = f"stage/contacts/contacts{k}.csv"
        uploads.append((k, path, len(body.encode()), datetime.datetime(2024, 1, 1), body))
        # An empty last line with no newline after it is the empty piece after
        # the final newline, so it is no line at all; anywhere else an empty
        # line is a bad record (wrong field count).
        if not bad or (bad == [""] and not trailing_newline):
            expected |= {(path, n + 2) for n in range(len(good))}
    df = spark.createDataFrame(uploads, "file_id bigint, file_path string, size_bytes bigint, "
                                        "modified_at timestamp_ntz, content string")
    result = L.load_pipe_contacts(S.latest_uploads(df))
    got = {(r.file_path, r.line_no) for r in result.rows.collect()}
    assert got == expected
    bad_files = {r.file_path for r in result.errors.collect()}
    assert not bad_files & {p for p, _ in got}


def test_replay_does_not_depend_on_partitioning(spark, sf):
    changes = spark.read.parquet(f"{sf}/customer_changes.parquet")
    cols = ["first_name", "last_name", "email", "signup_date"]
    a = rows_of(H.state_as_of_version(changes, "customer_id", cols, 250))
    b = rows_of(H.state_as_of_version(changes.repartition(13, "email"), "customer_id", cols, 250))
    c = rows_of(H.state_as_of_version(changes.coalesce(1), "customer_id", cols, 250))
    assert a == b == c
