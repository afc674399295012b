import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import history as H
from tessera.plans import changefeed as CF
from tests.compare import rows_of, same_rows

QUERIES = [
    (CF.customers_as_of, CF.CUSTOMERS_AS_OF_SQL),
    (CF.customers_current_state, CF.CUSTOMERS_CURRENT_STATE_SQL),
    (CF.customers_branch, CF.CUSTOMERS_BRANCH_SQL),
    (CF.customer_changes_since, CF.CUSTOMER_CHANGES_SINCE_SQL),
    (CF.customer_net_changes, CF.CUSTOMER_NET_CHANGES_SQL),
    (CF.change_batch_summary, CF.CHANGE_BATCH_SUMMARY_SQL),
    (CF.customer_scd2_history, CF.CUSTOMER_SCD2_HISTORY_SQL),
    (CF.change_sequence_violations, CF.CHANGE_SEQUENCE_VIOLATIONS_SQL),
    (CF.order_status_update, CF.ORDER_STATUS_UPDATE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


def _changes(spark, rows):
    return spark.createDataFrame(
        [(k, f, "L", e, None, v, datetime.datetime(2024, 1, v), a, u) for k, f, e, v, a, u in rows],
        "customer_id bigint, first_name string, last_name string, email string, signup_date date, "
        "_version bigint, _changed_at timestamp_ntz, _action string, _is_update boolean")


def test_net_changes_applied_to_old_give_new(spark):
    # Made-up change feed: 1 updated, 2 deleted, 3 inserted, 4 updated back, 5 insert+delete.
    ch = _changes(spark, [
        (1, "a", "x", 1, "INSERT", False), (2, "b", "y", 1, "INSERT", False),
        (4, "d", "w", 1, "INSERT", False),
        (1, "a", "x", 2, "DELETE", True), (1, "a", "x2", 2, "INSERT", True),
        (2, "b", "y", 2, "DELETE", False), (3, "c", None, 3, "INSERT", False),
        (4, "d", "w", 2, "DELETE", True), (4, "d", "w2", 2, "INSERT", True),
        (4, "d", "w2", 3, "DELETE", True), (4, "d", "w", 3, "INSERT", True),
        (5, "e", "v", 2, "INSERT", False), (5, "e", "v", 3, "DELETE", False),
        (5, "e", "v", 3, "DELETE", False),
    ])
    cols = ["first_name", "last_name", "email", "signup_date"]
    old = H.state_as_of_version(ch, "customer_id", cols, 1).drop("_version")
    new = H.state_as_of_version(ch, "customer_id", cols, 3).drop("_version")
    net = H.net_changes(ch, "customer_id", cols, 1, 3)
    got = {(r.customer_id, r._action): r for r in net.collect()}
    assert set(got) == {(1, "DELETE"), (1, "INSERT"), (2, "DELETE"), (3, "INSERT")}
    assert got[(1, "INSERT")]._is_update and not got[(3, "INSERT")]._is_update
    deleted = net.where(F.col("_action") == "DELETE").select("customer_id", *cols)
    inserted = net.where(F.col("_action") == "INSERT").select("customer_id", *cols)
    applied = old.exceptAll(deleted).unionByName(inserted)
    assert rows_of(applied) == rows_of(new)


def test_as_of_is_empty_before_first_change(spark, sf):
    changes = spark.read.parquet(f"{sf}/customer_changes.parquet")
    assert CF.customers_as_of_time(changes, datetime.datetime(2000, 1, 1)).count() == 0


def test_as_of_offset_uses_injected_clock(spark, sf):
    changes = spark.read.parquet(f"{sf}/customer_changes.parquet")
    now = datetime.datetime(2025, 1, 2)
    a = CF.customers_as_of_offset(changes, now, 86400)
    b = CF.customers_as_of_time(changes, datetime.datetime(2025, 1, 1))
    assert rows_of(a) == rows_of(b)


def test_snapshot_merge_is_idempotent(spark, sf, scratch):
    changes = spark.read.parquet(f"{sf}/customer_changes.parquet")
    path = f"{scratch}/snap"
    early = changes.where(F.col("_version") <= 150)
    CF.merge_into_snapshot(spark, path, early)
    second = CF.merge_into_snapshot(spark, path, changes.where(F.col("_version") > 150))
    third = CF.merge_into_snapshot(spark, path, changes)
    assert rows_of(CF.snapshot_view(third)) == rows_of(CF.current_state(changes))
    assert rows_of(CF.snapshot_view(second)) == rows_of(CF.current_state(changes))


def test_branch_leaves_parent_unchanged(spark, sf):
    parent_before = rows_of(CF.customers_current_state(spark, sf))
    branch = CF.customers_branch(spark, sf)
    assert branch.where((F.col("customer_id") % 10 == 0) & F.col("email").isNotNull()).count() == 0
    assert rows_of(CF.customers_current_state(spark, sf)) == parent_before


def test_changes_since_latest_is_empty(spark, sf):
    assert CF.customer_changes_since(spark, sf, version=10**9).count() == 0


def test_every_kind_of_sequence_violation(spark):
    # Made-up change feed with one defect of each kind.
    ch = _changes(spark, [
        (1, "a", "x", 1, "DELETE", False),                                       # delete while absent
        (2, "b", "y", 1, "INSERT", False), (2, "b", "y", 2, "INSERT", False),    # insert while present
        (3, "c", "z", 1, "INSERT", False), (3, "c", "OLD", 2, "DELETE", False),  # stale image
        (4, "d", "w", 1, "INSERT", False), (4, "d", "w2", 2, "INSERT", True),    # unpaired half (+ insert present)
        (5, "e", None, 1, "INSERT", False), (5, "e", None, 2, "DELETE", True),
        (5, "e", "n", 2, "INSERT", True),                                        # clean update, NULL = NULL
        (6, "f", "v", 1, "INSERT", False), (6, "f", "v", 1, "INSERT", False),    # copy, counted once
    ])
    got = sorted((r.customer_id, r._version, r._action, r.violation)
                 for r in H.sequence_violations(ch, "customer_id",
                                                ["first_name", "last_name", "email", "signup_date"]).collect())
    assert got == [
        (1, 1, "DELETE", "DELETE_ABSENT"),
        (2, 2, "INSERT", "INSERT_PRESENT"),
        (3, 2, "DELETE", "STALE_IMAGE"),
        (4, 2, "INSERT", "INSERT_PRESENT"),
        (4, 2, "INSERT", "UNPAIRED_UPDATE"),
    ]


def test_validity_history_intervals(spark):
    # Made-up feed: insert, update, delete, insert again.
    ch = _changes(spark, [
        (7, "a", "x", 1, "INSERT", False),
        (7, "a", "x", 3, "DELETE", True), (7, "a", "y", 3, "INSERT", True),
        (7, "a", "y", 5, "DELETE", False), (7, "a", "z", 9, "INSERT", False),
    ])
    got = sorted((r.email, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
                 for r in H.validity_history(ch, "customer_id",
                                             ["first_name", "last_name", "email", "signup_date"]).collect())
    assert got == [("x", 1, 3, False), ("y", 3, 5, False), ("z", 9, None, True)]


def test_monthly_merges_build_on_each_other(spark, scratch):
    # Made-up customers: 1 is changed in February, 2 leaves, 3 comes and goes within a month.
    def row(key, name, version, month, action, update=False):
        return (key, name, None, None, None, version, datetime.datetime(2024, month, version), action, update)

    feed = [row(1, "Ada", 1, 1, "INSERT"), row(2, "Bo", 1, 1, "INSERT"), row(1, "Ada", 2, 2, "DELETE", True),
            row(1, "Eva", 2, 2, "INSERT", True), row(2, "Bo", 3, 2, "DELETE"), row(3, "Cy", 3, 2, "INSERT"),
            row(3, "Cy", 4, 2, "DELETE"), row(3, "Cy", 4, 2, "DELETE")]
    changes = spark.createDataFrame(feed, "customer_id long, first_name string, last_name string, email string, "
                                    "signup_date date, _version long, _changed_at timestamp_ntz, _action string, "
                                    "_is_update boolean")
    got = sorted(tuple(r) for r in CF.run_monthly_merges(spark, changes, f"{scratch}/s").collect())
    assert got == [(datetime.date(2024, 1, 1), 2, 0, 0, 2), (datetime.date(2024, 2, 1), 0, 1, 1, 1)]
