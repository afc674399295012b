"""Jobs over whole given tables against reference SQL."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, rows_of, same_rows
from tessera.operators import history
from tessera.plans import activity, customers, external, merges, orderstates, webshop
from tessera.session import kept_dir
from tessera.sources.catalog import database
from tessera.sources.tables import read_table
from tessera.streaming import netted
from tessera.streaming.sources import table_stream

JOBS = [(orderstates.order_backlog, orderstates.ORDER_BACKLOG_SQL),
        (orderstates.orders_at, orderstates.ORDERS_AT_SQL),
        (orderstates.order_feed_repair, orderstates.ORDER_FEED_REPAIR_SQL),
        (netted.customer_netted_change_log, netted.CUSTOMER_NETTED_CHANGE_LOG_SQL),
        (webshop.web_order_intake, webshop.WEB_ORDER_INTAKE_SQL),
        (external.external_locations_load, external.EXTERNAL_LOCATIONS_LOAD_SQL),
        (external.stage_task_profile, external.STAGE_TASK_PROFILE_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("size", ["sf", "odd"])
def test_job_equals_its_reference_sql(spark, request, size, job, sql):
    folder = request.getfixturevalue(size)
    same_rows(job(spark, folder), folder, sql)
    assert duckdb_rows(folder, sql)


def test_a_later_instant_needs_only_later_changes(spark, sf, scratch):
    changes = read_table(spark, sf, "order_changes")
    orderstates.save_month_states(changes.where("_changed_at < '2025-04-01'"), scratch)
    for instant in (datetime.datetime(2024, 3, 9), datetime.datetime(2025, 4, 17, 12), datetime.datetime(2027, 1, 1)):
        found = orderstates.state_at(changes, scratch, instant)
        want = history.state_as_of_time(changes, "order_id", orderstates.IMAGE, instant).drop("_version")
        assert rows_of(found) == rows_of(want)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ">= 2025-04-01" in plan and "= 2025-03-01)]" in plan     # filters of the two scans


def test_states_added_month_by_month_equal_those_of_one_pass(spark, sf, scratch):
    changes = read_table(spark, sf, "order_changes").dropDuplicates(["order_id", "_version", "_action"])
    orderstates.extend_month_states(changes.where("false"), f"{scratch}/grown")
    for until in ("2024-05-20", "2024-06-02", "2024-06-30", "2025-02-11", "2027-01-01"):
        orderstates.extend_month_states(changes.where(f"_changed_at < '{until}'"), f"{scratch}/grown")
    whole = orderstates.save_month_states(changes, f"{scratch}/whole")
    grown = orderstates.read_states(spark, f"{scratch}/grown", changes)
    assert rows_of(grown) == rows_of(whole.where("month < '2025-12-01'"))


def test_repairing_a_repaired_feed_restores_nothing(spark, sf, scratch):
    changes, orders = read_table(spark, sf, "order_changes"), read_table(spark, sf, "shop_orders")
    first = orderstates.repair_feed(changes, orders, f"{scratch}/1")
    again = orderstates.missing_halves(spark.read.parquet(f"{scratch}/1/order_changes"), orders)
    assert first.where("restored_from IS NOT NULL").count() > 0 and again.where("restored_from IS NOT NULL").count() == 0


def test_netted_log_does_not_depend_on_batches_or_order(spark, scratch):
    # Made-up customers that come, change, change back and go.
    rng, rows = random.Random(4), []
    for key in range(30):
        present, version = None, 0
        while (version := version + rng.randint(1, 60)) < 400:
            at = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=7 * version)
            new = rng.choice([None, "a", "b"])
            if present:
                rows.append((key, present, None, None, None, version, at, "DELETE", bool(new)))
            if new:
                rows.append((key, new, None, None, datetime.date(2024, 1, 2), version, at, "INSERT", bool(present)))
            present = new
    rows += rng.choices(rows, k=20)
    schema = ("customer_id long, first_name string, last_name string, email string, signup_date date, _version long, "
              "_changed_at timestamp_ntz, _action string, _is_update boolean")
    logs = []
    for size in (len(rows), 97):
        folder = f"{scratch}/{size}"
        for i in range(0, len(rows), size):
            spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
            log = netted.drain_netted(table_stream(spark, f"{folder}/feed"), f"{folder}/saved", 50)
        logs.append(rows_of(log))
        audit = spark.read.parquet(f"{folder}/saved/audit")
        last = audit.groupBy("month").max("records_read").agg({"max(records_read)": "sum"}).first()[0]
        assert last == sum(r[5] > 50 for r in rows)
        rows = rng.sample(rows, len(rows))
    assert logs[0] == logs[1] and logs[0]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/customer_changes.parquet")
    assert logs[0] == duckdb_rows_of_folder(f"{scratch}/customer_changes.parquet", netted.CUSTOMER_NETTED_CHANGE_LOG_SQL)


def test_a_late_change_nets_later_months_of_its_customer_anew(spark):
    # Made-up changes: customer 1 gets another name in March, and a late row says that it went in February.
    def changes(*rows):
        return netted.last_changes(spark.createDataFrame(
            [(key, name, None, None, None, version, datetime.datetime(2024, month, 5), action) for key, name, version, month, action in rows],
            "customer_id long, first_name string, last_name string, email string, signup_date date, _version long, "
            "_changed_at timestamp_ntz, _action string"), 50)

    earlier = changes((1, "a", 50, 1, "INSERT"), (1, "b", 70, 3, "INSERT"), (2, "c", 71, 3, "INSERT"))
    first = netted.net_revisions(earlier, earlier.limit(0))
    again = netted.net_revisions(changes((1, "a", 60, 2, "DELETE")), earlier)
    columns = ["customer_id", F.month("month"), "old_first_name", "new_first_name", "deleted", "inserted"]
    assert sorted(map(tuple, first.select(*columns).collect())) == [(1, 3, "a", "b", True, True), (2, 3, None, "c", False, True)]
    assert sorted(map(tuple, again.select(*columns).collect())) == [(1, 2, "a", None, True, False), (1, 3, None, "b", False, True)]


def duckdb_rows_of_folder(path, sql):
    return duckdb_rows(os.path.dirname(path), sql.replace("customer_changes", f"'{path}/*.parquet'"))


def test_entered_orders_are_found_by_name_and_entered_once(spark, sf):
    first = rows_of(webshop.web_order_intake(spark, sf))
    name = database(spark, sf)
    assert spark.table(f"{name}.web_order_items").count() == len(first)
    assert rows_of(webshop.web_order_intake(spark, sf)) == first
    assert spark.table(f"{name}.web_orders").where("status IS NULL").count() == 0
    audit = spark.read.parquet(f"{kept_dir(spark, sf)}/pipeline_audit_log").where("source_table = 'web_order_lines'").collect()
    assert all(r.records_read == r.records_passed + r.records_rejected and r.records_passed == len(first) for r in audit)


@pytest.mark.parametrize("size", ["sf", "odd"])
def test_merged_customers_keep_all_orders(spark, request, size, scratch):
    folder = request.getfixturevalue(size)
    people, orders = read_table(spark, folder, "customers"), read_table(spark, folder, "shop_orders")
    merged = merges.merge_customers(people, orders, scratch).collect()
    groups, placed = {}, {}
    for r in customers.customer_identity_resolution(spark, folder).collect():
        groups.setdefault(r.person_id, []).append(r.customer_id)
    for r in orders.collect():
        placed[r.customer_id] = placed.get(r.customer_id, 0) + 1
    rows = {r.customer_id: r for r in people.collect()}
    assert len(merged) == len(groups)
    for r in merged:
        ids = sorted(groups[r.customer_id])
        assert r.customer_id == ids[0] and r.merged_customers == len(ids)
        assert r.orders == sum(placed.get(i, 0) for i in ids)
        for column in merges.COLUMNS:
            assert r[column] == next((rows[i][column] for i in ids if rows[i][column] is not None), None)
    moved = spark.read.parquet(f"{scratch}/shop_orders")
    assert moved.columns == orders.columns and moved.count() == orders.count()
    owner = {i: p for p, ids in groups.items() for i in ids}
    assert {(r.order_id, r.customer_id) for r in moved.collect()} == {
        (r.order_id, owner.get(r.customer_id, r.customer_id)) for r in orders.collect()}


@pytest.mark.parametrize("size", ["sf", "odd"])
def test_trailing_customers_are_close_to_the_exact_count(spark, request, size):
    folder = request.getfixturevalue(size)
    exact = {r[0]: r[1:] for r in duckdb_rows(folder, """
        WITH o AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m, customer_id FROM shop_orders),
        months AS (SELECT DISTINCT m FROM o)
        SELECT months.m, count(DISTINCT customer_id) FILTER (o.m > months.m - INTERVAL 3 MONTH), count(DISTINCT customer_id)
        FROM months JOIN o ON o.m <= months.m AND o.m > months.m - INTERVAL 12 MONTH GROUP BY 1""")}
    rows = activity.trailing_active_customers(spark, folder).collect()
    assert {r.month for r in rows} == set(exact)
    for r in rows:
        for got, want in zip(r[1:], exact[r.month]):
            assert abs(got - want) <= max(2, 0.02 * want)


def test_jobs_take_empty_tables(spark, sf, scratch):
    for name in ("order_changes", "shop_orders", "customers", "products", "order_items", "web_order_lines", "external_files",
                 "customer_changes"):
        read_table(spark, sf, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job, _ in [*JOBS, (merges.customer_merge_run, ""), (activity.trailing_active_customers, "")]:
        assert job(spark, scratch).count() == 0, job.__name__
