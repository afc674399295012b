import datetime

import pytest
from pyspark.sql import functions as F

from tessera.operators import parts
from tessera.operators import rules as R
from tessera.plans import customers as C
from tessera.plans import quality as Q
from tests.compare import rows_of, same_rows

@pytest.mark.parametrize("which", ["sf", "odd"])
def test_customer_validation_with_given_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    same_rows(Q.customer_validation(spark, folder), folder, Q.CUSTOMER_VALIDATION_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quarantine_partitions_input(spark, request, which):
    folder = request.getfixturevalue(which)
    rejected = Q.customer_quarantine(spark, folder)
    assert rows_of(rejected) == rows_of(
        Q.customer_validation(spark, folder).where(F.col("validation_status") != "PASS"))


def test_audit_run_counts_match_rejects(spark, sf, scratch):
    from tessera.sources.tables import read_table, read_version
    customers = read_table(spark, sf, "customers").select(*Q.CUSTOMER_COLUMNS)
    rules = read_table(spark, sf, "validation_rules")
    audit = f"{scratch}/audit"
    first = Q.audit_validation_run(spark, customers, rules, "customers",
                                   f"{scratch}/rejects", audit).collect()[0]
    second = Q.audit_validation_run(spark, customers, rules, "customers",
                                    f"{scratch}/rejects", audit).collect()[0]
    saved = read_version(spark, f"{scratch}/rejects", customers.schema).count()
    assert first.records_read == customers.count()
    assert first.records_read == first.records_passed + first.records_rejected
    assert first.records_rejected == saved
    assert second.run_id == first.run_id + 1
    assert spark.read.parquet(audit).count() == 2


def test_audit_run_on_empty_input_appends_zero_row(spark, sf, scratch):
    from tessera.sources.tables import read_table
    customers = read_table(spark, sf, "customers").select(*Q.CUSTOMER_COLUMNS).limit(0)
    rules = read_table(spark, sf, "validation_rules")
    row = Q.audit_validation_run(spark, customers, rules, "customers",
                                 f"{scratch}/rejects", f"{scratch}/audit").collect()[0]
    assert (row.records_read, row.records_passed, row.records_rejected) == (0, 0, 0)
    assert row.status == "COMPLETED"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_email_validation_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    same_rows(Q.email_validation_summary(spark, folder), folder, Q.EMAIL_VALIDATION_SUMMARY_SQL)


def _rules(spark, rows):
    return spark.createDataFrame(
        rows, "rule_id bigint, source_table string, column_name string, rule_type string, "
              "fail_code string, is_active boolean")


def _people(spark):
    # Made-up customers for the test.
    return spark.createDataFrame(
        [(1, "Ada", "a@x"), (2, None, None), (3, "Cy", "no-at"), (4, "Di", ""), (5, "Ed", "  e@x ")],
        "customer_id bigint, first_name string, email string")


def test_first_failing_rule_wins_and_null_passes_format_check(spark):
    rules = _rules(spark, [(2, "CUSTOMERS", "EMAIL", "FORMAT_EMAIL", "SHAPE", True),
                           (1, "customers", "email", "NOT_NULL", "MISSING", True),
                           (3, "customers", "first_name", "MAX_LENGTH", "LONG", True),
                           (4, "customers", "first_name", "NOT_NULL", "NO_NAME", None)])
    out = Q.validate_table(_people(spark), rules, "customers")
    got = {r.customer_id: r.validation_status for r in out.collect()}
    assert got == {1: "PASS", 2: "MISSING", 3: "SHAPE", 4: "SHAPE", 5: "PASS"}


def test_no_usable_rule_passes_everything(spark):
    rules = _rules(spark, [(1, "customers", "email", "NOT_NULL", "MISSING", False)])
    out = Q.validate_table(_people(spark), rules, "customers")
    assert {r.validation_status for r in out.collect()} == {"PASS"}


def test_rule_without_fail_code_is_refused(spark):
    rules = _rules(spark, [(1, "customers", "email", "NOT_NULL", None, True)])
    with pytest.raises(ValueError):
        Q.validate_table(_people(spark), rules, "customers")


def _config(spark, rows):
    return spark.createDataFrame(
        rows, "config_id bigint, source_table string, source_column string, target_column string, "
              "transformation string, is_active boolean")


def test_mapping_chain_replace_in_place_and_unicode_upper(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([(1, "straße", "\t pad ", None)],
                               "id bigint, name string, email string, signup_date date")
    config = _config(spark, [
        (1, "t", "name", "NAME_STD", "UPPER", True),
        (2, "t", "NAME_STD", "NAME_STD", "TRIM", True),
        (3, "t", "email", "EMAIL_STD", "TRIM", True),
        (4, "t", "signup_date", "SIGNUP_DATE", "NONE", True),
        (5, "t", "name", "NAME_LOWER", "LOWER", True),
        (6, "t", "name", "IGNORED", "UPPER", None),
        (7, "other", "name", "OTHER", "UPPER", True),
    ])
    out = R.apply_mappings(df, R.active_rules(config, "T", "config_id"))
    assert out.columns == ["id", "name", "email", "SIGNUP_DATE", "NAME_STD", "EMAIL_STD"]
    row = out.collect()[0]
    assert row.NAME_STD == "STRASSE"
    assert row.EMAIL_STD == "\t pad"
    assert row.SIGNUP_DATE is None


def test_customer_mapping_columns(spark, sf):
    out = Q.customer_config_mapping(spark, sf)
    assert out.columns == ["customer_id", "first_name", "last_name", "email", "SIGNUP_DATE",
                           "FIRST_NAME_STD", "LAST_NAME_STD", "EMAIL_STD", "EMAIL_CAPS"]
    want = spark.read.parquet(f"{sf}/customers.parquet").select(
        "customer_id", "first_name", "last_name", "email", "signup_date",
        F.upper("first_name"), F.upper("last_name"), F.trim("email"), F.upper("email"))
    assert rows_of(out) == rows_of(want)


def test_product_mapping_reads_earlier_output(spark, sf):
    out = Q.product_config_mapping(spark, sf)
    assert out.columns == ["product_id", "product_name", "category", "unit_price",
                           "PRODUCT_NAME_STD", "CATEGORY_STD"]
    want = spark.read.parquet(f"{sf}/products.parquet").select(
        "product_id", "product_name", "category", "unit_price",
        F.trim("product_name"), F.trim(F.upper("category")))
    assert rows_of(out) == rows_of(want)


def test_order_mapping(spark, sf):
    out = Q.order_config_mapping(spark, sf)
    assert out.columns == ["order_id", "customer_id", "order_date", "status", "STATUS_STD"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_validation_failure_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    same_rows(Q.validation_failure_summary(spark, folder), folder, Q.VALIDATION_FAILURE_SUMMARY_SQL)


SIMPLE = [
    (Q.customer_column_profile, Q.CUSTOMER_COLUMN_PROFILE_SQL),
    (Q.customer_schema_conformance, Q.CUSTOMER_SCHEMA_CONFORMANCE_SQL),
    (Q.customer_quarantine, Q.CUSTOMER_QUARANTINE_SQL),
    (Q.product_validation, Q.PRODUCT_VALIDATION_SQL),
    (Q.order_validation, Q.ORDER_VALIDATION_SQL),
    (C.duplicate_customer_emails, C.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (C.email_domain_profile, C.EMAIL_DOMAIN_PROFILE_SQL),
    (C.key_violations, C.KEY_VIOLATIONS_SQL),
    (C.approx_top_products, C.APPROX_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", SIMPLE, ids=[q.__name__ for q, _ in SIMPLE])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("query,sql,rel,absolute", [
    (C.approx_distinct_emails_by_domain, C.APPROX_DISTINCT_EMAILS_BY_DOMAIN_SQL, 0.05, 2),
    (C.approx_monthly_active_customers, C.APPROX_MONTHLY_ACTIVE_CUSTOMERS_SQL, 0.02, 2),
])
def test_estimates_within_allowed_error(spark, sf, query, sql, rel, absolute):
    from tests.compare import duckdb_rows
    got = {r[0]: r for r in query(spark, sf).collect()}
    want = {r[0]: r for r in duckdb_rows(sf, sql)}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1] == w[1]
        assert abs(g[2] - w[2]) <= max(rel * w[2], absolute), (k, g, w)


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent[r.customer_id] = r.customer_id
    groups = {}
    for r in rows:
        keys = []
        if r.email is not None and r.email.strip(" \t\r\n").lower():
            keys.append(("e", r.email.strip(" \t\r\n").lower()))
        if r.first_name is not None and r.last_name is not None and r.signup_date is not None:
            keys.append(("n", r.first_name.strip(" \t\r\n").lower(),
                         r.last_name.strip(" \t\r\n").lower(), r.signup_date))
        for k in keys:
            if k in groups:
                a, b = find(groups[k]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                groups[k] = r.customer_id
    comp = {c: find(c) for c in parent}
    members = {}
    for c, m in comp.items():
        members.setdefault(m, []).append(c)
    return {c: (min(members[m]), len(members[m])) for c, m in comp.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_identity_resolution_matches_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/customers.parquet").collect()
    want = _union_find(rows)
    got = {r.customer_id: (r.person_id, r.group_size)
           for r in C.customer_identity_resolution(spark, folder).collect()}
    assert got == want


def test_identity_chains_link_transitively(spark):
    # Made-up customers: 1-2 share an email, 2-3 share name and date, 3-4 share an email.
    d = datetime.date(2024, 1, 1)
    df = spark.createDataFrame([
        (4, "Zed", "Q", "z@x", None), (3, "Bo", "Li", " Z@X", d), (2, "bo ", "li", "a@x", d),
        (1, "Al", "Ng", "A@X\t", None), (5, None, "Li", None, d), (6, "x", "y", "", None)],
        "customer_id bigint, first_name string, last_name string, email string, signup_date date")
    got = {r.customer_id: (r.person_id, r.group_size) for r in C.identity_groups(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_stratified_sample_is_reproducible_and_sized(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = C.stratified_customer_sample(spark, folder)
    b = C.stratified_customer_sample(spark, folder)
    assert rows_of(a) == rows_of(b)
    sizes = {r[0]: r[1] for r in a.groupBy("stratum").count().collect()}
    totals = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/customers.parquet")
              .groupBy(F.year("signup_date")).count().collect()}
    for stratum, n in totals.items():
        expect = 0.01 * n
        assert abs(sizes.get(stratum, 0) - expect) <= 3 * expect ** 0.5 + 1, (stratum, n)


@pytest.mark.parametrize("query,sql", [(Q.product_config_mapping, Q.PRODUCT_CONFIG_MAPPING_SQL),
                                       (Q.order_config_mapping, Q.ORDER_CONFIG_MAPPING_SQL)])
def test_mapping_with_given_rules(spark, sf, query, sql):
    same_rows(query(spark, sf), sf, sql)


def test_mapping_skips_rule_without_transformation(spark, odd):
    # In the odd copy, the rule that trims CATEGORY_STD has no transformation.
    out = Q.product_config_mapping(spark, odd)
    want = spark.read.parquet(f"{odd}/products.parquet").select(
        "product_id", "product_name", "category", "unit_price",
        F.trim("product_name"), F.upper("category"))
    assert rows_of(out) == rows_of(want)


def test_audit_log_grows_over_runs(spark, sf):
    first, second = (Q.validation_audit_run(spark, sf).collect()[0].run_id for _ in range(2))
    assert second == first + 1


def test_audit_history_compares_runs_of_one_table(spark):
    stamp = datetime.datetime(2024, 1, 1)
    log = spark.createDataFrame([
        (1, stamp, "customers", 10, 8, 2, "COMPLETED"), (2, stamp, "products", 5, 5, 0, "COMPLETED"),
        (3, stamp, "customers", 12, None, 1, "FAILED"), (4, stamp, "customers", 12, 9, 3, None)],
        "run_id long, run_timestamp timestamp_ntz, source_table string, records_read long, "
        "records_passed long, records_rejected long, status string")
    got = {r[0]: tuple(r)[7:] for r in Q.audit_history(log).collect()}
    assert got == {1: (None,) * 4, 2: (None,) * 4, 3: (1, 2, None, -1), 4: (3, 0, None, 2)}


def test_key_values_are_counted_in_parts_that_follow_the_tables(spark, monkeypatch):
    # Made-up tables: customer 1 comes twice and has orders, customer 3 only has orders.
    monkeypatch.setattr(parts, "ROWS_PER_PART", 50)
    tables = {
        "customers": spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id int"),
        "products": spark.range(5).toDF("product_id"),
        "shop_orders": spark.range(100).selectExpr("id AS order_id", "IF(id < 90, 1, IF(id < 99, 3, NULL)) AS customer_id"),
        "order_items": spark.range(400).selectExpr("id AS order_item_id", "id div 4 + 1 AS order_id", "id % 5 AS product_id")}
    found = C.key_violations_of(tables)
    assert sorted(map(tuple, found.collect())) == [
        ("customers", "customer_id", 1, "DUPLICATE", 2), ("order_items", "order_id", 100, "ORPHAN", 4),
        ("shop_orders", "customer_id", 3, "ORPHAN", 9)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan and plan.count("REPARTITION_BY_NUM") >= 7
