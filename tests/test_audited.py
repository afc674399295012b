from pyspark.sql import functions as F

from tessera.plans import quality as Q
from tessera.streaming import audited as A


def _counts(audit):
    return {r.batch: (r.records_read, r.records_passed, r.records_rejected) for r in audit.collect()}


def _saved(spark, saved):
    rows = spark.read.parquet(f"{saved}/rows").groupBy("batch").agg(
        F.count("*").alias("n"), F.count_if(F.expr("validation_status = 'PASS'")).alias("passed"))
    return {r.batch: (r.n, r.passed, r.n - r.passed) for r in rows.collect()}


def test_audit_equals_the_saved_rows_across_restarts_and_a_lost_report(spark, sf, scratch, monkeypatch):
    customers = spark.read.parquet(f"{sf}/customers.parquet").select(*Q.CUSTOMER_COLUMNS)
    rules = spark.read.parquet(f"{sf}/validation_rules.parquet")
    incoming, saved = f"{scratch}/incoming", f"{scratch}/saved"

    def run(part):
        if part is not None:
            customers.where(F.pmod("customer_id", F.lit(3)) == part).coalesce(1).write.parquet(f"{incoming}/part={part}")
        stream = spark.readStream.schema(customers.schema).option("recursiveFileLookup", "true").parquet(incoming)
        return A.validate_arrivals(stream, rules, "customers", saved)

    assert _counts(run(0)) == _saved(spark, saved)
    with monkeypatch.context() as lost:
        lost.setattr(A.TriggerAudit, "onQueryProgress", lambda *_: None)
        assert _counts(run(1)) == _saved(spark, saved)
    audit = run(2)
    assert _counts(audit) == _saved(spark, saved)
    assert [r.status for r in audit.orderBy("batch").collect()] == ["COMPLETED", "RECOUNTED", "COMPLETED"]
    assert _counts(run(None)) == _counts(audit)      # nothing new, no new row
    assert sum(c[0] for c in _counts(audit).values()) == customers.count()


def test_audit_of_all_tables_agrees_with_the_batch_validation(spark, sf):
    want = {}
    for r in Q.validation_failure_summary(spark, sf).collect():
        total, passed = want.get(r.source_table, (0, 0))
        want[r.source_table] = (total + r.row_count, passed + r.row_count * (r.validation_status == "PASS"))
    for _ in range(2):
        audit = A.streaming_validation_audit(spark, sf).collect()
        assert {r.source_table: (r.records_read, r.records_passed) for r in audit} == want
