"""Rules stored as rows, compiled to Column expressions.

Mapping rules (source column, target column, transformation) and validation
rules (column, rule type, fail code) are small tables. They are collected on
the driver, compiled into one projection, and applied to the data in a single
shuffle-free pass. Adding a rule row adds a column or a check with no code
change.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PASS = "PASS"

# Column transformations a mapping rule may name.
TRANSFORMATIONS: dict[str, Callable[[Column], Column]] = {
    "UPPER": F.upper,
    "TRIM": F.trim,  # U+0020 spaces only; tabs stay
    "NONE": lambda c: c,
}

# Checks a validation rule may name: each returns a "fails" predicate.
# FORMAT_EMAIL only asks for an '@'; NULL does not fail it (NULL predicate).
CHECKS: dict[str, Callable[[Column], Column]] = {
    "NOT_NULL": lambda c: c.isNull(),
    "FORMAT_EMAIL": lambda c: ~c.contains("@"),
}


def _lower_keys(row: Row) -> dict:
    return {k.lower(): v for k, v in row.asDict().items()}


def active_rules(rules: DataFrame, table: str, order_by: str) -> list[dict]:
    """Collect the active rule rows of ``table`` in ``order_by`` order.

    ``is_active`` NULL counts as inactive; table names compare ignoring case.
    Rule tables are small, fixed configuration, so collecting them is bounded.
    """
    lowered = rules.toDF(*[c.lower() for c in rules.columns])
    picked = lowered.where(
        F.coalesce(F.col("is_active"), F.lit(False))
        & (F.lower(F.col("source_table")) == table.lower())
    ).orderBy(order_by)
    return [_lower_keys(r) for r in picked.collect()]


def _resolve(name: str, columns: Iterable[str]) -> str | None:
    for c in columns:
        if c.lower() == name.lower():
            return c
    return None


def apply_mappings(df: DataFrame, rules: list[dict],
                   transformations: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Apply mapping rules one after another as a single projection.

    Each rule sets ``target_column`` to a transformation of ``source_column``.
    Both names resolve ignoring case against the current columns, which
    include earlier targets, so a later rule can read an earlier rule's
    output. An existing target is replaced in place and takes the rule's
    spelling; a new target is appended. Unknown transformations and unknown
    source columns are skipped with a warning.
    """
    funcs = transformations or TRANSFORMATIONS
    names: list[str] = list(df.columns)
    exprs: dict[str, Column] = {c: F.col(c) for c in names}
    for rule in rules:
        fn = funcs.get(rule["transformation"])
        if fn is None:
            log.warning("skipping mapping rule %s: unknown transformation %r",
                        rule.get("config_id"), rule["transformation"])
            continue
        source = _resolve(rule["source_column"], names)
        if source is None:
            log.warning("skipping mapping rule %s: no column %r",
                        rule.get("config_id"), rule["source_column"])
            continue
        target = rule["target_column"]
        value = fn(exprs[source])
        existing = _resolve(target, names)
        if existing is None:
            names.append(target)
        else:
            names[names.index(existing)] = target
            del exprs[existing]
        exprs[target] = value
    return df.select(*[exprs[n].alias(n) for n in names])


def status_column(columns: list[str], rules: list[dict],
                  checks: dict[str, Callable[[Column], Column]] | None = None) -> Column:
    """The fail code of the first failing rule, else ``PASS``.

    Rules run in the given order; unknown rule types and unknown columns are
    skipped with a warning. With no usable rule every row passes. A rule
    without a fail code, or with the code ``PASS``, would hide failures, so it
    is refused.
    """
    known = checks or CHECKS
    status: Column | None = None
    for rule in rules:
        check = known.get(rule["rule_type"])
        if check is None:
            log.warning("skipping validation rule %s: unknown type %r",
                        rule.get("rule_id"), rule["rule_type"])
            continue
        column = _resolve(rule["column_name"], columns)
        if column is None:
            log.warning("skipping validation rule %s: no column %r",
                        rule.get("rule_id"), rule["column_name"])
            continue
        code = rule["fail_code"]
        if code is None or code == PASS:
            raise ValueError(f"validation rule {rule.get('rule_id')} has no usable fail code: {code!r}")
        fails = check(F.col(column))
        status = F.when(fails, F.lit(code)) if status is None else status.when(fails, F.lit(code))
    return F.lit(PASS) if status is None else status.otherwise(F.lit(PASS))


def validate(df: DataFrame, rules: list[dict]) -> DataFrame:
    """``df`` plus ``validation_status``."""
    return df.withColumn("validation_status", status_column(df.columns, rules))


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) halves of a validated frame."""
    is_pass = F.col("validation_status") == PASS
    return validated.where(is_pass), validated.where(~is_pass)
