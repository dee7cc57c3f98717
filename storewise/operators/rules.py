"""Quality rules held as rows: run them, list the values that break them, and draft them from good data.

A rules table is configuration of a few rows. It is read on Spark's driver to
build the plan; the tables that it names are then read once each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType, StructType

from storewise.operators import quality as dq
from storewise.schemas import CHECK_RESULT, DQ_RULES, FAILING_VALUES

DRAFTED = "drafted"
DRAFT_THRESHOLD = 0.95
#: Rows in which a repeated value proves at little cost that a column isn't unique.
TRIAL_ROWS = 10_000


def rule_check(rule: Row, table: DataFrame, tables: Mapping[str, DataFrame], as_of: str | None) -> dq.Check:
    """Turn one rule row into a check on its table."""
    kind, column, name = rule["check_type"], rule["column_name"], rule["table_name"]
    if kind == "schema":
        return dq.schema(table, list(rule["expected_columns"] or []), name)
    if kind == "completeness":
        return dq.completeness(table, column, name, rule["threshold"])
    if kind == "uniqueness":
        return dq.uniqueness(table, column, name)
    if kind == "value_range":
        return dq.value_range(table, column, rule["min_val"], rule["max_val"], name)
    if kind == "referential_integrity":
        return dq.referential_integrity(table, column, tables.get(rule["ref_table"]), rule["ref_column"], name)
    if kind == "freshness":
        return dq.freshness(table, column, rule["max_age_days"], as_of, name)
    raise ValueError(f"unknown check type {kind!r} in rule {rule['rule_id']}")


def named_tables(rules: Sequence[Row], read: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Every table that the rules check or refer to, by name."""
    names = {r["table_name"] for r in rules} | {r["ref_table"] for r in rules if r["ref_table"]}
    return {name: read(name) for name in sorted(names)}


def by_table(rules: Sequence[Row]) -> dict[str, list[Row]]:
    """The rules of each table, in the order of their ids."""
    found: dict[str, list[Row]] = {}
    for rule in sorted(rules, key=lambda r: (r["table_name"], r["rule_id"])):
        found.setdefault(rule["table_name"], []).append(rule)
    return found


def run_rules(spark: SparkSession, rules: Sequence[Row], tables: Mapping[str, DataFrame], as_of: str | None = None) -> DataFrame:
    """Evaluate every rule on its table, one row per rule; no rules give no rows.

    The checks on each table are fused into one aggregation, so each is scanned once.
    """
    if not rules:
        return spark.createDataFrame([], StructType([*DQ_RULES.fields[:2], *CHECK_RESULT.fields]))
    parts = []
    for name, mine in by_table(rules).items():
        checks = [rule_check(r, tables[name], tables, as_of) for r in mine]
        parts.append(dq.run_checks(tables[name], checks, seqs=[r["rule_id"] for r in mine]))
    suite = F.lit(None).cast("string")
    for r in rules:
        suite = F.when(F.col("check_seq") == r["rule_id"], F.lit(r["suite"])).otherwise(suite)
    return reduce(DataFrame.unionByName, parts).select(F.col("check_seq").alias("rule_id"), suite.alias("suite"), *dq.RESULT_COLUMNS)


# --- values behind failed rules ----------------------------------------------


def _typed_value(df: DataFrame, column: str) -> tuple[Column, Column, Column]:
    """A column's value as text, whole number or double, whichever keeps it exactly; the others are null."""
    kind, c = df.schema[column].dataType, F.col(column)
    no_text, no_long, no_double = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("double")
    if isinstance(kind, IntegralType):
        return no_text, c.cast("long"), no_double
    if isinstance(kind, NumericType):
        return no_text, no_long, c.cast("double")
    return c.cast("string"), no_long, no_double


def _counted_values(table: DataFrame, rules: Sequence[Row], tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Failed records per rule of one table and value, from one pass over it."""
    checks = [(r, rule_check(r, table, tables, None)) for r in rules]
    checks = [(r, c) for r, c in checks if r["column_name"] in table.columns and (c.failing is not None or r["check_type"] == "uniqueness")]
    if not checks:
        return None
    entries = []
    for place, (rule, check) in enumerate(checks):
        text, whole, double = _typed_value(table, rule["column_name"])
        # Whether a value is repeated shows only once all its rows are counted.
        listed = F.lit(True) if check.failing is None else check.failing
        entry = F.struct(F.lit(place).alias("place"), text.alias("text"), whole.alias("whole"), double.alias("double"))
        entries.append(F.when(listed, entry))
    rows = dq.prepare_rows(table, [c for _, c in checks])
    counted = rows.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull()))).groupBy("place", "text", "whole", "double").count()
    repeats = [place for place, (_, check) in enumerate(checks) if check.failing is None]
    held = F.coalesce("text", F.col("whole").cast("string"), F.col("double").cast("string")).isNotNull()
    spared = F.col("place").isin(repeats) & held
    named = F.array(*[F.struct(*[F.lit(r[f]).cast(DQ_RULES[f].dataType).alias(f) for f in FAILING_VALUES.names[:5]]) for r, _ in checks])
    number = F.coalesce("double", F.col("whole").cast("double"))
    failed = F.col("count") - spared.cast("long")
    return counted.select(
        named[F.col("place")].alias("rule"),
        F.col("text").alias("text_value"),
        # A missing value is null, however the column writes it.
        F.nanvl(number, F.lit(None).cast("double")).alias("number_value"),
        failed.alias("records_failed"),
    ).where("records_failed > 0").groupBy("rule", "text_value", "number_value").agg(F.sum("records_failed").alias("records_failed")).select(
        "rule.*", "text_value", "number_value", "records_failed"
    )


def failing_values(spark: SparkSession, rules: Sequence[Row], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each value that breaks a rule on a single column, with the number of records that it fails.

    Of a repeated value, one record is spared, as in the uniqueness check.
    Rules whose column or parent is missing have no rows, nor do schema and
    freshness rules. The counts of a rule add up to what its check reports.
    """
    parts = [_counted_values(tables[name], mine, tables) for name, mine in by_table(rules).items()]
    parts = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], FAILING_VALUES)


# --- drafting -----------------------------------------------------------------


def _maybe_unique(table: DataFrame) -> list[str]:
    """Columns without a repeated or missing value in the first rows; the others can't be unique."""
    trial = table.limit(TRIAL_ROWS)
    counts = trial.agg(F.count("*").alias("_rows"), *[F.count_distinct(c).alias(f"_{i}") for i, c in enumerate(table.columns)]).first()
    return [c for i, c in enumerate(table.columns) if counts[i + 1] == counts[0]]


def _bounds(table: DataFrame) -> dict[str, tuple[float, float]]:
    """Smallest and largest value of each numeric column that has one, NaN ignored."""
    numeric = [f for f in table.schema.fields if isinstance(f.dataType, NumericType)]
    if not numeric:
        return {}
    exprs = []
    for i, f in enumerate(numeric):
        c = F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        exprs += [F.min(c).cast("double").alias(f"_min{i}"), F.max(c).cast("double").alias(f"_max{i}")]
    found = table.agg(*exprs).first()
    return {f.name: (found[2 * i], found[2 * i + 1]) for i, f in enumerate(numeric) if found[2 * i] is not None}


def candidate_rules(tables: Mapping[str, DataFrame], references: Mapping[tuple[str, str], tuple[str, str]]) -> list[Row]:
    """Rules that may hold: columns, completeness, uniqueness, value bounds and, for ``references``, integrity.

    ``references`` maps a child table and column to its parent's.
    """
    rules: list[dict] = []
    for name, table in tables.items():
        rules.append({"table_name": name, "check_type": "schema", "expected_columns": table.columns})
        rules += [{"table_name": name, "check_type": "completeness", "column_name": c, "threshold": DRAFT_THRESHOLD} for c in table.columns]
        rules += [{"table_name": name, "check_type": "uniqueness", "column_name": c} for c in _maybe_unique(table)]
        for column, (low, high) in _bounds(table).items():
            rules.append({"table_name": name, "check_type": "value_range", "column_name": column, "min_val": low, "max_val": high})
    for (name, column), (parent, key) in references.items():
        rules.append({"table_name": name, "check_type": "referential_integrity", "column_name": column, "ref_table": parent, "ref_column": key})
    blank = dict.fromkeys(DQ_RULES.names)
    return [Row(**(blank | {"rule_id": i, "suite": DRAFTED} | rule)) for i, rule in enumerate(rules, 1)]


def draft_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], references: Mapping[tuple[str, str], tuple[str, str]]
) -> DataFrame:
    """The candidate rules that ``tables`` keep, in the layout of a rules table."""
    kept = []
    for name, mine in by_table(candidate_rules(tables, references)).items():
        passed = dq.verdicts(tables[name], [rule_check(r, tables[name], tables, None) for r in mine])
        kept += [r for r, holds in zip(mine, passed, strict=True) if holds]
    return spark.createDataFrame(kept, DQ_RULES)
