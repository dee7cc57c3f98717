"""Data-quality checks, fused into as few table scans as possible.

A check is a set of aggregate expressions over one table plus the columns
that turn those aggregates into the seven result fields. Checks on the same
table are evaluated by **one** aggregation (one scan), and the single wide
row is turned into one row per check with ``inline``. A lone check is a suite
of one. Nothing is collected: every result is a lazy DataFrame.

Missing values follow one rule per check: completeness counts nulls (and NaN
in float columns) as missing; uniqueness counts every null as a duplicate;
range checks let nulls pass; referential checks count null keys as orphans.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from storewise.functions.expressions import iso_date, safe_ratio
from storewise.schemas import CHECK_RESULT

RESULT_COLUMNS = CHECK_RESULT.fieldNames()
SUITE_COLUMNS = ["check_seq", *RESULT_COLUMNS]
COLUMN_NOT_FOUND = "column not found"

_ids = itertools.count()


def _fresh(prefix: str) -> str:
    return f"_{prefix}{next(_ids)}"


@dataclass
class Check:
    """One check: aggregates over its table and how they become a result row.

    ``metrics`` maps unique aliases to aggregate expressions; ``result`` maps
    a column accessor for those aliases to the result-field columns.
    ``prepare`` may add helper columns (for example a join flag) first.
    Checks that judge single rows say which ones fail in ``failing``.
    """

    name: str
    table_name: str
    metrics: dict[str, Column]
    result: Callable[[Callable[[str], Column]], dict[str, Column]]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    scan_free: bool = False
    failing: Column | None = None


def py_number(v) -> str:
    """Print a bound or threshold the way Python prints the given value."""
    return repr(v) if isinstance(v, float) else str(v)


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if _is_float(df, column):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rate(failed: Column, checked: Column) -> Column:
    return safe_ratio(failed, checked, 0.0)


def _not_found(column: str, check_name: str, table_name: str) -> Check:
    rows = _fresh("n")
    return Check(
        name=check_name,
        table_name=table_name,
        metrics={rows: F.count(F.lit(1))},
        result=lambda m: {
            "passed": F.lit(False),
            "records_checked": m(rows),
            "records_failed": F.lit(0).cast("long"),
            "failure_rate": F.lit(0.0),
            "details": F.lit(COLUMN_NOT_FOUND),
        },
    )


def completeness(df: DataFrame, column: str, table_name: str = "unknown", threshold: float = 0.95) -> Check:
    """Share of present values must reach ``threshold`` (``>=``, in double)."""
    name = f"completeness({column})"
    if column not in df.columns:
        return _not_found(column, name, table_name)
    rows, missing = _fresh("n"), _fresh("m")

    def result(m):
        rate = _rate(m(missing), m(rows))
        score = F.when(m(rows) > 0, F.lit(1.0) - rate).otherwise(F.lit(0.0))
        # format_number rounds by the exact binary value, ties to even.
        return {
            "passed": score >= F.lit(float(threshold)),
            "records_checked": m(rows),
            "records_failed": m(missing),
            "failure_rate": rate,
            "details": F.concat(
                F.lit("completeness="), F.format_number(score, 3), F.lit(f", threshold={py_number(threshold)}")
            ),
        }

    absent = _missing(df, column)
    return Check(name, table_name, {rows: F.count(F.lit(1)), missing: F.count_if(absent)}, result, failing=absent)


def uniqueness(df: DataFrame, column: str, table_name: str = "unknown") -> Check:
    """Rows minus distinct non-null values; every null counts as a duplicate. Exact."""
    name = f"uniqueness({column})"
    if column not in df.columns:
        return _not_found(column, name, table_name)
    rows, distinct = _fresh("n"), _fresh("d")

    def result(m):
        failed = m(rows) - m(distinct)
        return {
            "passed": failed == 0,
            "records_checked": m(rows),
            "records_failed": failed,
            "failure_rate": _rate(failed, m(rows)),
            "details": F.concat(failed.cast("string"), F.lit(" duplicate values found")),
        }

    return Check(name, table_name, {rows: F.count(F.lit(1)), distinct: F.count_distinct(F.col(column))}, result)


def value_range(
    df: DataFrame,
    column: str,
    min_val: float | int | None = None,
    max_val: float | int | None = None,
    table_name: str = "unknown",
) -> Check:
    """Values outside inclusive bounds fail; nulls and NaN pass but are counted as checked."""
    name = f"value_range({column})"
    if column not in df.columns:
        return _not_found(column, name, table_name)
    c = F.col(column)
    if _is_float(df, column):
        c = F.nanvl(c, F.lit(None).cast("double"))
    outside = F.lit(False)
    if min_val is not None:
        outside = outside | (c < F.lit(min_val))
    if max_val is not None:
        outside = outside | (c > F.lit(max_val))
    if min_val is not None and max_val is not None:
        tail = f"range=[{py_number(min_val)}, {py_number(max_val)}]"
    elif min_val is not None:
        tail = f"min={py_number(min_val)}"
    elif max_val is not None:
        tail = f"max={py_number(max_val)}"
    else:
        tail = "no bounds specified"
    rows, failed = _fresh("n"), _fresh("f")
    outside = F.coalesce(outside, F.lit(False))

    def result(m):
        return {
            "passed": m(failed) == 0,
            "records_checked": m(rows),
            "records_failed": m(failed),
            "failure_rate": _rate(m(failed), m(rows)),
            "details": F.concat(m(failed).cast("string"), F.lit(f" out-of-range values; {tail}")),
        }

    return Check(name, table_name, {rows: F.count(F.lit(1)), failed: F.count_if(outside)}, result, failing=outside)


def referential_integrity(
    df: DataFrame, column: str, reference: DataFrame | None, reference_column: str | None, table_name: str = "unknown"
) -> Check:
    """Child rows whose key is null or matches no non-null parent key; without a parent, the column isn't found.

    The child is left-joined to the parent's distinct keys, so child rows are
    neither dropped nor multiplied and each orphan row counts once.
    """
    name = f"referential_integrity({column})"
    if column not in df.columns or reference is None or reference_column not in reference.columns:
        return _not_found(column, name, table_name)
    flag = _fresh("ref")
    keys = reference.select(F.col(reference_column).alias(flag)).where(F.col(flag).isNotNull()).distinct()

    def prepare(child: DataFrame) -> DataFrame:
        return child.join(keys, child[column] == keys[flag], "left")

    rows, orphans = _fresh("n"), _fresh("o")

    def result(m):
        return {
            "passed": m(orphans) == 0,
            "records_checked": m(rows),
            "records_failed": m(orphans),
            "failure_rate": _rate(m(orphans), m(rows)),
            "details": F.concat(m(orphans).cast("string"), F.lit(" orphan records (not in reference)")),
        }

    orphan = F.col(flag).isNull()
    return Check(
        name,
        table_name,
        {rows: F.count(F.lit(1)), orphans: F.count_if(orphan)},
        result,
        prepare=prepare,
        failing=orphan,
    )


def schema(df: DataFrame, expected_columns: Sequence[str], table_name: str = "unknown") -> Check:
    """Expected column names absent from the table (case-sensitive); reads no rows."""
    expected = sorted(set(expected_columns))
    absent = sorted(set(expected) - set(df.columns))
    checked, failed = len(expected), len(absent)
    rate = failed / checked if checked else 0.0
    if absent:
        details = "missing columns: [" + ", ".join(f"'{c}'" for c in absent) + "]"
    else:
        details = "all columns present"
    return Check(
        "schema_check",
        table_name,
        {},
        lambda m: {
            "passed": F.lit(failed == 0),
            "records_checked": F.lit(checked).cast("long"),
            "records_failed": F.lit(failed).cast("long"),
            "failure_rate": F.lit(float(rate)),
            "details": F.lit(details),
        },
        scan_free=True,
    )


def freshness(
    df: DataFrame,
    date_column: str,
    max_age_days: int = 7,
    reference_date: datetime | str | None = None,
    table_name: str = "unknown",
) -> Check:
    """Newest date at most ``max_age_days`` whole days before the as-of time.

    Text columns count only exact ``yyyy-MM-dd`` days (at 00:00); date and
    timestamp columns count every non-null value. The as-of time defaults to
    the current time in the session time zone.
    """
    name = f"freshness({date_column})"
    if date_column not in df.columns:
        return _not_found(date_column, name, table_name)
    dtype = df.schema[date_column].dataType.simpleString()
    c = F.col(date_column)
    ts = iso_date(c).cast("timestamp_ntz") if dtype == "string" else c.cast("timestamp_ntz")
    if reference_date is None:
        as_of = F.localtimestamp()
    else:
        as_of = F.lit(str(reference_date)).cast("timestamp_ntz")
    rows, newest = _fresh("n"), _fresh("t")

    def result(m):
        micros = F.timestamp_diff("MICROSECOND", m(newest), as_of)
        age = F.floor(micros / F.lit(86_400_000_000)).cast("long")
        stale = F.coalesce(age > max_age_days, F.lit(False))
        return {
            "passed": F.coalesce(age <= max_age_days, F.lit(False)),
            "records_checked": m(rows),
            "records_failed": stale.cast("long"),
            "failure_rate": stale.cast("double"),
            "details": F.when(
                m(newest).isNull(), F.lit(f"most_recent=none, age=none, max={max_age_days}d")
            ).otherwise(
                F.concat(
                    F.lit("most_recent="),
                    F.date_format(m(newest), "yyyy-MM-dd"),
                    F.lit(", age="),
                    age.cast("string"),
                    F.lit(f"d, max={max_age_days}d"),
                )
            ),
        }

    return Check(name, table_name, {rows: F.count(F.lit(1)), newest: F.max(ts)}, result)


def run_checks(
    df: DataFrame, checks: Sequence[Check], first_seq: int = 1, seqs: Sequence[int] | None = None
) -> DataFrame:
    """Evaluate checks on one table with one aggregation; one row per check.

    The row order is given by ``check_seq``: ``first_seq`` onward, or the
    explicit ``seqs``, which may be any longs.
    """
    prepared = prepare_rows(df, checks)
    metrics = {alias: expr for chk in checks for alias, expr in chk.metrics.items()}
    if metrics:
        wide = prepared.agg(*[expr.alias(alias) for alias, expr in metrics.items()])
    else:
        wide = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    numbers, kind = (range(first_seq, first_seq + len(checks)), "int") if seqs is None else (seqs, "long")
    return result_rows(wide, checks, numbers, kind)


def verdicts(df: DataFrame, checks: Sequence[Check]) -> list[bool]:
    """Whether each check passes, from one aggregation; one row reaches the driver."""
    metrics = {alias: expr for chk in checks for alias, expr in chk.metrics.items()}
    wide = prepare_rows(df, checks).agg(F.count("*"), *[expr.alias(alias) for alias, expr in metrics.items()])
    return list(wide.select(*[chk.result(F.col)["passed"].alias(f"_{i}") for i, chk in enumerate(checks)]).first())


def prepare_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``df`` with the helper columns that its checks need."""
    for chk in checks:
        if chk.prepare is not None:
            df = chk.prepare(df)
    return df


def result_rows(wide: DataFrame, checks: Sequence[Check], numbers: Sequence[int], kind: str = "int", keys: Sequence[str] = ()) -> DataFrame:
    """One row per check for each row of ``wide``, which holds the checks' metrics and, if grouped, ``keys``."""
    structs = []
    for seq, chk in zip(numbers, checks):
        fields = chk.result(F.col)
        structs.append(
            F.struct(
                F.lit(seq).cast(kind).alias("check_seq"),
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.table_name).alias("table_name"),
                fields["passed"].cast("boolean").alias("passed"),
                fields["records_checked"].cast("long").alias("records_checked"),
                fields["records_failed"].cast("long").alias("records_failed"),
                fields["failure_rate"].cast("double").alias("failure_rate"),
                fields["details"].cast("string").alias("details"),
            )
        )
    return wide.select(*keys, F.inline(F.array(*structs)))


def run_single(df: DataFrame, chk: Check) -> DataFrame:
    """One check as a one-row result with the seven result fields."""
    return run_checks(df, [chk]).select(*RESULT_COLUMNS)


def check_completeness(df, column, table_name="unknown", threshold=0.95) -> DataFrame:
    return run_single(df, completeness(df, column, table_name, threshold))


def check_uniqueness(df, column, table_name="unknown") -> DataFrame:
    return run_single(df, uniqueness(df, column, table_name))


def check_value_range(df, column, min_val=None, max_val=None, table_name="unknown") -> DataFrame:
    return run_single(df, value_range(df, column, min_val, max_val, table_name))


def check_referential_integrity(df, column, reference_df, reference_column, table_name="unknown") -> DataFrame:
    return run_single(df, referential_integrity(df, column, reference_df, reference_column, table_name))


def check_schema(df, expected_columns, table_name="unknown") -> DataFrame:
    return run_single(df, schema(df, expected_columns, table_name))


def check_freshness(df, date_column, max_age_days=7, reference_date=None, table_name="unknown") -> DataFrame:
    return run_single(df, freshness(df, date_column, max_age_days, reference_date, table_name))


# Standard suites ------------------------------------------------------------

ORDER_SCHEMA_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "category",
    "unit_price",
    "quantity",
    "status",
    "shipping_city",
)
ORDER_COMPLETENESS_COLUMNS = ("order_id", "customer_id", "order_date", "category")
PRODUCT_SCHEMA_COLUMNS = ("product_id", "product_name", "category", "brand", "base_price", "is_active")


def order_checks(orders: DataFrame, table_name: str = "orders") -> list[Check]:
    """The eight standard order checks, in report order."""
    return [
        schema(orders, ORDER_SCHEMA_COLUMNS, table_name),
        *[completeness(orders, c, table_name, 0.95) for c in ORDER_COMPLETENESS_COLUMNS],
        uniqueness(orders, "order_id", table_name),
        value_range(orders, "unit_price", min_val=0, table_name=table_name),
        value_range(orders, "quantity", min_val=1, max_val=100, table_name=table_name),
    ]


def order_suite(orders: DataFrame, table_name: str = "orders") -> DataFrame:
    """The standard order suite on one table: one scan, eight rows."""
    return run_checks(orders, order_checks(orders, table_name))


def warehouse_suite(products: DataFrame, suppliers: DataFrame, inventory: DataFrame) -> DataFrame:
    """The nine standard warehouse checks: one aggregation per table, stacked in order."""
    p = run_checks(
        products,
        [
            schema(products, PRODUCT_SCHEMA_COLUMNS, "dim_products"),
            uniqueness(products, "product_id", "dim_products"),
            completeness(products, "product_name", "dim_products", 0.95),
            value_range(products, "base_price", min_val=0, table_name="dim_products"),
        ],
        first_seq=1,
    )
    s = run_checks(
        suppliers,
        [
            uniqueness(suppliers, "supplier_id", "dim_suppliers"),
            value_range(suppliers, "reliability_score", min_val=0, max_val=1, table_name="dim_suppliers"),
        ],
        first_seq=5,
    )
    f = run_checks(
        inventory,
        [
            referential_integrity(inventory, "product_id", products, "product_id", "fact_inventory"),
            referential_integrity(inventory, "supplier_id", suppliers, "supplier_id", "fact_inventory"),
            value_range(inventory, "stock_quantity", min_val=0, table_name="fact_inventory"),
        ],
        first_seq=7,
    )
    return p.unionByName(s).unionByName(f)


def with_report(results: DataFrame, report: str) -> DataFrame:
    return results.select(F.lit(report).alias("report"), *SUITE_COLUMNS)


def report_totals(results: DataFrame) -> DataFrame:
    """Checks run, passed and failed, and pass rate, per report."""
    return results.groupBy("report").agg(
        F.count("*").alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    ).withColumn("pass_rate", safe_ratio(F.col("passed_checks"), F.col("total_checks"), 0.0))


def report_lines(results: DataFrame) -> DataFrame:
    """One readable PASS/FAIL line per check."""
    line = F.concat(
        F.when(F.col("passed"), F.lit("[PASS] ")).otherwise(F.lit("[FAIL] ")),
        F.col("check_name"),
        F.lit(" on '"),
        F.col("table_name"),
        F.lit("': "),
        F.col("records_failed").cast("string"),
        F.lit("/"),
        F.col("records_checked").cast("string"),
        F.lit(" failed ("),
        F.format_number(F.col("failure_rate") * 100, 2),
        F.lit("%) — "),
        F.col("details"),
    )
    return results.select("check_seq", line.alias("line"))
