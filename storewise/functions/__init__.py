"""Column expressions shared by the operators."""

from storewise.functions.expressions import (
    cents,
    iso_date,
    is_bad_date,
    mean_money,
    money_sum,
    nan_to_null,
    safe_ratio,
)
