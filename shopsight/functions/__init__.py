"""Column expressions shared by the operators."""

from shopsight.functions.exprs import (
    DAY_MICROS, bround2, days_between, exact_sum, money, numeric_text, parse_sale_time,
    plain_number, ts_ntz, require_columns,
)
