"""Numeric expressions for missing values, exact monetary sums, parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column, quoted
from cohortlens.functions.text import matches_fully

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_CENTS_SPLIT_BASE = 1_000_000
# Below this total, the sum of the quotients (cents DIV _CENTS_SPLIT_BASE) fits in a bigint.
_MAX_MONEY = 9e22


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN, infinities and unparseable strings with null."""
    number = column(value).try_cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < math.inf, number)


def money_sum(col_name: str) -> Column:
    """Sum a column's finite values, each rounded half up to cents, as an exact decimal.

    Summing decimals is three times slower than summing bigints, but a single bigint sum of cents
    could overflow. Cents are therefore divided by `_CENTS_SPLIT_BASE`, and the quotients and
    remainders are summed separately. Amounts that could still overflow raise an error.
    """
    amount = f"try_cast({quoted(col_name)} AS DOUBLE)"

    def build_sum_sql(operator: str) -> str:
        return f"""CAST(sum(CASE
            WHEN abs({amount}) < 1e13 AND rint({amount} * 100) / 100 = {amount}
                THEN bigint(rint({amount} * 100)) {operator} {_CENTS_SPLIT_BASE}
            WHEN abs({amount}) < double('infinity')
                THEN bigint((CAST({amount} AS DECIMAL(30, 2)) * 100) {operator} {_CENTS_SPLIT_BASE})
        END) AS DECIMAL(19))"""

    exact_sum = F.expr(
        f"({build_sum_sql('DIV')} * {_CENTS_SPLIT_BASE} + {build_sum_sql('%')}) * 0.01"
    )
    overflow_error = F.raise_error(
        F.lit(f"the amounts in {col_name} are too large to be summed exactly")
    )
    return F.when(
        F.sum(F.abs(finite(col_name))) >= _MAX_MONEY, overflow_error
    ).otherwise(exact_sum)


def checked_bigint(col_name: str) -> Column:
    """Cast an integer-valued column to bigint, raising on overflow regardless of ANSI mode."""
    value = column(col_name)
    cast_value = column(col_name).try_cast("bigint")
    error_message = F.concat(
        F.lit(f"{col_name} exceeds the range of a bigint: "), value.cast("string")
    )
    return F.when(
        value.isNotNull() & cast_value.isNull(), F.raise_error(error_message)
    ).otherwise(cast_value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string like ` -1.2e3 ` as a double. Invalid input like `$88.10` or `1f` becomes null."""
    text = column(text).cast("string")
    return F.when(
        matches_fully(text, f" *{DECIMAL_PATTERN} *"), text.try_cast("double")
    )


def format_fixed(value: ColumnOrName, places: int = 4) -> Column:
    """Format a number rounded half up to `places` decimal places, or `n/a` if it is null."""
    number = column(value).cast("double")
    return F.when(number.isNull(), "n/a").otherwise(
        F.format_string(f"%.{places}f", F.round(number, places))
    )
