"""Helpers for quoting column names and normalizing exported headers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def snake_case(name: str) -> str:
    """Convert a header such as `CustomerID` or `Unit Price` to `customer_id` or `unit_price`."""
    delimited = re.sub(
        r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name.strip()
    )
    return re.sub(r"[\s_-]+", "_", delimited).lower()
