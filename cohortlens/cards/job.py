"""Entry points for the card database: schema inspection, bill extraction and the gap report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.cards import gaps
from cohortlens.cards.consumption import (
    BillingFilter,
    join_customer_segment,
    compute_customer_totals,
)
from cohortlens.functions.names import snake_case
from cohortlens.operators.profiling import profile_columns
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import summary_snapshot
from cohortlens.sources.tables import TableSource

log = logging.getLogger(__name__)

# Some card databases name the billing month column `Date`.
_COLUMN_ALIASES = {"date": "year_month"}


@dataclass(frozen=True)
class CardTables:
    """Source and table names for the monthly bills and customers."""

    source: TableSource
    bills: str = "card_yearmonth"
    customers: str = "card_customers"

    def read(self, billing_filter: BillingFilter) -> tuple[DataFrame, DataFrame]:
        """Read the bills and customers matching the filter, partitioning reads by customer ID."""
        bills = self._read(self.bills, "year_month", billing_filter.month_prefix)
        customers = self._read(self.customers, "currency", billing_filter.currency)
        return billing_filter.bills(bills), billing_filter.customers(customers)

    def _read(self, table: str, filter_col: str, prefix: str) -> DataFrame:
        schema = self.source.schema(table)
        normalized_names = [
            _COLUMN_ALIASES.get(name, name) for name in map(snake_case, schema.names)
        ]
        source_names = dict(zip(normalized_names, schema.names, strict=True))
        df = self.source.read(
            table, source_names["customer_id"], {source_names[filter_col]: prefix}
        )
        return df.toDF(*normalized_names).withColumn(
            filter_col, F.col(filter_col).cast("string")
        )


@dataclass(frozen=True)
class SchemaReport:
    """Sorted names of all source tables, and column profiles of the inspected tables."""

    table_names: list[str]
    columns: DataFrame


@dataclass(frozen=True)
class GapReport:
    """Annual averages per segment, long-format gaps, and wide-format gaps computed in SQL."""

    averages: DataFrame
    gaps: DataFrame
    gaps_from_sql: DataFrame


def inspect_schema(source: TableSource, tables: Sequence[str] = ()) -> SchemaReport:
    """List the source tables and profile the columns of `tables` (all tables by default)."""
    table_names = source.table_names()
    log.info("Tables: %s", ", ".join(table_names))
    table_dfs = {name: source.read(name) for name in tables or table_names}
    if not table_dfs:
        raise ValueError("the source has no tables")
    return SchemaReport(table_names, profile_columns(table_dfs))


def extract_bills(tables: CardTables, billing_filter: BillingFilter) -> DataFrame:
    """Return the unaggregated bills matching the filter, with each customer's segment."""
    return join_customer_segment(*tables.read(billing_filter))


def build_gap_report(tables: CardTables, billing_filter: BillingFilter) -> GapReport:
    """Find each segment's lowest consumer within the filter and compute the segment gaps.

    The result is cross-checked against the SQL implementation. The sums are exact, so a mismatch
    means the source changed during the read, and raises `RuntimeError`.
    """
    bills, customers = tables.read(billing_filter)
    spark = bills.sparkSession
    sql_gaps = gaps.compute_wide_gaps_sql(bills, customers, billing_filter)
    lowest_consumers = gaps.get_lowest_consumers(
        compute_customer_totals(bills, customers, billing_filter)
    )
    lowest_snapshot, sql_row = run_concurrently(
        spark, lambda: summary_snapshot(lowest_consumers), sql_gaps.first
    )
    if (df_row := gaps.compute_wide_gaps(lowest_snapshot).first()) != sql_row:
        raise RuntimeError(f"the gaps are {df_row}, but from SQL they are {sql_row}")

    averages = lowest_snapshot.selectExpr(
        "segment", "double(total) AS annual_avg_consumption"
    )
    return GapReport(
        averages=averages.orderBy("segment"),
        gaps=gaps.compute_long_gaps(lowest_snapshot),
        gaps_from_sql=create_literal_df(spark, [sql_row], sql_gaps.schema),
    )
