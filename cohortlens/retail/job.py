"""Job entry points for cleaning invoice lines and reporting order patterns."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName
from cohortlens.operators.cleaning import CleaningRules
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import summary_snapshot
from cohortlens.retail.orders import (
    RULES,
    SCHEMA,
    count_removed_lines,
    build_section_report,
    compute_section_totals,
)
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.csv_types import UNREADABLE_COLUMN
from cohortlens.sources.files import write_text
from cohortlens.sources.tables import read_job_input, write_table

log = logging.getLogger(__name__)

NUM_TOP_PRODUCTS = 10


@dataclass(frozen=True)
class CleanedLines:
    """The clean and rejected output tables. Each input line appears in exactly one of them."""

    clean: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class OrderReport:
    """The number of lines removed by cleaning, and the three reports on the clean lines."""

    removed_lines: int
    orders_by_hour: DataFrame
    orders_by_country: DataFrame
    top_products: DataFrame


def clean_lines(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: CleaningRules = RULES,
    multiline: bool = False,
) -> CleanedLines:
    """Write the `clean` and `rejected` tables, overwriting any existing output.

    Each rejected line includes a reason. A CSV line with a value that cannot be parsed as its
    column's type is rejected as `unreadable`, and the raw value is kept in the column of that name.
    """
    lines_df, rules = _read_lines(spark, input_path, rules, multiline)
    clean_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(
            rules.kept(lines_df).drop(UNREADABLE_COLUMN), f"{output_dir}/clean"
        ),
        lambda: write_table(rules.rejected(lines_df), f"{output_dir}/rejected"),
    )
    return CleanedLines(clean_df, rejected_df)


def report_orders(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: CleaningRules = RULES,
    multiline: bool = False,
) -> OrderReport:
    """Clean the lines and write orders by hour, orders by country and top products as CSV.

    `input_path` points to Parquet, or to CSV with a header and the columns of `SCHEMA`. All metrics
    are computed in a single pass. The number of unreadable lines and the total removed by cleaning
    are written to `cleaning.txt`.
    """
    totals_df = summary_snapshot(
        compute_section_totals(*_read_lines(spark, input_path, rules, multiline))
    )

    def write_cleaning_summary() -> int:
        removed_count, unreadable_count = count_removed_lines(totals_df)
        log.info(
            "Cleaning removed %d lines, of which %d were unreadable",
            removed_count,
            unreadable_count,
        )
        summary = f"Lines with unreadable values: {unreadable_count}\nLines removed by cleaning: {removed_count}\n"
        write_text(spark, f"{output_dir}/cleaning.txt", summary)
        return removed_count

    def write_report(
        name: str, report_df: DataFrame, *order_by: ColumnOrName
    ) -> DataFrame:
        write_csv(
            report_df.drop("section"),
            f"{output_dir}/{name}",
            order_by,
            byte_order_mark=True,
        )
        return report_df.orderBy(*order_by)

    by_total_desc = F.desc("total"), "label"
    results = run_concurrently(
        spark,
        write_cleaning_summary,
        lambda: write_report(
            "orders_by_hour", build_section_report(totals_df, "hour"), "label"
        ),
        lambda: write_report(
            "orders_by_country",
            build_section_report(totals_df, "country"),
            *by_total_desc,
        ),
        lambda: write_report(
            "top_products",
            build_section_report(totals_df, "product", NUM_TOP_PRODUCTS),
            *by_total_desc,
        ),
    )
    return OrderReport(*results)


def _read_lines(
    spark: SparkSession, input_path: str, rules: CleaningRules, multiline: bool
) -> tuple[DataFrame, CleaningRules]:
    """Return the invoice lines and cleaning rules, extended for CSV to reject unreadable values."""
    lines_df = read_job_input(
        spark, input_path, SCHEMA, multiline=multiline, keep_unreadable=True
    )
    if UNREADABLE_COLUMN in lines_df.columns:
        rules = replace(rules, faults=(UNREADABLE_COLUMN, *rules.faults))
    return lines_df, rules
