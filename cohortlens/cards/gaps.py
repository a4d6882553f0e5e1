"""Segment gaps: pairwise differences between the lowest customer totals of each segment."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.cards.consumption import SEGMENTS, BillingFilter
from cohortlens.operators.ranking import min_row_per_group
from cohortlens.operators.sql import run_sql

SEGMENT_PAIRS = (("SME", "LAM"), ("LAM", "KAM"), ("KAM", "SME"))

# Wrap totals in a struct so min() sorts nulls first instead of ignoring them.
WIDE_GAPS_SQL = """
    WITH totals AS (
        SELECT customer_id,
               sum(CAST(if(abs(consumption) < double('infinity'), consumption, NULL)
                        AS DECIMAL(38, 2))) AS total
        FROM card_yearmonth
        WHERE year_month BETWEEN :first_month AND :last_month
        GROUP BY customer_id
    ), lowest AS (
        SELECT min(struct(total)) FILTER (WHERE segment = 'SME') AS sme,
               min(struct(total)) FILTER (WHERE segment = 'LAM') AS lam,
               min(struct(total)) FILTER (WHERE segment = 'KAM') AS kam
        FROM totals JOIN card_customers USING (customer_id)
        WHERE currency = :currency
    )
    SELECT double(sme.total - lam.total) AS diff_sme_lam,
           double(lam.total - kam.total) AS diff_lam_kam,
           double(kam.total - sme.total) AS diff_kam_sme
    FROM lowest
"""


def get_lowest_consumers(
    totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the customer with the lowest `total` per segment, breaking ties by lowest ID.

    The segment's annual average is computed over this single customer, so it equals their total.
    """
    return min_row_per_group(totals, [*group_cols, "segment"], "total", "customer_id")


def pivot_segments(
    lowest_consumers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot totals into `sme`, `lam` and `kam` columns, with null for missing segments."""
    segment, total = F.col("segment"), F.col("total")
    return lowest_consumers.groupBy(*group_cols).agg(
        *(
            F.max(F.when(segment == name, total)).alias(name.lower())
            for name in SEGMENTS
        )
    )


def compute_wide_gaps(
    lowest_consumers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return gaps as `diff_<a>_<b>` columns: a's total minus b's, or null if either is missing."""
    gap_exprs = (f"double({a} - {b}) AS diff_{a}_{b}".lower() for a, b in SEGMENT_PAIRS)
    return pivot_segments(lowest_consumers, group_cols).selectExpr(
        *group_cols, *gap_exprs
    )


def compute_long_gaps(
    lowest_consumers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return gaps as three rows of `difference_type` and `difference_value` per group."""
    wide_gaps = compute_wide_gaps(lowest_consumers, group_cols).toDF(
        *group_cols, *(f"{a}-{b}" for a, b in SEGMENT_PAIRS)
    )
    return wide_gaps.unpivot(
        list(group_cols), None, "difference_type", "difference_value"
    )


def compute_wide_gaps_sql(
    bills: DataFrame, customers: DataFrame, billing_filter: BillingFilter
) -> DataFrame:
    """Compute wide-format gaps in SQL over the `card_yearmonth` and `card_customers` views."""
    views = {"card_yearmonth": bills, "card_customers": customers}
    return run_sql(bills.sparkSession, WIDE_GAPS_SQL, views, **asdict(billing_filter))
