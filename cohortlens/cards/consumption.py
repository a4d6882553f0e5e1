"""Billed consumption by customer, year and segment.

Bills are pre-aggregated per customer before joining the customer table, which avoids join skew
from large fleet accounts. Totals are exact decimals.
"""

import os.path
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import billing_year
from cohortlens.functions.numbers import money_sum
from cohortlens.plans.joins import join_lookup

BILL_SCHEMA = "customer_id bigint, year_month string, consumption double"
SEGMENTS = ("SME", "LAM", "KAM")


@dataclass(frozen=True)
class BillingFilter:
    """Filter on a currency and an inclusive range of yyyyMM months, compared as strings."""

    currency: str = "CZK"
    first_month: str = "201301"
    last_month: str = "201312"

    @property
    def month_prefix(self) -> str:
        """The common prefix of all months in the range."""
        return os.path.commonprefix([self.first_month, self.last_month])

    def bills(self, bills: DataFrame) -> DataFrame:
        """Filter bills to the month range."""
        return bills.filter(
            F.col("year_month").between(self.first_month, self.last_month)
        )

    def customers(self, customers: DataFrame) -> DataFrame:
        """Filter customers by currency."""
        return customers.filter(F.col("currency") == self.currency)


def join_customer_segment(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's segment to each bill, dropping bills with no matching customer."""
    joined = join_lookup(
        bills, customers.select("customer_id", "segment"), ["customer_id"]
    )
    return joined.select("customer_id", "segment", "year_month", "consumption")


def compute_customer_totals(
    bills: DataFrame, customers: DataFrame, billing_filter: BillingFilter
) -> DataFrame:
    """Return `segment`, `customer_id` and `total` per customer with bills matching the filter."""
    totals = (
        billing_filter.bills(bills)
        .groupBy("customer_id")
        .agg(money_sum("consumption").alias("total"))
    )
    joined = totals.join(billing_filter.customers(customers), "customer_id")
    return joined.select("segment", "customer_id", "total")


def yearly_totals(bills: DataFrame) -> DataFrame:
    """Compute `row_count` and `total` per `customer_id` and `billing_year`. Supports streaming."""
    return (
        bills.withColumn("billing_year", billing_year("year_month"))
        .filter("billing_year IS NOT NULL")
        .groupBy("customer_id", "billing_year")
        .agg(F.count("*").alias("row_count"), money_sum("consumption").alias("total"))
    )


def compute_customer_yearly_totals(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute yearly totals and inner join to customers to add segment and currency."""
    joined = yearly_totals(bills).join(customers, "customer_id")
    return joined.select(
        "customer_id", "billing_year", "segment", "currency", "row_count", "total"
    )


def compute_annual_averages(customer_yearly_totals: DataFrame) -> DataFrame:
    """Compute average consumption per customer by segment, currency and year.

    Expects the output of `compute_customer_yearly_totals`.
    """
    return (
        customer_yearly_totals.groupBy("segment", "currency", "billing_year")
        .agg(
            F.count("*").alias("customers"),
            F.expr("double(sum(total)) AS total_consumption"),
        )
        .selectExpr("*", "total_consumption / customers AS avg_per_customer")
    )


def pivot_monthly_consumption(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Pivot monthly consumption into one column per main segment and one for all others."""
    other_label = "other_segments"
    segment = F.col("segment")
    label = F.when(segment.isin(*SEGMENTS), segment).otherwise(other_label)
    monthly_totals = (
        join_customer_segment(bills, customers.withColumn("segment", label))
        .groupBy("year_month", "segment")
        .agg(money_sum("consumption").cast("double").alias("total"))
    )
    total = F.col("total")
    return monthly_totals.groupBy("year_month").agg(
        *(
            F.max(F.when(segment == name, total)).alias(name.lower())
            for name in (*SEGMENTS, other_label)
        )
    )


def compute_segment_quantiles(
    totals: DataFrame, quantiles: tuple[float, ...], relative_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of each segment's non-null customer totals.

    Each `approx_total` is an observed value whose rank error is at most `relative_error` times
    the segment size.
    """
    approx_quantiles = F.percentile_approx(
        "total", list(quantiles), round(1 / relative_error)
    )
    return (
        totals.selectExpr("segment", "double(total) AS total")
        .filter("total IS NOT NULL")
        .groupBy("segment")
        .agg(F.count("*").alias("customers"), approx_quantiles.alias("approx_total"))
        .withColumn("quantile", F.lit(list(quantiles)))
        .select(
            "segment", "customers", F.inline(F.arrays_zip("quantile", "approx_total"))
        )
        .select("segment", "quantile", "customers", "approx_total")
    )
