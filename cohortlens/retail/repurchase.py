"""Survival table for the time from a customer's first order to their second."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import seconds_between
from cohortlens.operators.groups import with_group_aggregates
from cohortlens.operators.ranking import top_k
from cohortlens.survival.tables import survival_table

HOME_COUNTRY = "United Kingdom"
FIRST_ORDER_COVARIATES = ("log_value", "log_lines", "domestic")


def build_repurchase_table(
    clean: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Build a survival table with one row per `customer_id`, including `FIRST_ORDER_COVARIATES`.

    An invoice's timestamp is that of its earliest line, and a customer's invoices with the same
    timestamp count as one purchase. `time` is the number of whole seconds from the first purchase
    to the second. Customers with no second purchase are censored at the dataset's latest timestamp.

    Each task emits only a customer's two earliest purchases, so a high-volume customer's full
    history is never shuffled to a single partition.
    """
    purchases = (
        clean.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("bought_at"),
            F.expr("sum(quantity * unit_price) AS value"),
            F.count("*").alias("lines"),
            F.bool_or(F.col("country").eqNullSafe(home_country)).alias("domestic"),
        )
        .groupBy("customer_id", "bought_at")
        .agg(
            F.sum("value").alias("value"),
            F.sum("lines").alias("lines"),
            F.bool_or("domestic").alias("domestic"),
        )
    )
    customers = (
        top_k(purchases, ["bought_at"], 2, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.min("bought_at").alias("first_at"),
            F.expr("max(bought_at) FILTER (WHERE place = 2) AS second_at"),
            F.expr("ln(min_by(value, place)) AS log_value"),
            F.expr("ln(min_by(lines, place)) AS log_lines"),
            F.expr("min_by(domestic, place) AS domestic"),
        )
    )
    follow_up_df = with_group_aggregates(
        customers, {"end_at": F.max("invoice_date")}, among=clean
    )
    outcomes = follow_up_df.withColumns(
        {
            "seconds": seconds_between("first_at", F.coalesce("second_at", "end_at")),
            "returned": F.expr("second_at IS NOT NULL"),
        }
    )
    return survival_table(
        outcomes, "seconds", "returned", "customer_id", *FIRST_ORDER_COVARIATES
    )


def get_customer_countries(clean: DataFrame) -> DataFrame:
    """Return one `country` per `customer_id`, choosing the first in code point order."""
    pairs = clean.select("customer_id", "country").dropna().distinct()
    return pairs.groupBy("customer_id").agg(F.min("country").alias("country"))
