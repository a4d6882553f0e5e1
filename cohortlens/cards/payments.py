"""Card payments: billing reconciliation, duplicate detection and top products by country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import format_year_month
from cohortlens.functions.numbers import money_sum
from cohortlens.operators.ranking import top_k


def find_billing_mismatches(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Return customer-months whose bill and payment totals differ or exist in only one table.

    The tables are unioned and aggregated together. This takes one shuffle instead of the two
    needed for a full outer join, and treats null keys as equal.
    """
    billed = bills.selectExpr(
        "customer_id", "year_month", "consumption", "true AS is_bill"
    )
    paid = payments.select(
        "customer_id",
        format_year_month("transacted_at").alias("year_month"),
        "price",
        F.lit(False).alias("is_bill"),
    )
    status_expr = """
        CASE WHEN bool_and(is_bill) THEN 'only_billed'
             WHEN bool_or(is_bill) THEN 'different'
             ELSE 'only_transacted' END AS status
    """
    return (
        billed.unionByName(paid, allowMissingColumns=True)
        .groupBy("customer_id", "year_month")
        .agg(
            F.expr(status_expr),
            money_sum("consumption").alias("billed"),
            money_sum("price").alias("transacted"),
        )
        .filter("status != 'different' OR billed IS DISTINCT FROM transacted")
        .selectExpr(
            "customer_id",
            "year_month",
            "status",
            "double(billed) AS billed",
            "double(transacted) AS transacted",
            "double(billed - transacted) AS diff_consumption",
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find payments that differ only by ID, a common cause of billing mismatches.

    Returns one row per duplicate group with its lowest ID, row count (`bookings`) and overcharge
    (`excess`). Payments with a null timestamp are excluded, since they may be separate purchases.
    """
    dedup_cols = [name for name in payments.columns if name != "transaction_id"]
    return (
        payments.filter("transacted_at IS NOT NULL")
        .groupBy(*dedup_cols)
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.count("*").alias("bookings"),
        )
        .filter("bookings > 1")
        .selectExpr(
            "transaction_id",
            "customer_id",
            "transacted_at",
            "bookings",
            "(bookings - 1) * price AS excess",
        )
    )


def get_top_products_by_country(
    payments: DataFrame, stations: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` products by quantity in each station country, including reversals."""
    station_totals = (
        payments.filter("amount IS NOT NULL")
        .groupBy("station_id", "product_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )
    country_totals = (
        station_totals.join(stations, "station_id")
        .groupBy("country", "product_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("total_amount").alias("total_amount"),
        )
        .join(products, "product_id")
    )
    return top_k(
        country_totals, [F.desc("total_amount"), "product_id"], k, ["country"]
    ).select(
        "country", "place", "product_id", "description", "payments", "total_amount"
    )
