"""Account lifetimes derived from monthly billing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import to_month_index
from cohortlens.operators.groups import with_group_aggregates
from cohortlens.plans.storage import summary_snapshot


def compute_account_lifetimes(
    bills: DataFrame, customers: DataFrame, inactive_months: int = 3
) -> DataFrame:
    """Build a survival table of account lifetimes by `segment`.

    Lifetime is the number of months from the first bill to the last, inclusive. An account has
    churned if its last bill is at least `inactive_months` before the latest bill of any account
    in `customers`, and is censored otherwise.
    """
    billing_spans = (
        bills.select("customer_id", to_month_index("year_month").alias("month"))
        .groupBy("customer_id")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
        .filter("last_month IS NOT NULL")
        .join(customers, "customer_id")
        .groupBy("segment", "first_month", "last_month")
        .agg(F.count("*").alias("accounts"))
    )
    churn_condition = f"latest - last_month >= {inactive_months:d}"
    return with_group_aggregates(
        summary_snapshot(billing_spans), {"latest": F.max("last_month")}
    ).selectExpr(
        "segment",
        "last_month - first_month + 1 AS time",
        f"if({churn_condition}, accounts, 0) AS events",
        f"if({churn_condition}, 0, accounts) AS censored",
    )
