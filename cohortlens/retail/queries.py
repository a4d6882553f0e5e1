"""Predefined retail queries over a directory containing the `retail_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.profiling import profile_key_skew, union_all
from cohortlens.plans.sketches import find_frequent_values
from cohortlens.plans.storage import run_folder, snapshot
from cohortlens.retail import job, orders, stream
from cohortlens.retail.repurchase import (
    FIRST_ORDER_COVARIATES,
    build_repurchase_table,
    get_customer_countries,
)
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.survival.cox import fit_cox
from cohortlens.survival.kaplan_meier import kaplan_meier
from cohortlens.survival.logrank import pairwise_logrank

TABLE = "retail_lines"
CANDIDATE_KEYS = ("invoice_no", "stock_code", "customer_id", "country")
HOT_CUSTOMER_SHARE = 0.01


def _load_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return orders.RULES.kept(load(spark, folder, TABLE))


def order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order job and return its three reports as sections of one table."""
    report = job.report_orders(
        spark, table_path(folder, TABLE), run_folder(spark, "order-report")
    )
    return union_all(
        [report.orders_by_hour, report.orders_by_country, report.top_products]
    )


def written_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return its output table of clean lines."""
    return job.clean_lines(
        spark, table_path(folder, TABLE), run_folder(spark, "clean-lines")
    ).clean


def valued_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean lines with an added `line_value` column."""
    return _load_clean_lines(spark, folder).selectExpr(
        "*", "quantity * unit_price AS line_value"
    )


def orders_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order count and share for each hour of day."""
    return orders.count_orders_by(
        _load_clean_lines(spark, folder), F.hour("invoice_date").alias("hour_of_day")
    )


def orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order count and share for each country."""
    return orders.count_orders_by(_load_clean_lines(spark, folder), F.col("country"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by units, with their share of all units."""
    return orders.top_products(_load_clean_lines(spark, folder), job.NUM_TOP_PRODUCTS)


def peak_hours_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's midday order share and peak hour."""
    return orders.peak_hours_by_country(_load_clean_lines(spark, folder))


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten products by units."""
    return orders.monthly_top_products(
        _load_clean_lines(spark, folder), job.NUM_TOP_PRODUCTS
    )


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the skew of each candidate key to find hot keys that need their own partition."""
    return profile_key_skew(load(spark, folder, TABLE), CANDIDATE_KEYS)


def approx_hot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Use a sketch to find customers with about 1% or more of the lines that have a customer ID."""
    hot_customers = find_frequent_values(
        load(spark, folder, TABLE), "customer_id", HOT_CUSTOMER_SHARE
    )
    return hot_customers.drop("approx_share")


def approx_orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct order and customer counts for each country."""
    return orders.approx_orders_by_country(_load_clean_lines(spark, folder))


def streamed_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Process the invoice lines as a stream and return the resulting hourly orders table."""
    source = FileStreamSource(table_path(folder, TABLE))
    return stream.maintain_hourly_orders(
        spark, source, run_folder(spark, "hourly-orders")
    )


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of the time from first to second order, in seconds."""
    curve = kaplan_meier(build_repurchase_table(_load_clean_lines(spark, folder)))
    return curve.withColumnRenamed("time", "duration")


def repurchase_logrank(spark: SparkSession, folder: str) -> DataFrame:
    """Compare time to repurchase between countries using pairwise log-rank tests."""
    lines = _load_clean_lines(spark, folder)
    customers = build_repurchase_table(lines).join(
        get_customer_countries(lines), "customer_id"
    )
    return pairwise_logrank(customers, "country").select(
        "group_a", "group_b", "test_statistic"
    )


def repurchase_cox(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Cox model of time to repurchase on the first order's value, size and country."""
    customers = snapshot(
        build_repurchase_table(_load_clean_lines(spark, folder)).drop("customer_id")
    )
    model = fit_cox(customers, FIRST_ORDER_COVARIATES, collapse=False)
    return model.summary(spark).select("covariate", "coef", "se")
