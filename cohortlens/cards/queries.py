"""Built-in card analyses over a directory containing the five card database tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.cards import consumption, gaps, job, payments, stream
from cohortlens.cards.consumption import BillingFilter
from cohortlens.cards.lifetimes import compute_account_lifetimes
from cohortlens.operators.profiling import count_orphans, union_all
from cohortlens.plans.storage import run_folder
from cohortlens.sources.tables import (
    DirectoryTableSource,
    load,
    load_tables,
    table_path,
)
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.survival.kaplan_meier import kaplan_meier

CARD_TABLES = (
    "card_customers",
    "card_yearmonth",
    "card_transactions",
    "card_products",
    "gas_stations",
)
# Each entry is (child table, key column, parent table).
FOREIGN_KEYS = (
    ("card_yearmonth", "customer_id", "card_customers"),
    ("card_transactions", "customer_id", "card_customers"),
    ("card_transactions", "station_id", "gas_stations"),
    ("card_transactions", "product_id", "card_products"),
)
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
PRODUCTS_PER_COUNTRY = 5


def _load_bills_and_customers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "card_yearmonth"), load(spark, folder, "card_customers")


def _load_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.compute_customer_totals(
        *_load_bills_and_customers(spark, folder), BillingFilter()
    )


def _load_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.compute_customer_yearly_totals(
        *_load_bills_and_customers(spark, folder)
    )


def _cast_and_rename_total(totals: DataFrame, output_col: str) -> DataFrame:
    return totals.selectExpr("* EXCEPT (total)", f"double(total) AS {output_col}")


def segment_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gap report on 2013 CZK consumption and return the three segment gaps."""
    return job.build_gap_report(
        job.CardTables(DirectoryTableSource(spark, folder)), BillingFilter()
    ).gaps


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position, type and null count of every column in the card tables."""
    return job.inspect_schema(DirectoryTableSource(spark, folder), CARD_TABLES).columns


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphan rows per foreign key, which an inner join would silently drop."""
    tables = load_tables(spark, folder, CARD_TABLES)
    return union_all(
        count_orphans(tables[table], key, tables[parent_table]).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, key, parent_table in FOREIGN_KEYS
    )


def customer_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly consumption per known customer, with segment and currency."""
    return _cast_and_rename_total(
        _load_yearly_totals(spark, folder), "year_total_consumption"
    )


def streamed_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bills as a stream and return the resulting yearly totals table."""
    source = FileStreamSource(table_path(folder, "card_yearmonth"))
    return stream.maintain_yearly_totals(
        spark, source, run_folder(spark, "yearly-totals")
    )


def lowest_annual_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's lowest 2013 CZK consumer, whose total is used to compute the gaps."""
    return _cast_and_rename_total(
        gaps.get_lowest_consumers(_load_customer_totals(spark, folder)),
        "annual_avg_consumption",
    )


def lowest_consumers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest consumer per segment, currency and year."""
    lowest_consumers = gaps.get_lowest_consumers(
        _load_yearly_totals(spark, folder), ["currency", "billing_year"]
    )
    return _cast_and_rename_total(lowest_consumers, "year_total_consumption")


def lowest_totals_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the lowest 2013 CZK totals into a single row with one column per main segment."""
    pivoted = gaps.pivot_segments(
        gaps.get_lowest_consumers(_load_customer_totals(spark, folder))
    )
    return pivoted.selectExpr(
        *(f"double({name}) AS {name}" for name in pivoted.columns)
    )


def long_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps between the segments' lowest 2013 CZK totals as three rows."""
    return gaps.compute_long_gaps(
        gaps.get_lowest_consumers(_load_customer_totals(spark, folder))
    )


def wide_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2013 segment gaps as a single row."""
    return gaps.compute_wide_gaps(
        gaps.get_lowest_consumers(_load_customer_totals(spark, folder))
    )


def wide_gaps_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2013 segment gaps as a single row, computed with Spark SQL."""
    return gaps.compute_wide_gaps_sql(
        *_load_bills_and_customers(spark, folder), BillingFilter()
    )


def gaps_by_year_and_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps between the segments' lowest totals for each currency and year."""
    group_cols = ["currency", "billing_year"]
    yearly_totals = _load_yearly_totals(spark, folder).filter("currency IS NOT NULL")
    return gaps.compute_long_gaps(
        gaps.get_lowest_consumers(yearly_totals, group_cols), group_cols
    )


def annual_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual consumption averaged over all customers in each segment."""
    return consumption.compute_annual_averages(_load_yearly_totals(spark, folder))


def average_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return average 2013 CZK consumption per customer for each segment."""
    average = F.expr("double(sum(total)) / count(customer_id) AS avg_per_customer")
    return _load_customer_totals(spark, folder).groupBy("segment").agg(average)


def monthly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly CZK consumption with one column per segment."""
    bills, customers = _load_bills_and_customers(spark, folder)
    return consumption.pivot_monthly_consumption(
        bills, BillingFilter().customers(customers)
    )


def segment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of 2013 CZK customer totals per segment."""
    return consumption.compute_segment_quantiles(
        _load_customer_totals(spark, folder), QUANTILES
    )


def billing_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-months where bills and card payments do not reconcile."""
    tables = (
        load(spark, folder, name) for name in ("card_yearmonth", "card_transactions")
    )
    return payments.find_billing_mismatches(*tables)


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate card payments recorded under different transaction IDs."""
    return payments.find_duplicate_payments(load(spark, folder, "card_transactions"))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by quantity in each station country."""
    table_names = ("card_transactions", "gas_stations", "card_products")
    tables = (load(spark, folder, name) for name in table_names)
    return payments.get_top_products_by_country(*tables, PRODUCTS_PER_COUNTRY)


def unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's price per litre or item, or null if the amount is 0 or null."""
    unit_price = F.try_divide("price", "amount").alias("unit_price")
    return load(spark, folder, "card_transactions").select("transaction_id", unit_price)


def retention_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return a Kaplan-Meier curve of account lifetime in months for each segment."""
    curves = kaplan_meier(
        compute_account_lifetimes(*_load_bills_and_customers(spark, folder)),
        ["segment"],
    )
    return curves.selectExpr(
        "segment", "time AS duration", "at_risk", "events", "survival"
    )


def customers_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers who pay in CZK."""
    return BillingFilter().customers(load(spark, folder, "card_customers"))


def bills_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bills for 2013."""
    return BillingFilter().bills(load(spark, folder, "card_yearmonth"))


def bills_with_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bill that has a matching customer, with the customer's segment."""
    return consumption.join_customer_segment(*_load_bills_and_customers(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CZK customer's segment and total 2013 consumption."""
    return _cast_and_rename_total(
        _load_customer_totals(spark, folder), "year_total_consumption"
    )
