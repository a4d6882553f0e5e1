"""Table sizes and column profiles for all tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.profiling import profile_columns, summarise_tables
from cohortlens.sources.tables import load_tables

TABLES = (
    "flight_lines",
    "courses",
    "instructors",
    "card_customers",
    "card_yearmonth",
    "card_transactions",
    "card_products",
    "gas_stations",
    "health_indicators",
    "churn_accounts",
    "retail_lines",
    "gene_reads",
)


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column count and exact row count of each table."""
    return summarise_tables(load_tables(spark, folder, TABLES))


def table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and null count of every column in each table."""
    return profile_columns(load_tables(spark, folder, TABLES))
