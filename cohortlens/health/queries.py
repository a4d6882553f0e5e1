"""Predefined health queries over a folder containing the `health_indicators` table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.numbers import format_fixed
from cohortlens.health import job, profile, stream
from cohortlens.health.claims import evaluate_claims
from cohortlens.health.profile import (
    CLASS_COLUMN,
    MAIN_INDICATORS,
    compute_class_profile,
    clean_responses,
)
from cohortlens.operators.classes import class_means, class_trend, with_percentage
from cohortlens.operators.profiling import profile_numeric_columns
from cohortlens.operators.reconcile import join_with_suffixes
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.storage import run_folder, summary_snapshot
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming.feeds import FileStreamSource

TABLE = "health_indicators"


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the profile job and return each class's size, share and indicator means."""
    return job.profile_health(
        spark, table_path(folder, TABLE), run_folder(spark, "health-profile")
    )


def streamed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses as a stream and return the latest published profile."""
    source = FileStreamSource(table_path(folder, TABLE))
    return stream.maintain_profile(spark, source, run_folder(spark, "health-stream"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing value counts, range and mean of each column."""
    return profile_numeric_columns(load(spark, folder, TABLE))


def class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count responses per class, treating null as a separate class."""
    return class_means(clean_responses(load(spark, folder, TABLE), ()), [CLASS_COLUMN])


def named_class_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class sizes with the name of each known class."""
    names_df = create_literal_df(
        spark, profile.CLASS_NAMES.items(), f"{CLASS_COLUMN} double, class_name string"
    )
    return class_sizes(spark, folder).join(names_df, CLASS_COLUMN, "left")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each class's `count` and its fraction of all responses."""
    return with_percentage(class_sizes(spark, folder)).withColumnRenamed(
        "row_count", "count"
    )


def indicator_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main indicator means per class."""
    return compute_class_profile(load(spark, folder, TABLE)).drop("row_count")


def formatted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class means formatted to four decimal places for reporting."""
    means_df = indicator_means(spark, folder)
    return means_df.select(
        CLASS_COLUMN, *(format_fixed(name).alias(name) for name in means_df.columns[1:])
    )


def means_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return the DataFrame API and SQL class means in suffixed columns."""
    return join_with_suffixes(
        *_compute_dataframe_and_sql_means(spark, folder),
        [CLASS_COLUMN],
        profile.SUFFIXES,
    )


def means_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the DataFrame API and SQL class means with their differences."""
    return profile.compare_means(*_compute_dataframe_and_sql_means(spark, folder))


def mean_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between DataFrame API and SQL means for classes in either result."""
    comparison_df = profile.compare_means(
        *_compute_dataframe_and_sql_means(spark, folder), how="full"
    )
    return comparison_df.select(
        CLASS_COLUMN, *(f"diff_{name}" for name in MAIN_INDICATORS)
    )


def _compute_dataframe_and_sql_means(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    class_stats_df, sql_means_df = profile.compute_profile_and_sql_means(
        load(spark, folder, TABLE)
    )
    return class_stats_df.drop("row_count"), sql_means_df


def indicator_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each indicator's mean rises or falls with the diabetes class."""
    responses_df = load(spark, folder, TABLE)
    indicators = tuple(name for name in responses_df.columns if name != CLASS_COLUMN)
    return class_trend(
        clean_responses(responses_df, indicators), CLASS_COLUMN, indicators
    )


def main_indicator_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trends of the report's five main indicators."""
    return class_trend(
        clean_responses(load(spark, folder, TABLE)), CLASS_COLUMN, MAIN_INDICATORS
    )


def observation_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the report's three claims and return each result with its formatted evidence."""
    return evaluate_claims(indicator_means(spark, folder))


def class_share_by_age_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution and three indicator means by age band and sex."""
    group_cols = ("age", "sex")
    measure_cols = ("high_bp", "bmi", "phys_activity")
    responses_df = clean_responses(
        load(spark, folder, TABLE), group_cols + measure_cols
    )
    class_stats_df = summary_snapshot(
        class_means(responses_df, [*group_cols, CLASS_COLUMN], measure_cols)
    )
    return with_percentage(class_stats_df, group_cols)
