"""Entry point for the health profiling job."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.health.claims import CLAIMS, evaluate_claims
from cohortlens.health.profile import (
    CLASS_COLUMN,
    compare_means,
    compute_profile_and_sql_means,
)
from cohortlens.operators.classes import with_percentage
from cohortlens.plans.overlap import run_concurrently
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.files import write_text
from cohortlens.sources.tables import read_job_input

PREVIEW_ROWS = 5
_VERDICTS = {True: "holds", False: "does not hold", None: "cannot be judged"}


def profile_health(
    spark: SparkSession,
    source: str,
    output: str,
    schema: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Profile responses by diabetes class, write the report and return class sizes and means.

    `source` is Parquet or CSV with a header. CSV types are inferred unless `schema` is given.
    The responses are scanned once for the DataFrame API means and once for the SQL means. The
    following outputs are overwritten:

    * `class_distribution`, `means_programmatic`, `means_sql` and `means_comparison`, as CSV;
    * `schema.txt`, `observations.txt` and `previews.txt`.
    """
    responses_df = read_job_input(spark, source, schema, multiline=multiline)
    write_text(spark, f"{output}/schema.txt", responses_df.schema.treeString())

    class_stats_df, sql_means_df = compute_profile_and_sql_means(responses_df)
    profile_df = with_percentage(class_stats_df).withColumnRenamed("row_count", "count")
    means_df = class_stats_df.drop("row_count")

    def write_and_preview(name: str, df: DataFrame) -> str:
        write_csv(df, f"{output}/{name}", order=[CLASS_COLUMN], byte_order_mark=True)
        return _format_preview(name, df)

    observations, *previews = run_concurrently(
        spark,
        lambda: _format_observations(means_df),
        lambda: write_and_preview(
            "class_distribution", profile_df.select(CLASS_COLUMN, "count", "percentage")
        ),
        lambda: write_and_preview("means_programmatic", means_df),
        lambda: write_and_preview("means_sql", sql_means_df),
        lambda: write_and_preview(
            "means_comparison", compare_means(means_df, sql_means_df)
        ),
    )
    write_text(spark, f"{output}/observations.txt", observations)
    write_text(spark, f"{output}/previews.txt", "\n".join(previews))
    return profile_df


def _format_observations(means_df: DataFrame) -> str:
    return "".join(
        f"Observation {row.observation} ({_VERDICTS[row.holds]}): {claim.statement}\n"
        f"{row.evidence}\n"
        for claim, row in zip(CLAIMS, evaluate_claims(means_df).collect(), strict=True)
    )


def _format_preview(name: str, df: DataFrame) -> str:
    rows = [df.columns, *df.orderBy(CLASS_COLUMN).take(PREVIEW_ROWS)]
    return f"{name}\n" + "".join("\t".join(map(str, row)) + "\n" for row in rows)
