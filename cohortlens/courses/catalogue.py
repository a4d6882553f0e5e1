"""Projections, joins and aggregations for the course and instructor tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_utc_timestamp
from cohortlens.functions.numbers import finite
from cohortlens.operators.groups import fill_missing_groups
from cohortlens.operators.profiling import count_key_matches
from cohortlens.plans.joins import join_lookup
from cohortlens.plans.literals import create_literal_df

COURSE_SCHEMA = (
    "id bigint, title string, rating double, num_reviews int, created timestamp_ntz, "
    "instructors_id bigint"
)
JOIN_OUTCOMES = ("no_key", "unknown", "single", "multiple")


def cast_course_columns(courses: DataFrame) -> DataFrame:
    """Cast `rating` to double and `created` to timestamp_ntz. Unparseable values become null."""
    is_string = dict(courses.dtypes)["created"] == "string"
    created = (
        parse_utc_timestamp("created")
        if is_string
        else F.col("created").cast("timestamp_ntz")
    )
    return courses.withColumns(
        {"rating": F.col("rating").try_cast("double"), "created": created}
    )


def select_course_columns(courses: DataFrame) -> DataFrame:
    """Select course columns for the join, aliasing those that collide with instructor columns."""
    return courses.selectExpr(
        "id AS course_id",
        "title AS course_title",
        "created",
        "rating",
        "instructors_id",
    )


def select_instructor_columns(instructors: DataFrame) -> DataFrame:
    """Select instructor name and job title, aliasing `id` to the join key `instructors_id`."""
    return instructors.selectExpr("id AS instructors_id", "display_name", "job_title")


def join_instructors(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Inner join courses to their instructors without deduplicating either side."""
    projected_courses = select_course_columns(courses)
    joined = join_lookup(
        projected_courses, select_instructor_columns(instructors), ["instructors_id"]
    )
    return joined.select(*projected_courses.columns, "display_name", "job_title")


def audit_instructor_join(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Count the courses the instructor join would drop, keep or duplicate, without running it."""
    outcome_expr = """
        CASE WHEN key IS NULL THEN 'no_key'
             WHEN right_rows = 0 THEN 'unknown'
             WHEN right_rows = 1 THEN 'single'
             ELSE 'multiple' END AS outcome
    """
    counts = (
        count_key_matches(courses, "instructors_id", instructors, "id")
        .groupBy(F.expr(outcome_expr))
        .agg(
            F.sum("left_rows").alias("course_rows"),
            F.count("key").alias("instructor_ids"),
            F.expr("sum(left_rows * right_rows) AS joined_rows"),
        )
    )
    outcomes = create_literal_df(
        courses.sparkSession, zip(JOIN_OUTCOMES), "outcome string"
    )
    return fill_missing_groups(counts, outcomes)


def aggregate_ratings_by_year(courses: DataFrame) -> DataFrame:
    """Compute course counts and mean rating per creation year. A rating of 0 means unrated."""
    rating = finite("rating")
    return (
        courses.withColumn("rating", F.when(rating > 0, rating))
        .groupBy(F.year("created").alias("created_year"))
        .agg(
            F.count("*").alias("course_rows"),
            F.count("rating").alias("rated_rows"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def get_best_course_per_instructor(courses: DataFrame) -> DataFrame:
    """Return each instructor's course count and top-rated course, breaking ties by newest first.

    Taking the minimum of a sort key allows partial aggregation, so each task shuffles only one
    row per instructor.
    """
    # The IS NULL checks sort nulls last; negating rating and created sorts them descending.
    sort_key = """struct(
        rating IS NULL, -rating, created IS NULL, TIMESTAMP_NTZ '1970-01-01' - created,
        id, title IS NULL, title, rating, created)"""
    return (
        courses.filter("instructors_id IS NOT NULL")
        .withColumn("rating", finite("rating"))
        .groupBy("instructors_id")
        .agg(F.count("*").alias("course_rows"), F.expr(f"min({sort_key}) AS best"))
        .selectExpr(
            "instructors_id",
            "course_rows",
            "best.id AS course_id",
            "best.title",
            "best.rating",
            "best.created",
        )
    )
