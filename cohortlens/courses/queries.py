"""Built-in course analyses over a directory containing the `courses` and `instructors` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.courses import catalogue, job, search, stream
from cohortlens.functions.text import contains_keyword, matches_pattern
from cohortlens.operators.sql import run_sql
from cohortlens.plans.joins import join_on
from cohortlens.plans.storage import run_folder
from cohortlens.sources.csv_files import read_csv, write_csv
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming.feeds import FileStreamSource

TOPICS = ("spark", "sql", "interview", "machine learning", "análisis")
INSTRUCTORS_PER_TOPIC = 3


def _load_courses(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "courses")


def _load_instructors(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "instructors")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the search job and return the top recent Spark course and top five interview courses."""
    sources = (table_path(folder, name) for name in ("courses", "instructors"))
    report = job.search_courses(spark, *sources)
    top_course = report.top_course.selectExpr(
        "'top_spark' AS section",
        "place",
        "course_id",
        "title",
        "rating AS course_rating",
        "created",
        "display_name",
        "job_title",
    )
    ranking = report.ranking.withColumnRenamed("id", "course_id")
    return top_course.unionByName(
        ranking.withColumn("section", F.lit("interview")), allowMissingColumns=True
    )


def joined_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each course with its instructor's name and job title."""
    return catalogue.join_instructors(
        _load_courses(spark, folder), _load_instructors(spark, folder)
    )


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the courses that the instructor join drops or duplicates."""
    return catalogue.audit_instructor_join(
        _load_courses(spark, folder), _load_instructors(spark, folder)
    )


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute course counts and mean rating per creation year."""
    return catalogue.aggregate_ratings_by_year(_load_courses(spark, folder))


def best_course_per_instructor(spark: SparkSession, folder: str) -> DataFrame:
    """Return exactly one top-rated course per instructor."""
    return catalogue.get_best_course_per_instructor(_load_courses(spark, folder))


def interview_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all interview courses by rounded rating, then newest first."""
    return search.rank_by_pattern(_load_courses(spark, folder), search.PATTERN)


def best_interview_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five interview courses without a global sort."""
    return search.rank_by_pattern(
        _load_courses(spark, folder), search.PATTERN, job.TOP_COURSES_LIMIT
    )


def keyword_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all Spark courses by rounded rating, then newest first."""
    return search.rank_by_pattern(_load_courses(spark, folder), search.KEYWORD)


def top_instructors_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the instructors of the three top-rated recent courses per topic."""
    courses = recent_courses(spark, folder)
    instructors = _load_instructors(spark, folder)
    return search.get_top_instructors(
        courses, instructors, TOPICS, INSTRUCTORS_PER_TOPIC
    )


def top_instructor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the instructor name and job title for the top-rated recent Spark course."""
    courses = recent_courses(spark, folder)
    instructors = _load_instructors(spark, folder)
    top_match = search.get_top_instructors(
        courses, instructors, [search.KEYWORD], 1, ["title", "created"]
    )
    return top_match.select("display_name", "job_title")


def top_instructor_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query the `joined_courses` view in SQL for the top-rated recent Spark course's instructor."""
    views = {"joined_courses": joined_courses(spark, folder)}
    return run_sql(
        spark,
        search.TOP_INSTRUCTOR_SQL,
        views,
        keyword=search.KEYWORD,
        cut_off=search.CUT_OFF,
    )


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue to CSV and read it back, including titles with special characters."""
    courses = _load_courses(spark, folder)
    export_path = run_folder(spark, "course-export")
    write_csv(courses, export_path, byte_order_mark=True)
    return read_csv(spark, export_path, courses.schema, multiline=True)


def streamed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the courses as a stream and return the recent Spark courses written to the sink."""
    source = FileStreamSource(table_path(folder, "courses"))
    output = run_folder(spark, "course-matches")
    return stream.publish_matches(
        spark, source, _load_instructors(spark, folder), output
    )


def recent_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return courses created after the search cut-off."""
    return search.filter_created_after(_load_courses(spark, folder), search.CUT_OFF)


def keyword_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return courses whose title contains "spark" (case-insensitive)."""
    return _load_courses(spark, folder).filter(
        contains_keyword("title", search.KEYWORD)
    )


def interview_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Return courses whose title matches the interview pattern."""
    return _load_courses(spark, folder).filter(matches_pattern("title", search.PATTERN))


def searchable_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lower-cased titles used for search matching."""
    return _load_courses(spark, folder).select(
        "id", F.lower("title").alias("search_title")
    )


def rounded_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw rating and the one-decimal rating used for ranking."""
    return _load_courses(spark, folder).select("id", "rating", search.rounded_rating())


def sorted_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the full catalogue by rounded rating, then newest first."""
    courses = _load_courses(spark, folder).select(
        "id", "title", search.rounded_rating(), "created"
    )
    # Using the partition ID as the last sort key lets many duplicate rows spread across tasks.
    return courses.orderBy(*search.ranking_order(), F.spark_partition_id())


def course_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Select and alias the joined course columns shown in a listing."""
    return joined_courses(spark, folder).selectExpr(
        "course_title",
        "display_name",
        "job_title",
        "rating AS course_rating",
        "created",
    )


def course_teachers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each course ID with both join keys and the instructor's name."""
    courses = _load_courses(spark, folder).selectExpr(
        "id AS course_id", "instructors_id"
    )
    instructors = _load_instructors(spark, folder).select("id", "display_name")
    return join_on(courses, instructors, "instructors_id", "id")


def joined_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five joined rows, sorted for deterministic output."""
    joined = joined_courses(spark, folder)
    return joined.orderBy(*map(F.asc_nulls_last, joined.columns)).limit(
        job.PREVIEW_ROWS
    )
