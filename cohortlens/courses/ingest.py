"""Ingest the catalogue's untyped CSV exports into a single table of recent courses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.courses.catalogue import cast_course_columns
from cohortlens.courses.search import CUT_OFF, filter_created_after
from cohortlens.functions.names import column, snake_case
from cohortlens.plans.joins import join_on
from cohortlens.plans.overlap import run_concurrently
from cohortlens.sources.tables import read_job_input

log = logging.getLogger(__name__)

COURSES_JOIN_KEY = "instructors_id"
INSTRUCTORS_JOIN_KEY = "id"


@dataclass(frozen=True)
class Catalogue:
    """Recent courses joined to their instructors, and the inferred schema of each export."""

    joined: DataFrame
    courses_schema: StructType
    instructors_schema: StructType


def ingest_catalogue(
    spark: SparkSession,
    courses_source: str,
    instructors_source: str,
    courses_key: str = COURSES_JOIN_KEY,
    instructors_key: str = INSTRUCTORS_JOIN_KEY,
    cut_off: str = CUT_OFF,
    multiline: bool = False,
) -> Catalogue:
    """Load both exports and join courses created strictly after `cut_off` to their instructors.

    Both schemas are inferred from all rows and logged. Timestamps are normalised to UTC regardless
    of their source offset. Rows with a null join key or creation time are dropped, and duplicates
    are preserved. The course join key is returned as `instructors_id` and the instructor join key
    as `matched_id`. If either key is a string column, both are compared as strings.
    """
    courses, instructors = run_concurrently(
        spark,
        lambda: read_job_input(spark, courses_source, multiline=multiline),
        lambda: read_job_input(spark, instructors_source, multiline=multiline),
    )
    log.info("Courses: %s", courses.schema.simpleString())
    log.info("Instructors: %s", instructors.schema.simpleString())

    join_sides = (courses, snake_case(courses_key)), (
        instructors,
        snake_case(instructors_key),
    )
    has_string_key = any((key, "string") in df.dtypes for df, key in join_sides)
    left_key, right_key = (
        column(key).cast("string") if has_string_key else column(key)
        for _, key in join_sides
    )
    recent_courses = filter_created_after(cast_course_columns(courses), cut_off).select(
        column("id").alias("course_id"),
        column("title").alias("course_title"),
        "rating",
        "created",
        left_key.alias("instructors_id"),
    )
    instructor_lookup = instructors.select(
        right_key.alias("matched_id"), "display_name", "job_title"
    )
    joined = join_on(recent_courses, instructor_lookup, "instructors_id", "matched_id")
    return Catalogue(joined, courses.schema, instructors.schema)
