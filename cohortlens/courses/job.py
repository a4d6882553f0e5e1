"""Entry point for the course search job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.courses import search
from cohortlens.courses.catalogue import cast_course_columns, join_instructors
from cohortlens.operators.sql import register_views
from cohortlens.sources.tables import read_job_input

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
TOP_COURSES_LIMIT = 5


@dataclass(frozen=True)
class SearchReport:
    """Search results: a join preview, the top keyword match and the top pattern matches."""

    joined_preview: list[Row]
    top_course: DataFrame
    ranking: DataFrame


def search_courses(
    spark: SparkSession,
    courses_source: str,
    instructors_source: str,
    keyword: str = search.KEYWORD,
    pattern: str = search.PATTERN,
    cut_off: str = search.CUT_OFF,
    courses_schema: str | None = None,
    instructors_schema: str | None = None,
    multiline: bool = False,
) -> SearchReport:
    """Find the instructor of the top `keyword` course after `cut_off`, and rank `pattern` matches.

    Sources are Parquet or CSV with a header. CSV schemas are inferred unless provided. The views
    `courses` and `joined_courses` remain registered for ad hoc SQL queries.
    """
    courses = cast_course_columns(
        read_job_input(spark, courses_source, courses_schema, multiline=multiline)
    )
    instructors = read_job_input(
        spark, instructors_source, instructors_schema, multiline=multiline
    )
    joined = join_instructors(courses, instructors)
    register_views({"courses": courses, "joined_courses": joined})
    preview = joined.take(PREVIEW_ROWS)
    log.info("First joined rows: %s", preview)

    recent_courses = search.filter_created_after(courses, cut_off)
    return SearchReport(
        joined_preview=preview,
        top_course=search.get_top_instructors(
            recent_courses, instructors, [keyword], 1, ["title", "created"]
        ),
        ranking=search.rank_by_pattern(courses, pattern, TOP_COURSES_LIMIT),
    )
