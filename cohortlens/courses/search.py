"""Course title search and ranking. Nulls sort last, and ties are broken deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.courses.catalogue import select_instructor_columns
from cohortlens.functions.dates import utc_timestamp_literal
from cohortlens.functions.numbers import finite
from cohortlens.functions.text import matches_pattern
from cohortlens.operators.numbering import add_row_numbers
from cohortlens.operators.ranking import top_k
from cohortlens.plans.storage import snapshot_with_count, get_rows_per_task

KEYWORD = "spark"
PATTERN = "interviews?"
CUT_OFF = "2018-01-01T00:00:00"

TOP_INSTRUCTOR_SQL = """
    SELECT display_name, job_title
    FROM joined_courses
    WHERE contains(lower(course_title), :keyword) AND created > CAST(:cut_off AS TIMESTAMP_NTZ)
    ORDER BY if(abs(rating) < double('infinity'), rating, NULL) DESC, course_id, course_title,
             created, display_name NULLS LAST, job_title NULLS LAST
    LIMIT 1
"""


def filter_created_after(courses: DataFrame, cut_off: str) -> DataFrame:
    """Return courses created strictly after the ISO 8601 timestamp `cut_off`."""
    return courses.filter(F.col("created") > utc_timestamp_literal(cut_off))


def get_top_instructors(
    courses: DataFrame,
    instructors: DataFrame,
    keywords: Sequence[str],
    k: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the `k` top-rated course-instructor pairs for each title keyword.

    Ties are broken by `course_id`, the course columns in `extra_cols`, then name and job title.
    For each instructor, only the top `k` courses per keyword and the first `k` instructor records
    can appear in the result. Pruning both sides to these rows before the join avoids hot keys
    without changing the result. Instructors with no matching course are filtered out before their
    records are ranked.
    """
    lower_title = F.col("lower_title")
    match_exprs = (
        F.when(lower_title.contains(keyword.lower()), keyword)
        for keyword in dict.fromkeys(keywords)
    )
    matches = (
        courses.withColumn("lower_title", F.lower("title"))
        .select(
            F.explode(F.array(*match_exprs)).alias("keyword"),
            F.col("id").alias("course_id"),
            finite("rating").alias("rating"),
            *extra_cols,
            "instructors_id",
        )
        .filter("keyword IS NOT NULL")
    )

    course_order = [
        F.desc_nulls_last("rating"),
        *map(F.asc_nulls_last, ["course_id", *extra_cols]),
    ]
    instructor_order = [F.asc_nulls_last("display_name"), F.asc_nulls_last("job_title")]
    top_courses = top_k(matches, course_order, k, ["keyword", "instructors_id"]).drop(
        "place"
    )
    candidates, candidate_count = snapshot_with_count(top_courses)
    if candidate_count <= get_rows_per_task(courses.sparkSession):
        candidates = F.broadcast(candidates)
    matched_instructors = select_instructor_columns(instructors).join(
        candidates, "instructors_id", "left_semi"
    )
    pruned_instructors = top_k(
        matched_instructors, instructor_order, k, ["instructors_id"]
    ).drop("place")
    joined = candidates.join(pruned_instructors, "instructors_id")
    return top_k(joined, course_order + instructor_order, k, ["keyword"]).select(
        "keyword",
        "place",
        "course_id",
        "rating",
        *extra_cols,
        "display_name",
        "job_title",
    )


def rank_by_pattern(
    courses: DataFrame, pattern: str, k: int | None = None
) -> DataFrame:
    """Rank courses whose title matches `pattern` by one-decimal rating, then newest first.

    `place` is 1-based. If `k` is None, all matches are ranked.
    """
    matches = courses.filter(matches_pattern("title", pattern)).select(
        "id", "title", rounded_rating(), "created"
    )
    order_by = ranking_order()
    ranked = (
        add_row_numbers(matches, order_by, "place", 1)
        if k is None
        else top_k(matches, order_by, k)
    )
    return ranked.select("place", *matches.columns)


def ranking_order() -> list[Column]:
    """Return the sort keys: `course_rating` and `created` descending, then `id` and `title`."""
    return [
        F.desc("course_rating"),
        F.desc("created"),
        F.asc("id"),
        F.asc_nulls_last("title"),
    ]


def rounded_rating() -> Column:
    """Return `rating` as `course_rating` using decimal half-up rounding, so 4.35 becomes 4.4."""
    return F.round(finite("rating"), 1).alias("course_rating")
