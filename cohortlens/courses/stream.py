"""Streaming keyword search over incoming courses."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.courses.catalogue import COURSE_SCHEMA, join_instructors
from cohortlens.courses.search import CUT_OFF, KEYWORD, filter_created_after
from cohortlens.functions.text import contains_keyword
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.streaming.tables import BatchTable

MATCH_SCHEMA = (
    "course_id bigint, course_title string, rating double, created timestamp_ntz, "
    "display_name string, job_title string"
)


def publish_matches(
    spark: SparkSession,
    feed: FileStreamSource,
    instructors: DataFrame,
    output: str,
    keyword: str = KEYWORD,
    cut_off: str = CUT_OFF,
) -> DataFrame:
    """Join matching courses to their instructors, append them to `matches` and return that table.

    The join runs per micro-batch, so a hot instructor key in a batch is split across several tasks.
    """
    recent_courses = filter_created_after(feed.read(spark, COURSE_SCHEMA), cut_off)
    sink = BatchTable(spark, f"{output}/matches", MATCH_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(
            join_instructors(batch_df, instructors).drop("instructors_id"), batch_id
        )

    feed.run_batches(
        recent_courses.filter(contains_keyword("title", keyword)),
        "append",
        write_batch,
        output,
    )
    return sink.read()
