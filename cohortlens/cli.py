"""Cohort, segment and time-to-event analysis on Spark: one command per job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortlens.analyses import discover_analyses
from cohortlens.cards import job as cards
from cohortlens.cards.consumption import BillingFilter
from cohortlens.cards.stream import maintain_yearly_totals
from cohortlens.churn.job import run_study
from cohortlens.churn.stream import maintain_curve
from cohortlens.churn.value import HORIZON_MONTHS, value_customers
from cohortlens.courses import search
from cohortlens.courses.ingest import (
    COURSES_JOIN_KEY,
    INSTRUCTORS_JOIN_KEY,
    ingest_catalogue,
)
from cohortlens.courses.job import search_courses
from cohortlens.courses.stream import publish_matches
from cohortlens.flights import isolation
from cohortlens.flights.job import isolate_hot_origin, load_typed
from cohortlens.flights.lines import read_numbered_lines
from cohortlens.flights.stream import route_lines
from cohortlens.genes.job import TOP_PAIRS_LIMIT, count_gene_pairs
from cohortlens.health.job import profile_health
from cohortlens.health.stream import maintain_profile
from cohortlens.operators.cleaning import CleaningRules
from cohortlens.operators.sql import check_candidates
from cohortlens.retail.job import clean_lines, report_orders
from cohortlens.retail.orders import RULES
from cohortlens.retail.orders import SCHEMA as ORDER_SCHEMA
from cohortlens.retail.stream import maintain_hourly_orders
from cohortlens.session import build_session
from cohortlens.sources.csv_lines import ingest_csv
from cohortlens.sources.database import Database
from cohortlens.sources.tables import (
    DirectoryTableSource,
    TableSource,
    read_job_input,
    read_table,
    write_table,
)
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.survival.newton import FitError

MAX_DISPLAY_ROWS = 100
SQLITE_JDBC_CLASS = "org.sqlite.JDBC"
STREAMING_JOBS = {
    "flights": route_lines,
    "bills": maintain_yearly_totals,
    "health": maintain_profile,
    "orders": maintain_hourly_orders,
    "churn": maintain_curve,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    spark = build_session(f"cohortlens {options.command}")
    try:
        options.run(spark, options)
    except FitError as error:
        raise SystemExit(f"No model could be fitted: {error}") from error
    finally:
        spark.stop()


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler taking `(spark, options)`."""
    parser = ArgumentParser(prog="cohortlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, reads_csv: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if reads_csv:
            subparser.add_argument(
                "--multiline", action="store_true", help="CSV values hold line breaks"
            )
        return subparser

    subparser = add_command(
        "isolate-flights", _isolate_flights, "source", reads_csv=False
    )
    subparser.add_argument("--hot-origin", default=isolation.HOT_ORIGIN)
    subparser.add_argument("--partitions", type=int, default=isolation.NUM_PARTITIONS)
    subparser.add_argument("--hot-partitions", type=int, default=1)
    subparser.add_argument(
        "--output", help="write the placed lines here, one file per partition"
    )
    add_command("load-flights", _load_flights, "source", "output", reads_csv=False)

    subparser = add_command("search-courses", _search_courses, "courses", "instructors")
    _add_course_filter_args(subparser)
    subparser.add_argument(
        "--pattern", default=search.PATTERN, help="for the lower-cased title"
    )
    subparser = add_command(
        "ingest-courses", _ingest_courses, "courses", "instructors", "output"
    )
    subparser.add_argument("--courses-key", default=COURSES_JOIN_KEY)
    subparser.add_argument("--instructors-key", default=INSTRUCTORS_JOIN_KEY)
    subparser.add_argument(
        "--cut-off", default=search.CUT_OFF, help="an ISO 8601 instant"
    )

    subparser = add_command("check-cards", _inspect_card_schema)
    _add_card_source_args(subparser)
    subparser.add_argument(
        "--tables", nargs="+", default=(), help="all tables by default"
    )
    subparser = add_command("segment-gaps", _report_segment_gaps)
    _add_card_source_args(subparser)
    _add_billing_filter_args(subparser)
    subparser = add_command("extract-bills", _extract_bills)
    _add_card_source_args(subparser)
    _add_billing_filter_args(subparser)
    subparser.add_argument("output")

    for name, handler in (
        ("profile-health", _profile_health),
        ("study-churn", _run_churn_study),
    ):
        subparser = add_command(name, handler, "source", "output")
        subparser.add_argument(
            "--schema", help="the CSV columns as DDL, which spares a scan"
        )
    subparser = add_command(
        "value-customers", _estimate_customer_values, "source", "output"
    )
    subparser.add_argument(
        "--horizon", type=int, default=HORIZON_MONTHS, help="in months"
    )
    subparser.add_argument(
        "--schema", help="the CSV columns as DDL, which spares a scan"
    )

    subparser = add_command("ingest-orders", _ingest_orders, reads_csv=False)
    subparser.add_argument("exports", nargs="+")
    subparser.add_argument("output")
    subparser.add_argument(
        "--schema", default=ORDER_SCHEMA, help="the table's columns as DDL"
    )
    for name, handler in (
        ("clean-orders", _clean_orders),
        ("report-orders", _report_orders),
    ):
        subparser = add_command(name, handler, "source", "output")
        subparser.add_argument(
            "--required", nargs="*", default=RULES.required, metavar="COLUMN"
        )
        subparser.add_argument(
            "--positive", nargs="*", default=RULES.positive, metavar="COLUMN"
        )

    subparser = add_command("gene-pairs", _report_gene_pairs, "source")
    subparser.add_argument("--pairs", type=int, default=TOP_PAIRS_LIMIT)

    subparser = add_command("check-sql", _check_sql)
    subparser.add_argument("trusted", type=Path)
    subparser.add_argument("candidates", type=Path, nargs="+")
    subparser.add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("kind", choices=STREAMING_JOBS)
    _add_stream_source_args(subparser)
    subparser = add_command("watch-courses", _stream_courses)
    _add_stream_source_args(subparser)
    _add_course_filter_args(subparser)
    subparser.add_argument("--instructors", required=True)

    analyses = discover_analyses()
    subparser = add_command("analyse", _run_analysis, reads_csv=False)
    subparser.add_argument(
        "name", choices=analyses, metavar="name", help="one of those listed below"
    )
    subparser.add_argument("folder", help="where the <table>.parquet tables are")
    subparser.add_argument("--output", help="write the whole result here as Parquet")
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {f.__doc__.splitlines()[0]}" for name, f in analyses.items()
    )
    return parser


def _add_course_filter_args(parser: ArgumentParser) -> None:
    parser.add_argument("--keyword", default=search.KEYWORD)
    parser.add_argument("--cut-off", default=search.CUT_OFF, help="an ISO 8601 instant")


def _add_card_source_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source", help="a folder of tables, a SQLite file or a JDBC URL"
    )
    parser.add_argument("--jdbc-driver", help="the class that serves the JDBC URL")
    parser.add_argument(
        "--readers", type=int, default=8, help="connections per database table"
    )


def _add_billing_filter_args(parser: ArgumentParser) -> None:
    parser.add_argument("--bills", default=cards.CardTables.bills)
    parser.add_argument("--customers", default=cards.CardTables.customers)
    parser.add_argument("--currency", default=BillingFilter.currency)
    parser.add_argument("--first-month", default=BillingFilter.first_month)
    parser.add_argument("--last-month", default=BillingFilter.last_month)


def _add_stream_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or similar"
    )


def _isolate_flights(spark: SparkSession, options: Namespace) -> None:
    """Isolate a hot origin in its own partition, distribute the rest and audit the partitioning."""
    result = isolate_hot_origin(
        spark,
        options.source,
        options.hot_origin,
        options.partitions,
        options.hot_partitions,
    )
    _show_tables(result.audit.orderBy("partition_id"))
    if options.output:
        write_table(result.placed, f"{options.output}/placed")


def _load_flights(spark: SparkSession, options: Namespace) -> None:
    """Load flight lines into a typed table and quarantine malformed lines."""
    result = load_typed(read_numbered_lines(spark, options.source), options.output)
    _show_tables(result.quarantine.groupBy("status").count().orderBy("status"))


def _search_courses(spark: SparkSession, options: Namespace) -> None:
    """Find the instructor of the top-rated recent keyword match, and rank pattern matches."""
    report = search_courses(
        spark,
        options.courses,
        options.instructors,
        options.keyword,
        options.pattern,
        options.cut_off,
        multiline=options.multiline,
    )
    _show_tables(report.top_course, report.ranking)


def _ingest_courses(spark: SparkSession, options: Namespace) -> None:
    """Load untyped catalogue exports and write recent courses joined to their instructors."""
    sources = options.courses, options.instructors
    join_keys = options.courses_key, options.instructors_key
    catalogue = ingest_catalogue(
        spark, *sources, *join_keys, options.cut_off, options.multiline
    )
    _show_tables(write_table(catalogue.joined, f"{options.output}/recent_courses"))


def _inspect_card_schema(spark: SparkSession, options: Namespace) -> None:
    """List the card database's tables and columns, with data types and null statistics."""
    _show_tables(
        cards.inspect_schema(_build_card_source(spark, options), options.tables).columns
    )


def _report_segment_gaps(spark: SparkSession, options: Namespace) -> None:
    """Report the lowest-spending customer per card segment and the gaps between segments."""
    report = cards.build_gap_report(*_build_card_inputs(spark, options))
    _show_tables(report.averages, report.gaps, report.gaps_from_sql)


def _extract_bills(spark: SparkSession, options: Namespace) -> None:
    """Extract bills for one currency and period, with their segment, from the card database."""
    write_table(
        cards.extract_bills(*_build_card_inputs(spark, options)),
        f"{options.output}/bills",
    )


def _profile_health(spark: SparkSession, options: Namespace) -> None:
    """Profile health survey responses by diabetes class and save the report."""
    _show_tables(
        profile_health(
            spark, options.source, options.output, options.schema, options.multiline
        )
    )


def _run_churn_study(spark: SparkSession, options: Namespace) -> None:
    """Estimate retention, compare genders, fit two survival models and save the results."""
    _show_tables(
        run_study(
            spark, options.source, options.output, options.schema, options.multiline
        )
    )


def _estimate_customer_values(spark: SparkSession, options: Namespace) -> None:
    """Estimate each active subscriber's expected revenue over a forecast horizon."""
    read_args = options.schema, options.multiline
    _show_tables(
        value_customers(
            spark, options.source, options.output, options.horizon, *read_args
        )
    )


def _ingest_orders(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports of invoice lines into a typed table and quarantine malformed records."""
    result = ingest_csv(spark, options.exports, options.schema, options.output)
    _show_tables(result.status_counts.orderBy("status"))


def _clean_orders(spark: SparkSession, options: Namespace) -> None:
    """Write valid and rejected invoice lines to separate tables."""
    rules = CleaningRules(options.required, options.positive)
    result = clean_lines(
        spark, options.source, options.output, rules, options.multiline
    )
    _show_tables(result.rejected.groupBy("reason").count().orderBy("reason"))


def _report_orders(spark: SparkSession, options: Namespace) -> None:
    """Report orders by hour, orders by country and top products."""
    rules = CleaningRules(options.required, options.positive)
    report = report_orders(
        spark, options.source, options.output, rules, options.multiline
    )
    _show_tables(report.orders_by_hour, report.orders_by_country, report.top_products)


def _report_gene_pairs(spark: SparkSession, options: Namespace) -> None:
    """List the most frequent combinations of V gene and J gene."""
    report = count_gene_pairs(spark, options.source, options.pairs, options.multiline)
    report.pairs.show(options.pairs, truncate=False)


def _check_sql(spark: SparkSession, options: Namespace) -> None:
    """Compare the results of candidate SQL files against a trusted reference query."""
    tables = {
        name: read_table(spark, path, multiline=options.multiline)
        for name, path in options.table
    }
    candidates = {str(path): path.read_text("utf-8") for path in options.candidates}
    _show_tables(
        check_candidates(spark, options.trusted.read_text("utf-8"), candidates, tables)
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a result incrementally as files arrive, resuming from the last checkpoint."""
    _show_tables(
        STREAMING_JOBS[options.kind](
            spark, _build_stream_source(options), options.output
        )
    )


def _stream_courses(spark: SparkSession, options: Namespace) -> None:
    """Publish incoming courses whose title contains a keyword, joined to their instructors."""
    instructors = read_job_input(
        spark, options.instructors, multiline=options.multiline
    )
    source = _build_stream_source(options)
    output = options.output
    _show_tables(
        publish_matches(
            spark, source, instructors, output, options.keyword, options.cut_off
        )
    )


def _run_analysis(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in analysis on a directory of tables."""
    result = discover_analyses()[options.name](spark, options.folder)
    _show_tables(write_table(result, options.output) if options.output else result)


def _build_card_source(spark: SparkSession, options: Namespace) -> TableSource:
    if options.source.startswith("jdbc:"):
        if not options.jdbc_driver:
            raise SystemExit("A JDBC URL needs --jdbc-driver")
        return Database(spark, options.source, options.jdbc_driver, options.readers)
    if options.source.endswith((".sqlite", ".db")):
        return Database(
            spark, f"jdbc:sqlite:{options.source}", SQLITE_JDBC_CLASS, options.readers
        )
    return DirectoryTableSource(spark, options.source, options.multiline)


def _build_card_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[cards.CardTables, BillingFilter]:
    tables = cards.CardTables(
        _build_card_source(spark, options), options.bills, options.customers
    )
    return tables, BillingFilter(
        options.currency, options.first_month, options.last_month
    )


def _build_stream_source(options: Namespace) -> FileStreamSource:
    trigger_args = options.files_per_batch, options.interval
    return FileStreamSource(
        options.source, options.format, *trigger_args, options.multiline
    )


def _show_tables(*tables: DataFrame) -> None:
    for table in tables:
        table.show(MAX_DISPLAY_ROWS, truncate=False)
