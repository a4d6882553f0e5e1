"""End-to-end tests that run the jobs on exported files through the CLI and check their reports."""

import csv
import re
from pathlib import Path

import pytest

from cohortlens.churn import expected_sql as churn_sql
from cohortlens.churn import queries as churn
from cohortlens.churn.cohort import SCHEMA as CHURN_SCHEMA
from cohortlens.churn.job import encode_cohort, run_study
from cohortlens.churn.survival_queries import key_metrics
from cohortlens.cli import build_parser
from cohortlens.courses.job import search_courses
from cohortlens.flights.job import isolate_hot_origin
from cohortlens.genes.job import count_gene_pairs
from cohortlens.health import expected_sql as health_sql
from cohortlens.retail import expected_sql as retail_sql
from cohortlens.sources.csv_files import read_csv, write_csv
from cohortlens.sources.tables import load
from cohortlens.survival.newton import FitError
from tests.helpers import assert_matches_sql, assert_same_rows

# Synthetic CSV exports.
FLIGHTS_CSV = """date,delay,distance,origin,destination
01010900,5,300,BOS,ATL
01011000,,400,ATL,BOS
date,delay,distance,origin,destination
01011100,NA,500,atl,BOS

01011200,-3,600,ATL,SFO
"""
COURSES_CSV = '''id,title,rating,created,instructors_id
1,Spark at the cut-off,5.0,2018-01-01T00:00:00Z,1
2,"PySpark, ""fast""",4.7,2018-01-01T00:00:01Z,2
3,Spark unrated,n/a,2019-01-01T00:00:00Z,1
4,Spark without teacher,4.9,2019-01-01T00:00:00Z,9
5,Older interview,4.34,2015-01-01T00:00:00Z,1
6,"Newer
INTERVIEWING",4.26,2016-01-01T00:00:00Z,
7,Interviews,4.35,soon,1
'''
INSTRUCTORS_CSV = "id,display_name,job_title\n1,Ada,Analyst\n2,Bo,Engineer\n"
READS_CSV = """read_id,v_call,j_call
1,V1*01,J1
1,V1*01,J1
2,V1,J1*02
3,V2,J1
4,,J1
4,,J1
5,V1,*01
"""


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command on the test SparkSession and return its stdout."""

    def run_command(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def file(tmp_path):
    def write(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write


@pytest.fixture
def export(spark, tiny, tmp_path):
    """Write a table as CSV with PascalCase headers (e.g. `TotalCharges`) and return the path."""

    def write(table_name):
        df = load(spark, tiny, table_name)
        headers = (re.sub("_(?=[A-Z])", "", name.title()) for name in df.columns)
        write_csv(df.toDF(*headers), str(tmp_path / table_name))
        return str(tmp_path / table_name)

    return write


def read_csv_records(directory: Path) -> list[dict]:
    contents = (part.read_text("utf-8-sig") for part in sorted(directory.glob("*.csv")))
    return [
        record
        for content in contents
        for record in csv.DictReader(content.splitlines())
    ]


def test_isolates_hot_origin_from_text_file(spark, file, run, tmp_path):
    source = file("flights.csv", FLIGHTS_CSV)
    lines = FLIGHTS_CSV.splitlines()
    result = isolate_hot_origin(spark, source)
    assert_same_rows(result.audit, [(0, 2, 2), (1, 2, 0), (2, 0, 0), (3, 1, 0)])
    assert result.first_lines == [lines[2], lines[6], lines[1], "", lines[4]]
    assert result.placed.rdd.getNumPartitions() == 4

    options = "--hot-origin=BOS", "--partitions=2", f"--output={tmp_path}"
    stdout = run("isolate-flights", source, *options)
    assert re.search(r"\|0 +\|1 +\|1 +\|\n\|1 +\|4 +\|0 ", stdout)
    assert len(list(tmp_path.glob("placed/*.parquet"))) == 2


def test_typed_flight_load_overwrites_both_outputs(spark, file, run, tmp_path):
    for _ in range(2):
        run("load-flights", file("flights.csv", FLIGHTS_CSV), tmp_path)
    flights = spark.read.parquet(f"{tmp_path}/flights").select("departure", "delay")
    assert_same_rows(flights, [("01010900", 5), ("01011000", None), ("01011200", -3)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(2, "01011100,NA,500,atl,BOS", "bad_delay"), (3, "", "field_count")],
    )


def test_course_search_with_string_rating_and_date(spark, file, run):
    sources = file("courses.csv", COURSES_CSV), file("instructors.csv", INSTRUCTORS_CSV)
    report = search_courses(spark, *sources, multiline=True)
    assert_same_rows(
        report.top_course.select("title", "display_name"), [('PySpark, "fast"', "Bo")]
    )
    ranking = report.ranking.select("place", "id", "course_rating")
    assert_same_rows(ranking, [(1, 7, 4.4), (2, 6, 4.3), (3, 5, 4.3)])
    assert len(report.joined_preview) == 5
    assert [spark.table(view).count() for view in ("courses", "joined_courses")] == [
        7,
        5,
    ]
    assert "Analyst" in run(
        "search-courses", *sources, "--cut-off=2017-12-31", "--multiline"
    )


def test_card_commands(spark, run, tiny, tmp_path):
    assert "transacted_at" in run("check-cards", tiny, "--tables", "card_transactions")
    stdout = run("segment-gaps", tiny, "--first-month=201201", "--last-month=201412")
    assert all(
        name in stdout for name in ("annual_avg_consumption", "SME-LAM", "diff_sme_lam")
    )
    run("extract-bills", tiny, tmp_path, "--last-month=201301")
    months = spark.read.parquet(f"{tmp_path}/bills").select("year_month").distinct()
    assert_same_rows(months, [("201301",)])
    with pytest.raises(SystemExit, match="--jdbc-driver"):
        run("check-cards", "jdbc:unknown:cards")


def test_health_report(spark, run, export, tiny, tmp_path):
    source = export("health_indicators")
    output = tmp_path / "report"
    for _ in range(2):
        run("profile-health", source, output)
    for name, sql in {
        "class_distribution": health_sql.CLASS_DISTRIBUTION,
        "means_programmatic": health_sql.INDICATOR_MEANS,
        "means_sql": health_sql.INDICATOR_MEANS,
        "means_comparison": health_sql.MEANS_RECONCILIATION,
    }.items():
        assert_matches_sql(read_csv(spark, str(output / name)), sql, tiny)
        classes = [record["diabetes_012"] for record in read_csv_records(output / name)]
        assert classes == sorted(classes)
    assert "bmi: double" in (output / "schema.txt").read_text()
    assert (output / "observations.txt").read_text().count("Evidence: avg_") == 3
    assert (output / "previews.txt").read_text().count("diabetes_012") == 4


@pytest.mark.parametrize(
    "schema", [[], ["--schema", CHURN_SCHEMA]], ids=["inferred", "given"]
)
def test_churn_study(spark, run, export, tiny, tmp_path, schema):
    output = tmp_path / "study"
    write_csv(spark.range(3), str(output / "silver"))
    run("study-churn", export("churn_accounts"), output, *schema)

    # Match the exported data: CSV does not distinguish empty strings from nulls.
    reference_dir = str(tmp_path / "exported")
    accounts = load(spark, tiny, "churn_accounts").replace("", None)
    accounts.write.parquet(f"{reference_dir}/churn_accounts.parquet")

    metrics = key_metrics(spark, reference_dir).first()
    text = (output / "key_metrics.txt").read_text()
    assert all(f": {count}\n" in text for count in metrics[:2])
    assert all(f": {value:.4f}\n" in text for value in metrics[2:])
    assert f"{metrics.km_median:.4f}" in (output / "median.txt").read_text()
    silver = read_csv_records(output / "silver")
    assert len(silver) == metrics.silver_rows
    assert {
        row["total_charges_num"] for row in silver if row["total_charges"] == " "
    } == {""}
    for name, sql in {
        "survival_curve": churn_sql.RETENTION_CURVE,
        "logrank_gender": churn_sql.LOGRANK_BY_GENDER,
    }.items():
        assert_matches_sql(read_csv(spark, str(output / name)), sql, reference_dir)
    assert [
        len(read_csv_records(output / name)) for name in ("cox_summary", "aft_summary")
    ] == [4, 11]
    assert len(list(output.glob("*_summary/*.csv"))) == 2


def test_churn_study_writes_nothing_when_fit_fails(spark, tiny, tmp_path):
    accounts = load(spark, tiny, "churn_accounts").filter("tech_support != 'Yes'")
    accounts.write.parquet(f"{tmp_path}/accounts")
    with pytest.raises(FitError, match="constant .* techSupport_Yes"):
        run_study(spark, f"{tmp_path}/accounts", f"{tmp_path}/study")
    assert not (tmp_path / "study").exists()


def test_encoded_cohort_matches_indicator_lookup(spark, awkward, tmp_path):
    encoded, indicators = encode_cohort(
        churn.silver_table(spark, awkward), str(tmp_path)
    )
    lookup = read_csv_records(tmp_path / "legend")
    assert [row["indicator"] for row in lookup] == encoded.columns[3:]
    assert {"Yes", "yes", "YES", "Yes "} <= {row["level"] for row in lookup}
    wide_df = churn.encoded_cohort(spark, awkward)
    assert_same_rows(encoded, wide_df)
    expected = [(*row[:3], "".join(map(str, row[3:]))) for row in wide_df.collect()]
    assert_same_rows(churn.indicator_strings(spark, awkward), expected)
    assert len(indicators) == len(lookup)


def test_order_report_and_cleaning(spark, run, export, tiny, tmp_path):
    source = export("retail_lines")
    output = tmp_path / "report"
    run("clean-orders", source, output)
    clean, rejected = (
        spark.read.parquet(f"{output}/{name}") for name in ("clean", "rejected")
    )
    assert clean.count() + rejected.count() == load(spark, tiny, "retail_lines").count()

    run("report-orders", source, output)
    assert (output / "cleaning.txt").read_text().endswith(f": {rejected.count()}\n")
    schema = "label string, total bigint, share double"
    products = read_csv(spark, f"{output}/top_products", schema)
    assert_matches_sql(
        products.toDF("stock_code", "units", "share"), retail_sql.TOP_PRODUCTS, tiny
    )
    for name in ("orders_by_hour", "orders_by_country"):
        assert sum(
            float(row["share"]) for row in read_csv_records(output / name)
        ) == pytest.approx(1)

    run("report-orders", source, output, "--required", "--positive")
    assert (output / "cleaning.txt").read_text().endswith(": 0\n")


def test_malformed_export_splits_into_clean_and_rejected_rows(
    spark, run, file, tmp_path
):
    # Synthetic export with reordered columns, an unclosed quote and a date in another format.
    header = "InvoiceNo,StockCode,Description,UnitPrice,InvoiceDate,Quantity,CustomerID,Country\n"
    valid = "1,A,mug,2,2021-03-04 08:26:00,11,17850.0,Peru\n"
    malformed = valid.replace("mug", '"mug') + valid.replace(
        "2021-03-04 08:26:00", "12/1/2010 8:26"
    )
    source = file("lines.csv", header + malformed + valid * 9998)
    output = tmp_path / "report"
    run("clean-orders", source, output)
    clean, rejected = (
        spark.read.parquet(f"{output}/{name}") for name in ("clean", "rejected")
    )
    assert clean.filter("quantity = 11 AND customer_id = 17850").count() == 9998
    expected = [
        ("missing_invoice_date", None),
        ("unreadable", {"invoice_date": "12/1/2010 8:26"}),
    ]
    assert_same_rows(rejected.select("reason", "unreadable"), expected)

    run("report-orders", source, output)
    assert re.findall(r"\d+", (output / "cleaning.txt").read_text()) == ["1", "2"]
    assert read_csv_records(output / "top_products")[0]["total"] == str(11 * 9998)


def test_gene_pairs(spark, file, run):
    report = count_gene_pairs(spark, file("reads.csv", READS_CSV), pairs=1)
    assert_same_rows(report.pairs, [(1, "V1", "J1", 2, 2 / 3)])
    assert report.reads_without_gene == 2
    assert "V2" in run("gene-pairs", file("reads.csv", READS_CSV))


def test_generated_sql_is_validated_against_reference(spark, tiny):
    results = {
        row.candidate: row for row in churn.generated_sql_check(spark, tiny).collect()
    }
    reference_rows = set(spark.sql(churn.REFERENCE_SQL).collect())
    mismatch_count = len(
        reference_rows
        - set(spark.sql(churn.CANDIDATE_SQL["wrong_aggregate"]).collect())
    )
    assert {name: row[1:4] for name, row in results.items()} == {
        "rephrased": ("match", 0, 0),
        "wrong_column": ("error", None, None),
        "wrong_aggregate": ("mismatch", mismatch_count, mismatch_count),
        "wrong_category": ("mismatch", len(reference_rows), 0),
    }
    assert "churned" in results["wrong_column"].detail
    assert "aggregation" in results["wrong_aggregate"].detail
    assert "category" in results["wrong_category"].detail


def test_check_sql_command_validates_sql_files(file, run):
    reference = file("trusted.sql", "SELECT count(*) FROM people;")
    candidate = file("candidate.sql", "SELECT max(id) FROM people")
    stdout = run(
        "check-sql",
        reference,
        candidate,
        "--table",
        "people",
        file("p.csv", INSTRUCTORS_CSV),
    )
    assert "|match" in stdout


def test_stream_commands(run, tiny, tmp_path):
    assert "survival" in run(
        "stream", "churn", f"{tiny}/churn_accounts.parquet", tmp_path / "a"
    )
    instructors_option = f"--instructors={tiny}/instructors.parquet"
    stdout = run(
        "watch-courses", f"{tiny}/courses.parquet", tmp_path / "b", instructors_option
    )
    assert "spark" in stdout.lower()


def test_builtin_analyses_are_listed_and_run(spark, run, capsys, tiny, tmp_path):
    with pytest.raises(SystemExit):
        run("analyse", "--help")
    assert "churn.cox_risk_scores: Every remaining customer" in capsys.readouterr().out
    assert "bad_label" in run(
        "analyse", "churn.cohort_funnel", tiny, "--output", tmp_path
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), churn_sql.COHORT_FUNNEL, tiny)
