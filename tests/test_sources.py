"""Tests for CSV, plain text and JDBC input and output."""

import math
import random
import re
from datetime import date, datetime
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from cohortlens.cards.consumption import BillingFilter
from cohortlens.cards.job import (
    CardTables,
    inspect_schema,
    extract_bills,
    build_gap_report,
)
from cohortlens.plans.literals import create_literal_df
from cohortlens.sources import csv_files
from cohortlens.sources.csv_files import read_csv, read_csv_as_text, write_csv
from cohortlens.sources.csv_types import infer_column_kinds
from cohortlens.sources.database import Database
from cohortlens.sources.tables import DirectoryTableSource, write_table
from cohortlens.sources.text_files import read_data_lines
from tests.helpers import assert_same_rows, get_executed_plan, settings

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
# Synthetic card tables, with the column names of a database that does not use snake case.
CARD_TABLES = {
    "accounts": (
        "CustomerID bigint, Segment string, Currency string",
        [(1, "SME", "CZK"), (2, "LAM", "CZK"), (3, "KAM ", "CZK"), (4, "KAM", "CZK ")]
        + [(5, "KAM", "czk"), (2**40, None, "CZK")],
    ),
    "bills": (
        "CustomerID bigint, Date string, Consumption double",
        [
            (1, "201301", 10.5),
            (1, "201301", 10.5),
            (1, "201312 ", 9.0),
            (2, "201305 ", 4.0),
        ]
        + [
            (3, "201312", 1.0),
            (4, "201312", 2.0),
            (5, "201312", 2.0),
            (2**40, "201306", None),
        ]
        + [(None, "201301", 1.0), (2, "201401", 7.0)],
    ),
}


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_round_trips_special_characters(spark, tmp_path, byte_order_mark):
    # Generate titles from the characters most likely to break CSV parsing.
    rng = random.Random(3)
    alphabet = ["a", "é", "😀", "\ufeff", "\x00", "\x85", *" ,\"\\\n\r\t#'"]
    titles = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(4000)]
    timestamp = datetime(1500, 2, 28, 2, 30, 0, 123_456)
    rows = [
        (title, 0.1 + 0.2, timestamp, title) for title in [*titles, None, "x" * 100_000]
    ]
    df = create_literal_df(
        spark, rows, "first string, n double, at timestamp_ntz, last string"
    )
    for _ in range(2):
        write_csv(df, str(tmp_path), byte_order_mark=byte_order_mark)

    normalized_titles = [
        (row[0] and re.sub("\r\n?", "\n", row[0])) or None for row in rows
    ]
    expected = [(title, 0.1 + 0.2, timestamp, title) for title in normalized_titles]
    actual_df = read_csv(spark, str(tmp_path), df.schema, multiline=True)
    assert_same_rows(actual_df, expected, tolerance=0)
    assert read_csv(spark, str(tmp_path), multiline=True).columns == df.columns
    for file in tmp_path.glob("*.csv"):
        assert file.read_bytes().startswith(
            b"\xef\xbb\xbf" if byte_order_mark else b"first,"
        )


def test_csv_files_are_written_in_order(spark, tmp_path):
    write_csv(spark.range(500).repartition(4), str(tmp_path), order=["id"])
    lines = [
        line
        for f in sorted(tmp_path.glob("*.csv"))
        for line in f.read_text().split()[1:]
    ]
    assert lines == [str(number) for number in range(500)]


def test_ordered_write_caps_file_count_to_keep_names_sortable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_MAX_ORDERED_TASKS", 3)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        test_csv_files_are_written_in_order(spark, tmp_path)
    assert len(list(tmp_path.glob("*.csv"))) == 3


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write, name):
    existing_file = tmp_path / name
    existing_file.write_text("keep")
    for path in (tmp_path, existing_file):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert existing_file.read_text() == "keep"


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,text\n" + '1,"a,""b"""\n' * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(df, [(1, 'a,"b"')] * 1000)


@pytest.mark.parametrize("schema", [None, "n int, text string"])
@pytest.mark.parametrize("stray", ['"unclosed', '12" ruler'])
def test_unbalanced_quote_does_not_corrupt_other_lines(spark, tmp_path, schema, stray):
    # Synthetic file with one malformed line.
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "1,a\n" * 10 + f"2,{stray}\n" + "1,a\n" * 9989
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        df = read_csv(spark, str(tmp_path), schema)
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(df.groupBy("n").count(), [(1, 9999), (2, 1)])


def test_unclosed_quote_raises_in_multiline_mode(spark, tmp_path):
    # Synthetic files: one unclosed quote, two that would pair up, and a harmless inch mark.
    files = {"one": '1,"a\n2,b\n', "two": '1,"a\n2,"b\n', "inch": '1,12" ruler\n'}
    for name, text in files.items():
        (tmp_path / name).write_text(f"n,text\n{text}")
    with pytest.raises(ValueError, match="never closed in .*one"):
        read_csv(spark, f"{tmp_path}/one", multiline=True)
    with pytest.raises(Py4JJavaError, match="Unescaped quote"):
        read_csv(spark, f"{tmp_path}/two", multiline=True).collect()
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/inch", multiline=True), [(1, '12" ruler')]
    )


def test_schema_fields_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",Unit Price,CustomerID\n0,2.5,17850.0\n1,free,7.5\n2,,\n"
    )
    path = str(tmp_path)
    schema = "customer_id bigint, unit_price double"
    malformed_values = {"customer_id": "7.5", "unit_price": "free"}
    expected = [(17850, 2.5, None), (None, None, malformed_values), (None, None, None)]
    assert read_csv(spark, path, schema, keep_unreadable=True).collect() == expected
    with pytest.raises(ValueError, match="one column 'quantity'"):
        read_csv(spark, path, "quantity int")
    (tmp_path / "b.csv").write_text(",CustomerID,Unit Price\n0,1,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, path, schema).collect()


def test_infers_bigint_timestamp_date_and_boolean_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,at,day,flag,never\n"
        "1000000000000000000,2018-01-01T01:00:00+01:00,2020-02-29,TRUE,2020-02-29\n"
        "-9223372036854775808,2019-05-06 07:08:09.5,,false,2021-02-29\n"
    )
    expected = [
        (10**18, datetime(2018, 1, 1), date(2020, 2, 29), True, "2020-02-29"),
        (-(2**63), datetime(2019, 5, 6, 7, 8, 9, 500_000), None, False, "2021-02-29"),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)), expected)


def test_type_inference_uses_all_values_in_all_files(spark, tmp_path):
    columns = {
        "whole": ("-1", "+007", "integer"),
        "huge": ("1", "9" * 30, "integer"),
        "mixed": ("1", "1e3", "double"),
        "special": ("NaN", "-Infinity", "double"),
        "spoilt": ("1.5", "n/a", "string"),
        "suffix": ("1.5", "7d", "string"),
        "blank": ("1", " ", "string"),
        "nothing": ("", "", "string"),
    }
    for part in (0, 1):
        values = ",".join(column[part] for column in columns.values())
        (tmp_path / f"{part}.csv").write_text(f"{','.join(columns)}\n{values}\n")
    expected = [
        (position, name, type_name, 2 if first_value else 0)
        for position, (name, (first_value, _, type_name)) in enumerate(columns.items())
    ]
    assert_same_rows(
        infer_column_kinds(read_csv_as_text(spark, str(tmp_path))), expected
    )
    typed_df = read_csv(spark, str(tmp_path)).select(
        "whole", "huge", "mixed", "special"
    )
    assert_same_rows(
        typed_df, [(-1, "1", 1.0, math.nan), (7, "9" * 30, 1000.0, -math.inf)]
    )


def test_last_row_can_change_inferred_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c,d\n" + "1,1,,x\n" * 5000 + "n/a,1.5,7,7\n")
    expected = [("a", "string"), ("b", "double"), ("c", "bigint"), ("d", "string")]
    assert read_csv(spark, str(tmp_path)).dtypes == expected


@pytest.mark.parametrize("split_bytes", [100, 10**8])
def test_text_lines_are_numbered_by_file_name_then_position(
    spark, tmp_path, either_size, split_bytes
):
    data = ["", "HEAD", "head ", "", *(f"line {number % 400}" for number in range(900))]
    files = {
        "a.txt": [],
        "b c.txt": data[:5],
        "d.txt": data[5:800],
        "e.txt": data[800:],
    }
    for name, lines in files.items():
        text = (
            "".join(f"{line}\n" for line in ["head", *lines, "head"]) if lines else ""
        )
        (tmp_path / name).write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(read_data_lines(spark, str(tmp_path)), enumerate(data))


def test_text_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.txt").write_text("head\n" + "line\n" * 100)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        read_data_lines(spark, str(tmp_path))
    )


@pytest.fixture(scope="module")
def database(spark):
    """Load the card tables into the embedded Derby database that ships with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex};create=true"
    for name, (schema, rows) in CARD_TABLES.items():
        create_literal_df(spark, rows, schema).write.jdbc(
            url, name, properties={"driver": DERBY_DRIVER}
        )
    return Database(spark, url, DERBY_DRIVER, readers=3)


@pytest.fixture
def csv_folder(spark, tmp_path):
    for name, (schema, rows) in CARD_TABLES.items():
        write_csv(create_literal_df(spark, rows, schema), f"{tmp_path}/{name}.csv")
    return DirectoryTableSource(spark, str(tmp_path))


@pytest.fixture(params=["database", "csv_folder"])
def source(request):
    return request.getfixturevalue(request.param)


def test_inspect_schema_reports_source_tables_and_columns(source):
    report = inspect_schema(source, ["bills"])
    assert [name.lower() for name in report.table_names] == ["accounts", "bills"]
    assert_same_rows(
        report.columns.drop("table_name", "is_nullable", "row_count"),
        [
            (0, "CustomerID", "bigint", 1),
            (1, "Date", "string", 0),
            (2, "Consumption", "double", 1),
        ],
    )


def test_case_and_trailing_spaces_are_significant_in_every_source(source):
    tables = CardTables(source, "bills", "accounts")
    expected = [(1, "SME", "201301", 10.5)] * 2 + [
        (2, "LAM", "201305 ", 4.0),
        (3, "KAM ", "201312", 1.0),
        (2**40, None, "201306", None),
    ]
    assert_same_rows(extract_bills(tables, BillingFilter()), expected)
    report = build_gap_report(tables, BillingFilter())
    assert report.averages.collect() == [
        (None, None),
        ("KAM ", 1.0),
        ("LAM", 4.0),
        ("SME", 21.0),
    ]
    assert_same_rows(
        report.gaps, [("SME-LAM", 17.0), ("LAM-KAM", None), ("KAM-SME", None)]
    )
    assert_same_rows(report.gaps_from_sql, [(17.0, None, None)])


def test_numeric_year_month_values_are_read_as_strings(csv_folder, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "CustomerID,Date,Consumption\n1,201312,2.5\n1,201401,3\n"
    )
    bills_df = extract_bills(
        CardTables(csv_folder, "plain", "accounts"), BillingFilter()
    )
    assert_same_rows(bills_df, [(1, "SME", "201312", 2.5)])


@pytest.mark.parametrize("bounds", [None, (1, 4), (-900, -100), (2**41, 2**42)])
def test_partitioned_jdbc_read_returns_each_row_once_for_any_bounds(database, bounds):
    bills_df = database.read("bills", "CustomerID", bounds=bounds)
    assert bills_df.rdd.getNumPartitions() == 3
    assert_same_rows(bills_df, CARD_TABLES["bills"][1])


def test_jdbc_pushes_down_only_prefix_filters_for_strings(database):
    df = database.read("accounts", prefixes={"Currency": "CZK"}).filter(
        "Segment = 'KAM'"
    )
    pushed_filters = re.search("PushedFilters: (.*?)]", get_executed_plan(df)).group(1)
    assert "StringStartsWith(Currency,CZK)" in pushed_filters
    assert "EqualTo" not in pushed_filters


def test_missing_table_error_includes_table_name(csv_folder):
    with pytest.raises(LookupError, match="no table 'absent'"):
        csv_folder.read("absent")
