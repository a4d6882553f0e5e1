"""Tests for ingesting malformed and untyped CSV exports. All test data is synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from cohortlens.cli import build_parser
from cohortlens.courses.ingest import ingest_catalogue
from cohortlens.retail.orders import SCHEMA as ORDER_SCHEMA
from cohortlens.sources.csv_lines import ingest_csv, read_validated_lines
from tests.helpers import assert_same_rows, get_executed_plan, settings

SCHEMA = "item string, unit_count int"
COURSES_CSV = """Id,Title,Rating,Created,TeacherNo
9000000000000000001," ""Big"", ",4.5,2018-01-01T02:00:00.000001+02:00,1
2,At the cut-off,4,2018-01-01T02:00:00+02:00,1
3,Late in the west,3,2017-12-31T23:30:00-01:00,2
4,Undated,5,,1
5,No teacher,5,2020-01-01T00:00:00Z,
"""
INSTRUCTORS_CSV = (
    "staff_no,display_name,job_title\n1,Ada,\n2,Bo,Tutor\n2,Bo,Tutor\n,Cy,Guest\n"
)


@pytest.fixture
def export(tmp_path):
    """Write each string to its own CSV file in a new directory and return the directory path."""

    def write(name, *contents):
        (directory := tmp_path / name).mkdir()
        for index, content in enumerate(contents):
            (directory / f"{index}.csv").write_text(content, "utf-8", newline="")
        return str(directory)

    return write


def test_quarantines_only_malformed_lines(spark, export, tmp_path, either_size):
    valid = {
        '12" ruler,1': ('12" ruler', 1),
        '"a, ""b""",2': ('a, "b"', 2),
        ' "padded" ,"3"': (' "padded" ', 3),
        '"",': (None, None),
    }
    malformed = [
        ('"cut,4', "open_quote", None, None),
        ('a,b,"cut""', "open_quote", None, None),
        ('"early"close,4', "open_quote", None, None),
        ("", "field_count", None, None),
        ("pen,many,extra", "field_count", None, None),
        ("pen,48 pcs", "bad_value", "unit_count", "48 pcs"),
        ("pen,3000000000", "bad_value", "unit_count", "3000000000"),
    ]
    lines = ["item,unit_count", *(line for line, *_ in malformed), *valid]
    source = export("twice", "\n".join(lines * 2))
    result = ingest_csv(spark, [source], SCHEMA, str(tmp_path / "out"))
    assert_same_rows(result.typed, [*valid.values()] * 2)
    assert_same_rows(result.quarantine.drop("file"), malformed * 2)
    counts = {"open_quote": 6, "field_count": 4, "bad_value": 4, "ok": 8}
    assert_same_rows(result.status_counts, counts.items())


def test_each_file_is_parsed_with_its_own_header(spark, export):
    source = export(
        "mixed", "\ufeffItem,UnitCount\r\n7,1\r\n", '"unit count",note,item\n2,x,8', ""
    )
    lines = read_validated_lines(
        spark, [source, export("bare", "item,unit_count\n")], SCHEMA
    )
    assert_same_rows(lines.select("record.*"), [("7", 1), ("8", 2)])


def test_special_characters_round_trip_across_file_splits(spark, export):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        ("".join(rng.choices('a," \\\0\u2028😀', k=1 + n % 9)), n) for n in range(3000)
    ]
    rows.append(('", ' * 200_000, -1))
    csv.writer(buffer).writerows([("line", "status"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        source = export("awkward", buffer.getvalue())
        lines = read_validated_lines(spark, [source], "line string, status int")
        assert lines.rdd.getNumPartitions() > 10
        assert_same_rows(lines.select("record.*"), rows)


def test_valid_lines_are_split_once_without_codegen_fallback(spark, export):
    header = ",".join(StructType.fromDDL(ORDER_SCHEMA).names)
    source = export("orders", f"{header}\n1,A,pen,2,2021-05-01 10:00:00,1.5,7,Peru")
    with settings(spark, {"spark.sql.codegen.fallback": False}):
        lines = read_validated_lines(spark, [source], ORDER_SCHEMA)
        plan = get_executed_plan(lines.filter("status = 'ok'").select("record.*"))
    assert plan.count("regexp_extract_all") == 1
    assert "hashpartitioning" not in plan


def test_rerun_overwrites_outputs_unless_header_is_invalid(spark, export, tmp_path):
    def ingest(source):
        argv = ["ingest-orders", source, str(tmp_path / "out"), "--schema", SCHEMA]
        args = build_parser().parse_args(argv)
        args.run(spark, args)

    ingest(export("first", "item,unit_count\npen,1\nink\n"))
    ingest(export("second", "item,unit_count\ncup,2\n"))
    for name, header in (
        ("lacking", "item,count"),
        ("twice", "item,unit_count,UnitCount"),
    ):
        with pytest.raises(ValueError, match=f"'unit_count'.*{name}/1.csv"):
            ingest(export(name, "item,unit_count\n", header))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/typed"), [("cup", 2)])
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").isEmpty()


def test_catalogue_casts_columns_and_applies_cutoff_in_utc(spark, export, either_size):
    sources = export("courses", COURSES_CSV), export("instructors", INSTRUCTORS_CSV)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        catalogue = ingest_catalogue(spark, *sources, "TeacherNo", "staff_no")
        rows = catalogue.joined.collect()
    large_id_row = (
        9000000000000000001,
        ' "Big", ',
        4.5,
        datetime(2018, 1, 1, 0, 0, 0, 1),
        1,
        1,
        "Ada",
        None,
    )
    negative_offset_row = (
        3,
        "Late in the west",
        3.0,
        datetime(2018, 1, 1, 0, 30),
        2,
        2,
        "Bo",
        "Tutor",
    )
    assert_same_rows(rows, [large_id_row, negative_offset_row, negative_offset_row])
    types = [field.dataType.simpleString() for field in catalogue.courses_schema]
    assert types == ["bigint", "string", "double", "timestamp_ntz", "bigint"]


def test_catalogue_join_keys_compare_as_strings_if_any_is_non_numeric(
    spark, export, tmp_path
):
    sources = export("courses", COURSES_CSV), export(
        "instructors", INSTRUCTORS_CSV + "n/a,Di,Guest\n"
    )
    key_options = ["--courses-key", "TeacherNo", "--instructors-key", "staff_no"]
    args = build_parser().parse_args(
        ["ingest-courses", *sources, str(tmp_path), *key_options]
    )
    args.run(spark, args)
    output_df = spark.read.parquet(f"{tmp_path}/recent_courses")
    assert_same_rows(
        output_df.select("instructors_id", "matched_id"), ["11", "22", "22"]
    )
