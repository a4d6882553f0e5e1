"""Tests for column expressions."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cohortlens.functions import dates, numbers, text
from cohortlens.functions.distributions import (
    critical_value,
    log_chi_square_tail,
    p_value_columns,
)
from cohortlens.functions.names import snake_case
from cohortlens.plans.literals import create_literal_df
from tests.helpers import settings


@pytest.fixture
def check(spark):
    """Assert that an expression over the column `v` maps each key of `expected` to its value."""

    def assert_expression(expression, expected, data_type="string"):
        rows = (
            create_literal_df(spark, zip(expected), f"v {data_type}")
            .select(expression)
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in rows), strict=True)) == expected

    return assert_expression


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("customerID", "customer_id"),
        ("StreamingTV", "streaming_tv"),
        ("Diabetes_012", "diabetes_012"),
        ("BMI", "bmi"),
        (" Unit Price", "unit_price"),
        ("HTTPStatus", "http_status"),
        ("v_call", "v_call"),
    ],
)
def test_snake_case(header, name):
    assert snake_case(header) == name


def test_finite(check):
    check(
        numbers.finite("v"),
        {"-1.5": -1.5, "NaN": None, "-inf": None, " ": None, None: None},
    )


def test_parse_decimal(check):
    valid = {" 310.4 ": 310.4, "1.2e3": 1200.0, "-.5": -0.5, "+5.": 5.0}
    invalid = ["", " ", "n/a", "$88.10", "1,204.50", "1f", "NaN", "0x10", "7\n", None]
    check(numbers.parse_decimal("v"), valid | dict.fromkeys(invalid))


def test_format_fixed_rounds_half_up(check):
    expected = {
        0.625: "0.6250",
        0.03125: "0.0313",
        -0.00001: "0.0000",
        1e7: "10000000.0000",
    }
    check(numbers.format_fixed("v"), expected | {None: "n/a"}, "double")


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1] * 10, "1.00"),
        ([1.005, 2.675], "3.69"),
        ([-0.005, 0.0049999], "-0.01"),
        ([1e20, 0.01, -1e20], "0.01"),
        ([9e16] * 3, "2.7e17"),
        ([math.nan, math.inf, 2.0], "2.00"),
        ([math.nan, None], None),
    ],
)
def test_money_sums_are_exact(spark, values, total):
    actual = (
        create_literal_df(spark, zip(values), "v double")
        .agg(numbers.money_sum("v"))
        .first()[0]
    )
    assert actual == (total and Decimal(total))


@pytest.mark.parametrize("ansi", [True, False])
def test_numeric_overflow_raises(spark, ansi):
    counts = spark.sql(
        "SELECT * FROM VALUES (1BD, 1e19BD), (NULL, NULL) AS pairs(few, many)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="too large to be summed"):
            create_literal_df(spark, [(1e24,)], "v double").agg(
                numbers.money_sum("v")
            ).first()
        assert counts.select(numbers.checked_bigint("few")).collect() == [(1,), (None,)]
        with pytest.raises(PySparkException, match="many exceeds the range"):
            counts.select(numbers.checked_bigint("many")).collect()


def test_split_field(check):
    expected = {
        "a,b,c,d,e": "d",
        "a,b,c,": "",
        "a,b,c": None,
        '"a,b",c,d,e': "d",
        "": None,
    }
    check(text.split_field("v", 3), expected)
    check(text.split_field("v", 1, "|"), {"a|b|c": "b"})


def test_title_matching(check):
    check(
        text.contains_keyword("v", "Spark"),
        {"PySPARK": True, "spa rk": False, None: None},
    )
    check(text.contains_keyword("v", "100%"), {"100% SQL": True, "1000 SQL": False})
    check(
        text.matches_pattern("v", "interviews?"),
        {"Interviewing": True, "Inter-view": False},
    )


def test_labels_match_exactly(check):
    expected = {"Yes": 1, "No": 0, "yes": None, "Yes ": None, None: None}
    check(text.map_labels("v", {"Yes": 1, "No": 0}), expected)


def test_billing_year_uses_string_comparison(check):
    in_range = ["201301", "201312", "201305 ", "20130501", "20131"]
    out_of_range = [
        "201300",
        "201313",
        "201312 ",
        "2013-05",
        "2013",
        "+20105",
        " 20105",
        "abcd05",
        "",
    ]
    check(
        dates.billing_year("v"),
        dict.fromkeys(in_range, 2013) | dict.fromkeys(out_of_range),
    )


def test_to_month_index(check):
    malformed = ["201313", "201300", "20131", "201305 ", "+20105", " 20105", "1e0005"]
    check(
        dates.to_month_index("v"),
        {"201312": 24168, "201401": 24169} | dict.fromkeys(malformed),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_independent_of_session_time_zone(spark, check, zone):
    timestamp = datetime(2021, 3, 14, 2, 30)
    inputs = [
        "2021-03-14 02:30:00",
        "2021-03-14T02:30:00Z",
        "2021-03-14T04:30:00+02:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            dates.parse_utc_timestamp("v"),
            dict.fromkeys(inputs, timestamp) | {"soon": None},
        )
        check(
            dates.hour_start("v"),
            {timestamp: timestamp.replace(minute=0)},
            "timestamp_ntz",
        )
        start = dates.utc_timestamp_literal("2021-03-14T02:00:00.5+01:00")
        check(dates.seconds_between(start, "v"), {timestamp: 5399}, "timestamp_ntz")


def test_chi_square_tail_matches_erfc(spark):
    statistics = [0.0, 1e-12, 6.2499, 6.25, *np.geomspace(0.001, 1300, 60)]
    df = create_literal_df(spark, zip(statistics), "s double").withColumns(
        p_value_columns("s")
    )
    for row in df.collect():
        p = math.erfc(math.sqrt(row.s / 2))
        assert row.p == pytest.approx(p, rel=1e-12, abs=0)
        assert row.neg_log2_p == pytest.approx(-math.log2(p))


def test_chi_square_tail_underflow(check):
    check(p_value_columns("v")["p"], {1400.0: 0.0, None: None}, "double")
    asymptote = -5e5 - math.log(1e3 * math.sqrt(math.pi / 2))
    check(log_chi_square_tail("v"), {1e6: pytest.approx(asymptote, abs=1e-5)}, "double")


def test_critical_value():
    assert (critical_value(0.05), critical_value(0.01)) == (1.959964, 2.575829)
    with pytest.raises(ValueError, match="alpha"):
        critical_value(5)
