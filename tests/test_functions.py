"""Edge case tests for column expressions."""

import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import avg, col, lit, var_pop, xxhash64

from tallystar.functions.dates import (
    date_key,
    date_parts,
    easter_sunday,
    is_since_days_ago,
)
from tallystar.functions.distributions import (
    poisson_count,
    student_critical_value,
    student_p_value,
)
from tallystar.functions.geometry import make_point
from tallystar.functions.names import column, string_array_literal
from tallystar.functions.numbers import cut, finite, percent_difference
from tallystar.functions.text import (
    is_blank,
    parse_number,
    parse_pair,
    recode,
    replace_text,
)
from tests import brute_force


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression's result for each input value of column ``x``."""

    def assert_results(data_type, expression, cases):
        assert [
            row[0]
            for row in table(f"x {data_type}", *cases).select(expression).collect()
        ] == list(cases.values())

    return assert_results


def test_column_names_and_string_literals_support_special_characters(table):
    df = table("x int", 1).toDF("a.b `c` [d].")
    assert df.select(column(df.columns[0])).first() == (1,)
    strings = ["", "'", '"\\', "\n", "\U0001f600", "${x}"]
    assert df.select(string_array_literal(strings)).first()[0] == strings


def test_finite(check):
    check(
        "double",
        finite("x"),
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )
    check("int", finite("x"), {-(2**31): -(2**31)})
    check("bigint", finite("x"), {-(2**63): -(2**63)})


def test_cut_bins_are_right_inclusive(check):
    cases = {
        0: None,
        20: "(0, 20]",
        21: "(20, 100]",
        100: "(20, 100]",
        101: None,
        None: None,
    }
    check("int", cut("x", [0, 20, 100]), cases)
    with pytest.raises(ValueError, match="rising"):
        cut("x", [0, 0])


def test_percent_difference_rounds_half_to_even(table):
    df = table("a double, b double", (400.0, 401.0), (400.0, 397.0), (0.0, 1.0))
    assert [row[0] for row in df.select(percent_difference("a", "b")).collect()] == [
        0.2,
        0.8,
        None,
    ]


def test_parse_number_accepts_only_plain_decimals(check):
    malformed = [
        "",
        "1.",
        ".5",
        "+1",
        "1e3",
        "1\n",
        "\t1",
        "1,5",
        "NaN",
        "9" * 400,
        None,
    ]
    check("string", parse_number("x"), {" -01.50 ": -1.5, **dict.fromkeys(malformed)})


def test_is_blank_recognizes_only_ascii_whitespace(check):
    cases = {
        "": True,
        " \t\n\r\f\v": True,
        " x": False,
        "\N{NO-BREAK SPACE}": False,
        "\0": False,
        None: None,
    }
    check("string", is_blank("x"), cases)


def test_parse_pair_requires_full_match(check):
    malformed = ["(1, )", "(1, 5)\n", "(1, 1234567890)", "(-1, 5)", "((1, 5))", None]
    check(
        "string",
        parse_pair("x"),
        {"(3, 5)": (3, 5), " ( 1 1 , 010 ) ": (11, 10), **dict.fromkeys(malformed)},
    )


def test_replace_text_and_recode(check):
    check(
        "string", replace_text("x", "a.", "b"), {"a.a.": "bb", "A.": "A.", "ab": "ab"}
    )
    check("int", recode("x", {-1: "none"}), {-1: "none", 7: "7", None: None})


def test_date_keys_and_parts(check, table):
    check(
        "timestamp_ntz",
        date_key("x"),
        {datetime(2018, 11, 4, 0, 30): "20181104", None: None},
    )
    check("string", date_key("x"), {"2018-01-31 23:59:59": "20180131", "soon": None})
    lookback_cases = {"20181130": False, "20181201": True, "20300101": True}
    check("string", is_since_days_ago("x", 30, date(2018, 12, 31)), lookback_cases)
    parts_df = table("x date", date(2018, 1, 1), date(2018, 11, 4)).select(
        *date_parts("x").values()
    )
    assert parts_df.collect() == [
        (1, "Monday", 1, 1, "January", 1, 2018, 0),
        (7, "Sunday", 4, 11, "November", 4, 2018, 1),
    ]


def test_easter_sunday_matches_dateutil(check):
    check("int", easter_sunday("x"), {year: easter(year) for year in range(1600, 2400)})


def test_make_point_requires_both_coordinates(table):
    df = table("lon double, lat double", (1.0, 2.0), (math.nan, 2.0), (1.0, None))
    assert [row[0] for row in df.select(make_point("lon", "lat")).collect()] == [
        (1.0, 2.0),
        None,
        None,
    ]


def test_student_t_matches_finite_series_reference(table):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, -1.0, 2.5, 6.0, 40.0, 1e6)
        for dof in (1, 2, 3, 10, 33, 34, 1498, 20001)
    ]
    t, dof = col("t"), col("dof")
    result_df = table("t double, dof bigint", *cases).select(
        student_p_value(t, dof), student_critical_value(0.95, dof)
    )
    for (t, dof), (p_value, critical_value) in zip(
        cases, result_df.collect(), strict=True
    ):
        assert p_value == pytest.approx(
            brute_force.reported(brute_force.student_t_p_value(t, dof)), abs=1e-11
        )
        assert brute_force.student_t_p_value(critical_value, dof) == pytest.approx(
            0.05, abs=1e-11
        )


def test_student_t_converges_to_normal_and_requires_positive_dof(table):
    dof = col("dof")
    expressions = student_p_value(lit(2.0), dof), student_critical_value(0.99, dof)
    result_df = table("dof bigint", 10**13, 0, -2, None).select(*expressions)
    normal = (2 * NormalDist().cdf(-2), NormalDist().inv_cdf(0.995))
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx(normal, rel=1e-10),
        *[(None, None)] * 3,
    ]


def test_poisson_counts_have_unit_mean_and_variance(spark):
    samples_df = spark.range(200_000).select(poisson_count(xxhash64("id")).alias("n"))
    assert tuple(samples_df.agg(avg("n"), var_pop("n")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )
