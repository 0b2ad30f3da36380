"""Tests for jobs' side output tables, plus checks of selected jobs against hand-calculated results."""

import math

import pytest

from tallystar.plans.access import sql as access_sql
from tallystar.plans.access.codebook import INTERVIEWS
from tallystar.plans.catalog import JOBS
from tallystar.plans.indicators.panel import PANEL, YEARS
from tallystar.plans.recruits.scoring import ANSWERS
from tallystar.plans.salary.study import STAFF
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import write_table


@pytest.fixture
def folder(tmp_path):
    """Write a small synthetic dataset for each study and return the directory path."""
    departments = ["Web dev", "Web Dev", "Kitchen", None, "Web dev", ""]
    salaries = [10.0, 11.0, 12.0, math.nan, 1000.0, 11.0]
    staff = [
        {
            "person_id": n,
            "department": departments[n],
            "salary": salaries[n],
            "yearsworked": n,
        }
        for n in range(6)
    ]
    write_table(tmp_path, STAFF, staff)
    answers = [
        {"line_no": n, "person_id": n, "item_01": f"(2, {n * 10})"}
        for n in (0, 2, 3, 9)
    ]
    write_table(tmp_path, ANSWERS, [answers[0] | {"item_02": "(1, 5)"}, *answers[1:]])
    country = {
        "country_code": 1,
        "country": "Belmarra",
        "mdg": "Y",
        "series": "made up",
    }
    series = [{"series_code": 1, "y1990": "2"}, {"series_code": 2, "y1991": " "}]
    write_table(tmp_path, PANEL, [country | fields for fields in series])
    latitudes = [-2.0, -4.0, 999.0, math.nan]
    write_table(
        tmp_path,
        INTERVIEWS,
        [{"respondent_id": n, "latitude": value} for n, value in enumerate(latitudes)],
    )
    return str(tmp_path)


@pytest.fixture
def written(spark, tmp_path):
    """Provide a helper that runs a job and returns a reader for its output tables."""

    def run_job(job_name, input_dir):
        JOBS[job_name](spark, input_dir, output=f"{tmp_path}/out")
        return lambda table_name: spark.read.parquet(f"{tmp_path}/out/{table_name}")

    return run_job


def test_prune_sparse_columns_writes_tables_without_empty_or_incomplete_columns(
    written, folder
):
    read_output = written("prune_sparse_columns", folder)
    id_columns = list(PANEL.schema)[:5]
    expected = {
        "indicator_panel/without_empty": ([*id_columns, "y1990"], 2),
        "indicator_panel/without_incomplete": (id_columns, 2),
        "recruit_answers/without_empty": (
            ["line_no", "person_id", "item_01", "item_02"],
            4,
        ),
        "recruit_answers/without_incomplete": (["line_no", "person_id", "item_01"], 4),
    }
    assert {
        name: (read_output(name).columns, read_output(name).count())
        for name in expected
    } == expected


def test_counts_values_still_missing_after_median_imputation(written, folder):
    read_output = written("indicator_panel_clean", folder)
    assert_rows_equal(read_output("unfilled_cells"), [(2, len(YEARS))])
    assert_rows_equal(
        read_output("indicators").select("series_code", "value"),
        [(1, 2.0)] * len(YEARS),
    )
    assert_rows_equal(
        read_output("column_gaps")
        .filter("NOT is_empty")
        .select("column_name", "missing"),
        [("y1990", 1)],
    )


def test_reports_department_spelling_variants(written, folder):
    spellings_df = written("recruit_risk_by_department", folder)(
        "department_spellings"
    ).filter("department LIKE 'W%'")
    assert_rows_equal(
        spellings_df, [("Web dev", "Web Dev", 2), ("Web Dev", "Web Dev", 1)]
    )


def test_risk_counts_cover_all_observed_departments(spark, folder):
    risk_counts = {"Web Dev": (1, 2), "Kitchen": (1, 0), None: (0, 2), "": (0, 1)}
    expected = [
        (name, *pair)
        for name, counts in risk_counts.items()
        for pair in zip(("high_risk", "low_risk"), counts)
    ]
    assert_rows_equal(JOBS["recruit_risk_counts"](spark, folder), expected)
    wide_df = JOBS["recruit_risk_by_department"](
        spark, folder, columns={"Kitchen": "kitchen"}
    )
    assert_rows_equal(
        wide_df.select("risk", "kitchen", "other_department"),
        [("high_risk", 1, 1), ("low_risk", 0, 5)],
    )


def test_staff_without_questionnaire_uses_normalized_department_names(spark, folder):
    assert_rows_equal(
        JOBS["staff_without_questionnaire"](spark, folder),
        [(1, "Web Dev"), (4, "Web Dev"), (5, "")],
    )


def test_salary_report_includes_missing_value_and_outlier_counts(
    spark, written, folder
):
    read_output = written("salary_regression_report", folder)
    assert_rows_equal(read_output("outlier_removal"), [(6, 5)])
    assert_rows_equal(
        read_output("column_profile"),
        JOBS["staff_column_profile"](spark, folder).collect(),
    )
    expected = [
        ("department", 1, "string", 6, 5, 1),
        ("salary", 2, "double", 6, 5, 1),
        ("exprior", 3, "int", 6, 0, 6),
    ]
    assert_rows_equal(
        read_output("column_profile").filter("position BETWEEN 1 AND 3"), expected
    )


def test_sentinel_coordinates_are_counted_but_excluded_from_statistics(spark, folder):
    summary_df = JOBS["survey_numeric_summary"](spark, folder).filter(
        "column_name = 'latitude'"
    )
    assert_rows_equal(
        summary_df.select("n", "mean", "max", "out_of_range"), [(2, -3.0, -2.0, 1)]
    )


def test_survey_load_reports_missing_values(written, folder):
    missing_df = written("survey_clean_load", folder)("missing_cells").filter(
        "missing < 4"
    )
    assert_rows_equal(
        missing_df.select("column_name", "missing"),
        [("respondent_id", 0), ("latitude", 1)],
    )


def test_access_report_writes_respondent_summaries(written, awkward):
    read_output = written("survey_access_report", awkward)
    assert_matches_sql(
        read_output("numeric_summary"), awkward, access_sql.SURVEY_NUMERIC_SUMMARY
    )
    assert_matches_sql(
        read_output("categorical_summary"),
        awkward,
        access_sql.SURVEY_CATEGORICAL_SUMMARY,
    )


def test_approval_model_writes_confusion_matrix(spark, written, awkward):
    matrix_df = written("credit_approval_model", awkward)("confusion_matrix")
    assert_rows_equal(
        matrix_df, JOBS["credit_confusion_matrix"](spark, awkward).collect()
    )
