"""Recruit jobs that take a Spark session and the raw data folder. Writes go to ``output`` or a scratch folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.recruits import scoring
from tallystar.plans.recruits.scoring import ANSWERS, DEPARTMENT_LIST, DEPARTMENTS
from tallystar.scratch import new_scratch_path
from tallystar.sources.parquet import publish


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ANSWERS.read(spark, folder), DEPARTMENT_LIST.read(spark, folder).select(
        *DEPARTMENT_LIST.schema
    )


def recruit_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return each recruit's department, five personality scores and risk level."""
    return scoring.publish_scores(
        *_sources(spark, folder), output or new_scratch_path(spark, "recruits")
    )


def recruit_risk_by_department(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    columns: Mapping[str, str] = DEPARTMENTS,
) -> DataFrame:
    """Count high-risk and low-risk recruits per department. Also write the raw-to-normalised department mapping."""
    answers, departments = _sources(spark, folder)
    output = output or new_scratch_path(spark, "recruits")
    publish(scoring.department_spellings(departments), f"{output}/department_spellings")
    return scoring.risk_by_department(
        scoring.score_recruits(answers, departments), columns
    )


def recruit_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count high-risk and low-risk recruits for every department in the data, in long format."""
    return scoring.risk_counts(scoring.score_recruits(*_sources(spark, folder)))


def recruit_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Compare expected and actual row and column counts after deduplication and the department join."""
    return scoring.run_integrity_checks(*_sources(spark, folder))


def staff_without_questionnaire(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-respondents on the department list, who are classified as low risk only because they lack scores."""
    return scoring.find_non_respondents(*_sources(spark, folder))
