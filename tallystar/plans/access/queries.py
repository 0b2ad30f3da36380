"""Financial access jobs that take a SparkSession and the raw data folder. Interviews are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallystar.functions.names import alias_expressions, stack_rows
from tallystar.operators.domains import drop_invalid_rows, validate_domains
from tallystar.operators.geo import geo_category_grid
from tallystar.operators.questionnaire import assign_usage_segments
from tallystar.operators.reshape import multi_response_counts
from tallystar.plans.access import study
from tallystar.plans.access.codebook import (
    CODE_BOOK,
    INCOME_SOURCES,
    INTERVIEWS,
    OTHER_SERVICES,
    SERVICE_CLASS,
)
from tallystar.scratch import new_scratch_path


def _read_valid_interviews(spark: SparkSession, folder: str) -> DataFrame:
    return drop_invalid_rows(INTERVIEWS.read(spark, folder), CODE_BOOK)


def survey_clean_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the valid interviews, by default to a scratch folder, and return their main columns."""
    published_df = study.publish_interviews(
        INTERVIEWS.read(spark, folder), output or new_scratch_path(spark, "interviews")
    )
    respondent_columns = [
        "respondent_id",
        "age",
        "age_range",
        "gender",
        "marital_status",
        "land_ownership",
    ]
    return published_df.select(
        *respondent_columns, *study.MEASURES, "latitude", "longitude"
    )


def survey_access_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report service usage and mobile money frequency by age range, gender, marital status and land ownership."""
    return study.build_access_report(
        INTERVIEWS.read(spark, folder), output or new_scratch_path(spark, "access")
    )


def survey_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each codebook violation with the failed rule and its occurrence count."""
    violations_df = validate_domains(
        INTERVIEWS.read(spark, folder), CODE_BOOK, "respondent_id"
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("occurrences")
    )


def survey_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the in-range ages and coordinates of valid interviews."""
    return study.describe_continuous(_read_valid_interviews(spark, folder))


def survey_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, distinct count and mode of each coded column in the valid interviews."""
    return study.describe_coded_columns(_read_valid_interviews(spark, folder))


def survey_usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the usage segment derived from the four service flags with the class the interviewer recorded."""
    return (
        assign_usage_segments(
            _read_valid_interviews(spark, folder),
            "mobile_money",
            OTHER_SERVICES,
            "derived_segment",
        )
        .groupBy("derived_segment", col(SERVICE_CLASS).alias("recorded_segment"))
        .agg(count("*").alias("people"))
        .withColumn("agrees", col("derived_segment") == col("recorded_segment"))
    )


def income_sources_by_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the selected income sources by service class and by mobile money frequency."""
    counts_df = multi_response_counts(
        _read_valid_interviews(spark, folder),
        INCOME_SOURCES,
        list(study.MEASURES.values()),
        "income_source",
    )
    responses = [(measure, col(name)) for measure, name in study.MEASURES.items()]
    long_df = counts_df.select(
        "income_source", stack_rows(["measure", "response"], responses), "count"
    )
    return long_df.groupBy("income_source", "measure", "response").agg(
        F.sum("count").alias("people")
    )


def income_map_grid(spark: SparkSession, folder: str, cell: float = 0.25) -> DataFrame:
    """Count respondents and mobile money users per income source and grid cell of ``cell`` degrees."""
    counts_df = geo_category_grid(
        _read_valid_interviews(spark, folder),
        "longitude",
        "latitude",
        INCOME_SOURCES,
        cell,
        "income_source",
        by="mobile_money",
    )
    user_count = when(col("mobile_money") == 1, col("count")).otherwise(0)
    agg_exprs = alias_expressions(
        people=F.sum("count"), mobile_money_users=F.sum(user_count)
    )
    return counts_df.groupBy("cell_x", "cell_y", "income_source").agg(*agg_exprs)
