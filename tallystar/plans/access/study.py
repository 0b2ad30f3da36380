"""Clean and publish the survey interviews, and build the financial access report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tallystar.functions.names import stack_rows
from tallystar.functions.numbers import cut, finite
from tallystar.functions.text import recode
from tallystar.operators.cleaning import nan_to_null, non_finite_to_null
from tallystar.operators.columns import rename_columns
from tallystar.operators.domains import breaches, drop_invalid_rows, is_valid
from tallystar.operators.geo import points_in_boundary
from tallystar.operators.profile import (
    describe_categorical,
    describe_numeric,
    null_counts,
    merge_summaries,
)
from tallystar.operators.reshape import two_way_counts
from tallystar.plans.access.codebook import (
    AGE_EDGES,
    CODE_BOOK,
    FREQUENCY_LABELS,
    READABLE_NAMES,
    SERVICE_CLASS,
    SERVICE_CLASS_LABELS,
)
from tallystar.plans.reporting import report_summary
from tallystar.session import run_in_parallel
from tallystar.sources.geojson import scan_boundaries
from tallystar.sources.parquet import publish

# The two outcome columns used in the cross-tabulations.
MEASURES = {"service_class": SERVICE_CLASS, "usage_frequency": "q16"}
# Inclusive bounds for the continuous columns. Interviewers record unknown coordinates as out-of-range sentinels.
VALID_RANGES = {"age": (0, 120), "latitude": (-90, 90), "longitude": (-180, 180)}


def find_invalid_interviews(raw_df: DataFrame) -> DataFrame:
    """Return the interviews that fail codebook validation, with their violations in ``invalid_answers``."""
    return raw_df.filter(~is_valid(CODE_BOOK)).withColumn(
        "invalid_answers", breaches(CODE_BOOK)
    )


def clean_interviews(raw_df: DataFrame) -> DataFrame:
    """Return the valid interviews with descriptive column names, an age range and labels for both measures."""
    return rename_columns(
        nan_to_null(drop_invalid_rows(raw_df, CODE_BOOK)), READABLE_NAMES
    ).withColumns(
        {
            "age_range": cut("age", AGE_EDGES),
            "service_class": recode(SERVICE_CLASS, SERVICE_CLASS_LABELS),
            "usage_frequency": recode("mobile_money_frequency", FREQUENCY_LABELS),
        }
    )


def publish_interviews(raw_df: DataFrame, output: str) -> DataFrame:
    """Write and return clean ``interviews``. Also write invalid rows (``removed``) and raw null counts (``missing_cells``)."""
    published_df, _, _ = run_in_parallel(
        raw_df.sparkSession,
        [
            lambda: publish(clean_interviews(raw_df), f"{output}/interviews"),
            lambda: publish(find_invalid_interviews(raw_df), f"{output}/removed"),
            lambda: report_summary(
                null_counts(nan_to_null(raw_df)), output, "missing_cells"
            ),
        ],
    )
    return published_df


def describe_continuous(valid_df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of age and the coordinates.

    Finite values outside ``VALID_RANGES`` are excluded from the statistics and counted in ``out_of_range``.
    """
    responses_df = valid_df.withColumnRenamed("q1", "age")
    range_checks = {
        name: finite(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    }
    in_range_df = responses_df.select(
        *[
            when(in_range, col(name)).alias(name)
            for name, in_range in range_checks.items()
        ]
    )
    out_of_range_counts = [
        (name, count_if(~in_range)) for name, in_range in range_checks.items()
    ]
    counts_df = responses_df.agg(
        stack_rows(["column_name", "out_of_range"], out_of_range_counts)
    )
    return merge_summaries(describe_numeric(in_range_df, list(VALID_RANGES)), counts_df)


def describe_coded_columns(valid_df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode of each coded column."""
    summary_df = describe_categorical(valid_df, list(CODE_BOOK))
    return rename_columns(
        summary_df, {"distinct_values": "distinct_codes", "top_value": "top_code"}
    )


def build_access_report(raw_df: DataFrame, output: str) -> DataFrame:
    """Cross-tabulate both measures by age range, gender, marital status and land ownership.

    Also write a ``numeric_summary`` and a ``categorical_summary`` of the respondents to ``output``.
    """
    valid_df = drop_invalid_rows(raw_df, CODE_BOOK)
    run_in_parallel(
        raw_df.sparkSession,
        [
            lambda: report_summary(
                describe_continuous(valid_df), output, "numeric_summary"
            ),
            lambda: report_summary(
                describe_coded_columns(valid_df), output, "categorical_summary"
            ),
        ],
    )
    dimensions = {
        "age_range": cut("q1", AGE_EDGES),
        "gender": "q2",
        "marital_status": "q3",
        "land_ownership": "q5",
    }
    return two_way_counts(valid_df, dimensions, MEASURES).withColumnRenamed(
        "count", "people"
    )


def locate_respondents(
    raw_df: DataFrame, geojson_path: str, boundary_name: str
) -> DataFrame:
    """Flag whether each respondent is inside the named GeoJSON boundary, including those with invalid responses."""
    rings_df = scan_boundaries(raw_df.sparkSession, geojson_path, boundary_name)
    if rings_df.isEmpty():
        raise ValueError(f"{geojson_path} holds no outline named {boundary_name!r}")
    # Rows with the same respondent_id are exact duplicates, so it does not matter which is kept.
    locations_df = raw_df.select(
        "respondent_id", "longitude", "latitude"
    ).dropDuplicates(["respondent_id"])
    return points_in_boundary(
        non_finite_to_null(locations_df), "longitude", "latitude", rings_df
    )
