"""Source definition and cleaning for credit card applications."""

from functools import partial

from pyspark.sql import DataFrame

from tallystar.functions.text import parse_number
from tallystar.operators.cleaning import non_finite_to_null, sentinel_to_null
from tallystar.sources.csv import scan_csv_headerless
from tallystar.sources.raw import Source

MISSING_MARKER = "?"
STATUS = "approval_status"
APPROVED = "+"
REFUSED = "-"

APPLICATIONS = Source(
    "card_applications",
    {
        "line_no": "bigint",
        "gender": "string",
        # Numeric, but read as a string so that a malformed age does not cause the row to be rejected.
        "age": "string",
        "debt": "double",
        "married": "string",
        "bank_customer": "string",
        "education_level": "string",
        "ethnicity": "string",
        "years_employed": "double",
        "prior_default": "string",
        "employed": "string",
        "credit_score": "int",
        "drivers_license": "string",
        "citizen": "string",
        "zip_code": "string",
        "income": "bigint",
        STATUS: "string",
    },
    partial(scan_csv_headerless, missing=MISSING_MARKER, position="line_no"),
)

FIELDS = [name for name in APPLICATIONS.schema if name != "line_no"]
NUMERIC_COLUMNS = ["age", "debt", "years_employed", "credit_score", "income"]
CATEGORICAL_COLUMNS = [
    name for name in FIELDS if name not in (*NUMERIC_COLUMNS, STATUS)
]
# Driver's licence and zip code have too little predictive value to use as features.
FEATURES = [
    name for name in FIELDS if name not in ("drivers_license", "zip_code", STATUS)
]


def clean_applications(raw_df: DataFrame) -> DataFrame:
    """Parse ``age`` as a number and replace missing-value markers, malformed ages and non-finite numbers with null."""
    return sentinel_to_null(
        non_finite_to_null(raw_df).withColumn("age", parse_number("age")),
        MISSING_MARKER,
    )
