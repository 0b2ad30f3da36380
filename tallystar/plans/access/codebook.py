"""Survey schema, valid response codes and value labels."""

from functools import partial

from tallystar.operators.domains import CodeRange
from tallystar.sources.csv import scan_csv
from tallystar.sources.raw import Source

# Indicator columns for the multi-select income source question.
INCOME_SOURCES = {
    "q8_1": "Salaries",
    "q8_2": "Trading",
    "q8_3": "Service",
    "q8_4": "Piece Work",
    "q8_5": "Rental",
    "q8_6": "Interest",
    "q8_7": "Pension",
    "q8_8": "Welfare",
    "q8_9": "Reliance",
    "q8_10": "No Income",
    "q8_11": "Other",
}
OTHER_SERVICES = ["savings", "borrowing", "insurance"]
SERVICE_CLASS = "mobile_money_classification"

_FLAG_CODES = CodeRange(0, 1)
_YES_NO_CODES = CodeRange(1, 2)


def _optional_codes(num_choices: int) -> CodeRange:
    """Return a range that allows 1 to ``num_choices``, or -1 for "not applicable"."""
    return CodeRange(-1, num_choices, allow_zero=False)


# Descriptive column name and valid codes for each coded question, in questionnaire order.
_QUESTIONS = {
    "q2": ("gender", CodeRange(1, 2)),
    "q3": ("marital_status", CodeRange(1, 4)),
    "q4": ("education", CodeRange(1, 7)),
    "q5": ("land_ownership", CodeRange(1, 6)),
    "q6": ("owns_land", _YES_NO_CODES),
    "q7": ("owns_phone", _YES_NO_CODES),
    **{
        column: ("income_" + label.lower().replace(" ", "_"), _FLAG_CODES)
        for column, label in INCOME_SOURCES.items()
    },
    "q9": ("employer", _optional_codes(7)),
    "q10": ("goods_sold", _optional_codes(10)),
    "q11": ("service_offered", _optional_codes(12)),
    "q12": ("sent_money", _YES_NO_CODES),
    "q13": ("last_sent", _optional_codes(6)),
    "q14": ("received_money", _YES_NO_CODES),
    "q15": ("last_received", _optional_codes(6)),
    "q16": ("mobile_money_frequency", _optional_codes(5)),
    "q17": ("bill_payment_frequency", _optional_codes(5)),
    "q18": ("first_language_literacy", CodeRange(1, 5)),
    "q19": ("second_language_literacy", CodeRange(1, 5)),
}

READABLE_NAMES = {
    "q1": "age",
    **{question: name for question, (name, _) in _QUESTIONS.items()},
}
CODE_BOOK = {
    **{question: codes for question, (_, codes) in _QUESTIONS.items()},
    **dict.fromkeys(["mobile_money", *OTHER_SERVICES], _FLAG_CODES),
    SERVICE_CLASS: CodeRange(0, 3),
}

# Age bin edges, and labels for the service classes and mobile money usage frequencies.
AGE_EDGES = (0, 20, 40, 60, 80, 100)
SERVICE_CLASS_LABELS = {
    0: "No_financial_services",
    1: "financial_service_only",
    2: "mobile_money_only",
    3: "mobile_money_plus",
}
FREQUENCY_LABELS = {
    -1: "not applicable",
    1: "Never",
    2: "Daily",
    3: "Weekly",
    4: "Monthly",
    5: "Less than monthly",
}

INTERVIEWS = Source(
    "finance_survey",
    {
        "respondent_id": "bigint",
        **dict.fromkeys(["q1", *CODE_BOOK], "int"),
        "latitude": "double",
        "longitude": "double",
    },
    partial(scan_csv, aliases={"id": "respondent_id"}, multiline=False),
)
