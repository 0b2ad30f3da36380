"""Score recruits from the raw questionnaires and the department list."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallystar.functions.names import stack_rows
from tallystar.functions.text import parse_pair, replace_text
from tallystar.operators.cleaning import column_gaps, drop_empty_columns
from tallystar.operators.columns import clean_headers
from tallystar.operators.constraints import ConstraintError, check_shape
from tallystar.operators.dimensions import deduplicate_by_key
from tallystar.operators.filters import filter_compare
from tallystar.operators.joins import full_outer_join, anti_join
from tallystar.operators.ordering import dedup_keep_first
from tallystar.operators.questionnaire import (
    HIGH_RISK,
    LOW_RISK,
    classify_risk,
    score_subscales,
)
from tallystar.operators.reshape import melt, pivot_counts
from tallystar.session import run_in_parallel
from tallystar.sources.csv import scan_csv_delimited
from tallystar.sources.literals import Schema
from tallystar.sources.parquet import publish
from tallystar.sources.raw import Source

log = logging.getLogger(__name__)

# The five personality scales, keyed by the subscale code used in answers.
SCALES = {
    1: "extraversion",
    2: "agreeable",
    3: "conscientiousness",
    4: "emotional_stability",
    5: "intellect",
}
RISK_SCALES = ["emotional_stability", "conscientiousness", "agreeable"]
# Prefix and suffix that the form tool adds to each question in the export header.
HEADER_AFFIXES = ("Section 5 of 6 [", "]")
# Default department-to-column mapping for the risk pivot table.
DEPARTMENTS = {
    "Analytics": "analytics",
    "Editorial": "editorial",
    "Logistics": "logistics",
    "Studio": "studio",
    "Web Dev": "web_dev",
}


def _read_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    position_col = "line_no" if "line_no" in schema else None
    export = scan_csv_delimited(
        spark, path, ";", "person_id", schema, key_header="ID", position=position_col
    )
    return clean_headers(export, HEADER_AFFIXES)


ANSWERS = Source(
    "recruit_answers",
    {
        "line_no": "bigint",
        "person_id": "bigint",
        **{f"item_{number:02d}": "string" for number in range(1, 51)},
        **{f"spare_{number}": "string" for number in range(1, 4)},
    },
    _read_export,
)
DEPARTMENT_LIST = Source(
    "staff_records", {"person_id": "bigint", "department": "string"}, _read_export
)


def item_columns(answers: DataFrame) -> list[str]:
    """Return the names of the answer columns, regardless of question wording."""
    return [
        name
        for name in answers.columns
        if name not in ("line_no", "person_id") and not name.startswith("spare_")
    ]


def _normalise_department() -> Column:
    return replace_text("department", "Web dev", "Web Dev")


def _join_departments(questionnaires: DataFrame, departments: DataFrame) -> DataFrame:
    """Full outer join on ``person_id``, with ``answered`` and ``listed`` flagging presence in each table."""
    answered = questionnaires.withColumn("answered", lit(True))
    listed = departments.withColumn("listed", lit(True))
    return full_outer_join(answered, listed, "person_id").fillna(
        False, ["answered", "listed"]
    )


def score_recruits(answers: DataFrame, departments: DataFrame) -> DataFrame:
    """Return one row per person in either table: department, five scores from their first questionnaire, and risk."""
    # Score before deduplicating to shuffle five totals per questionnaire instead of fifty answers.
    totals = score_subscales(answers, item_columns(answers), SCALES).select(
        "person_id", "line_no", *SCALES.values()
    )
    classified = classify_risk(
        _join_departments(
            deduplicate_by_key(totals, "person_id", "line_no"), departments
        ),
        RISK_SCALES,
    )
    department = _normalise_department().alias("department")
    return classified.select(
        "person_id", department, *SCALES.values(), "risk", "answered", "listed"
    )


def _one_row_per_id_check(answers: DataFrame) -> dict[str, tuple[Column, Column]]:
    return {
        "one_row_per_id": (
            answers.agg(count_distinct("person_id")).scalar(),
            count_if("answered"),
        )
    }


def _validate_one_questionnaire_per_person(
    answers: DataFrame, scored: DataFrame
) -> None:
    if not (
        result := check_shape(scored, _one_row_per_id_check(answers)).first()
    ).passed:
        raise ConstraintError(
            f"kept {result.actual} questionnaires for {result.expected} people"
        )


def publish_scores(
    answers: DataFrame, departments: DataFrame, output: str
) -> DataFrame:
    """Write the ``recruits``, ``on_one_side_only`` and ``high_risk`` tables, and return all scored recruits."""
    pruned = drop_empty_columns(
        answers, column_gaps(answers.drop("line_no", "person_id"))
    )
    log.info(
        "Dropped empty columns: %s",
        [name for name in answers.columns if name not in pruned.columns],
    )
    scored = publish(score_recruits(pruned, departments), f"{output}/recruits")
    unmatched = scored.filter(col("answered") != col("listed")).select(
        "person_id", "answered", "listed"
    )
    high_risk = filter_compare(scored, ("risk", "=", HIGH_RISK)).select(
        "person_id", "department"
    )
    run_in_parallel(
        answers.sparkSession,
        [
            partial(_validate_one_questionnaire_per_person, answers, scored),
            partial(publish, unmatched, f"{output}/on_one_side_only"),
            partial(publish, high_risk, f"{output}/high_risk"),
        ],
    )
    return scored.drop("answered", "listed")


def department_spellings(departments: DataFrame) -> DataFrame:
    """Return each raw department spelling with its normalised name (``merged_into``) and headcount."""
    spellings = departments.groupBy("department").agg(count("*").alias("people"))
    return spellings.select(
        "department", _normalise_department().alias("merged_into"), "people"
    )


def risk_by_department(
    scored: DataFrame, department_columns: Mapping[str, str] = DEPARTMENTS
) -> DataFrame:
    """Pivot high-risk and low-risk counts into one column per mapped department, plus one for all others."""
    return pivot_counts(
        scored,
        "risk",
        [HIGH_RISK, LOW_RISK],
        "department",
        department_columns,
        "other_department",
    )


def risk_counts(scored: DataFrame) -> DataFrame:
    """Count people per department and risk level, including zero counts. Null departments form one group."""
    counts = [(risk, count_if(col("risk") == risk)) for risk in (HIGH_RISK, LOW_RISK)]
    return scored.groupBy("department").agg(stack_rows(["risk", "people"], counts))


def find_non_respondents(answers: DataFrame, departments: DataFrame) -> DataFrame:
    """Return listed people with no questionnaire, with department names normalised as in ``score_recruits``."""
    return anti_join(departments, answers, "person_id").withColumn(
        "department", _normalise_department()
    )


def count_answers(answers: DataFrame) -> DataFrame:
    """Count respondents per item and ``(subscale, score)`` pair; both fields are null for malformed answers."""
    deduplicated = deduplicate_by_key(answers, "person_id", "line_no")
    # Aggregate first so that only each item's distinct values need parsing.
    value_counts = (
        melt(deduplicated, (), item_columns(answers), "item", "cell")
        .groupBy("item", "cell")
        .count()
    )
    parsed = value_counts.withColumn("pair", parse_pair("cell")).select(
        "item", "pair.*", "count"
    )
    return parsed.groupBy("item", "subscale", "score").agg(
        F.sum("count").alias("answers")
    )


def run_integrity_checks(answers: DataFrame, departments: DataFrame) -> DataFrame:
    """Check row and column counts after deduplicating the questionnaires and joining them to the department list."""
    column_count = len(full_outer_join(answers, departments, "person_id").columns)
    # Row counts only need the IDs, so prune the answer columns from the scan.
    deduplicated = dedup_keep_first(
        answers.select("person_id", "line_no"), "person_id", "line_no"
    )
    staff_count = departments.groupBy().count().scalar()
    return check_shape(
        _join_departments(deduplicated, departments),
        {
            **_one_row_per_id_check(answers),
            "rows_preserved": (staff_count, count("*")),
            "all_staff_answered": (
                staff_count,
                count_if(col("answered") & col("listed")),
            ),
            "columns_add_up": (
                lit(len(answers.columns) + len(departments.columns) - 1),
                lit(column_count),
            ),
        },
    )
