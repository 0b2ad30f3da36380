"""Row-wise questionnaire scoring that requires no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, regexp_extract_all

from tallystar.functions.names import all_of, column, columns, quote_names
from tallystar.functions.text import pair_pattern
from tallystar.operators.filters import add_binary_label

HIGH_RISK, LOW_RISK = "high_risk", "low_risk"


def score_subscales(
    df: DataFrame, item_cols: Sequence[str], scales: Mapping[int, str]
) -> DataFrame:
    """Replace item columns of ``(subscale, score)`` pairs with one total column for each of the ``scales``.

    Missing values, malformed values and subscales not in ``scales`` are ignored.
    """
    # One regex search of the concatenated row per scale is several times faster than parsing each value.
    # Semicolons within a value are masked first, so that only whole values can match.
    concat_args = ", ".join(
        ["''", *[f"replace({item}, ';', '?')" for item in quote_names(item_cols)], "''"]
    )
    concatenated = expr(f"replace(concat_ws(';', {concat_args}), ' ', '')")

    def sum_scores(subscale: int) -> Column:
        scores = regexp_extract_all(
            "_row", lit(f";{pair_pattern(subscale)}(?=;)")
        ).cast("array<bigint>")
        return aggregate(scores, lit(0).cast("bigint"), lambda acc, score: acc + score)

    scored = df.withColumn("_row", concatenated).withColumns(
        {name: sum_scores(code) for code, name in scales.items()}
    )
    return scored.drop("_row", *item_cols)


def classify_risk(
    df: DataFrame, scale_cols: Sequence[str], threshold: int = 30
) -> DataFrame:
    """Add ``risk``: high when all scale scores are strictly below the threshold. A null score yields low risk."""
    return add_binary_label(
        df,
        "risk",
        all_of(score < threshold for score in columns(scale_cols)),
        HIGH_RISK,
        LOW_RISK,
    )


def assign_usage_segments(
    df: DataFrame,
    primary_col: str,
    other_cols: Sequence[str],
    output_col: str = "segment",
) -> DataFrame:
    """Segment rows by 0/1 service flags: 0 = none, 1 = other services only, 2 = primary service only, 3 = both.

    The segment is null if any flag is null.
    """
    uses_other_service = sum(columns(other_cols), lit(0)) > 0
    return df.withColumn(
        output_col, 2 * column(primary_col) + uses_other_service.cast("int")
    )
