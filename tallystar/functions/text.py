"""Expressions for parsing numbers, pairs and codes from strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from tallystar.functions.names import ColumnOrName, column
from tallystar.functions.numbers import finite

# Full-match patterns, anchored with \z because $ would also accept a trailing newline.
BLANK = r"\A\s*\z"
INTEGER = r"\A *-?[0-9]{1,18} *\z"
NUMBER = r"\A *-?[0-9]+(?:[.][0-9]+)? *\z"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    text = column(text)
    # Whitespace sorts before "!", so this comparison short-circuits the regex for nearly all non-blank strings.
    return (text < "!") & text.rlike(BLANK)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal with optional space padding. Return null for values like ``n/a``, ``<0.1`` or ``1e3``."""
    text = column(text)
    return when(text.rlike(NUMBER), finite(text.try_cast("double")))


def pair_pattern(subscale: int | None = None) -> str:
    """Build a regex for ``(subscale,score)`` without spaces, capturing the score. Each part has up to nine digits."""
    subscale_pattern = (
        "[0-9]{1,9}"
        if subscale is None
        else f"0{{0,{9 - len(str(subscale))}}}{subscale}"
    )
    return rf"\({subscale_pattern},([0-9]{{1,9}})\)"


def parse_pair(text: ColumnOrName) -> Column:
    """Parse a pair like ``(3, 5)`` into ``struct<subscale, score>``, ignoring spaces. Return null if malformed."""
    normalized = replace_text(text, " ", "")
    numbers = btrim(normalized, lit("()"))
    pair = struct(
        substring_index(numbers, ",", 1).try_cast("int").alias("subscale"),
        substring_index(numbers, ",", -1).try_cast("int").alias("score"),
    )
    return when(normalized.rlike(rf"\A{pair_pattern()}\z"), pair)


def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of a literal, case-sensitive substring."""
    return replace(column(text), lit(old), lit(new))


def recode(code: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Map codes to their labels. Unmapped codes are returned as strings."""
    code = column(code)
    return coalesce(
        *[when(code == key, label) for key, label in labels.items()],
        code.cast("string"),
    )
