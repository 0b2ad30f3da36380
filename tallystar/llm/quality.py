"""Text quality filtering with threshold rules, compiled into a single projection of built-in Spark functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallystar.functions.names import all_of, alias_expressions
from tallystar.llm.frames import (
    bind_once,
    index_range,
    text_or_empty,
    with_struct_fields,
)
from tallystar.llm.stop_words import STOP_WORDS

_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*+[-*•‣◦▪]"
_TRAILING_PUNCTUATION = ".,;:!?"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds for a quality metric. A null ratio (zero denominator) never violates a rule."""

    measure: str
    lowest: float | None = None
    highest: float | None = None

    def broken(self, metrics: Column | DataFrame) -> Column:
        """Return whether this rule's metric, a field or column of ``metrics``, is out of range."""
        value = metrics[self.measure]
        lower_checks = [] if self.lowest is None else [value >= self.lowest]
        upper_checks = [] if self.highest is None else [value <= self.highest]
        return coalesce(~all_of(lower_checks + upper_checks), lit(False))


# Reject text that is too short or too repetitive to be useful in any language or genre.
BASE_RULES = (
    QualityRule("n_words", lowest=50),
    QualityRule("repeat_word_ratio", highest=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", lowest=3, highest=10),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("stop_word_ratio", lowest=0.05),
    QualityRule("dup_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9),
    QualityRule("ellipsis_line_ratio", highest=0.3),
)


def assess(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, ``broken_rules`` (metric names of the violated rules, in rule order) and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. The count metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated
    trigram). Null or empty text has zero counts and null ratios. No shuffle is required.
    """
    return with_struct_fields(docs, _evaluate_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess`` flags as ``kept``, with their columns unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        metrics = _compute_metrics(counts)
        if unknown_metrics := {rule.measure for rule in rules} - set(metrics):
            raise ValueError(
                f"unknown measures {sorted(unknown_metrics)}; choose from {list(metrics)}"
            )
        metrics_struct = struct(*alias_expressions(**metrics))
        rule_results = array(
            *[when(rule.broken(metrics_struct), rule.measure) for rule in rules]
        )
        violations = array_compact(rule_results.cast("array<string>"))
        return struct(
            *alias_expressions(
                **metrics, broken_rules=violations, kept=size(violations) == 0
            )
        )

    text = text_or_empty()
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized = struct(*alias_expressions(words=words, lines=lines))
    return bind_once(
        bind_once(
            tokenized,
            lambda doc: _compute_text_counts(
                text, doc["words"], doc["lines"], stop_words
            ),
        ),
        apply_rules,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(
            F.filter(
                words,
                lambda word: _strip_trailing_punctuation(word).isin(stop_word_variants),
            )
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _compute_metrics(counts: Column) -> dict[str, Column]:
    reported_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratio_definitions = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    ratios = {
        name: try_divide(counts[numerator], counts[denominator])
        for name, (numerator, denominator) in ratio_definitions.items()
    }
    return {name: counts[name] for name in reported_counts} | ratios


def _strip_trailing_punctuation(word: Column) -> Column:
    return rtrim(word, lit(_TRAILING_PUNCTUATION))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. The first pass sorts integers holding the n-gram's hash in the high bits
    and its position in the low bits, leaving few candidates for the slower sort that compares the actual words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    starts = index_range(size(words) - (_WINDOW_WORDS - 1))
    hashed_ngrams = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidate_starts = transform(
        _entries_with_duplicate_keys(
            hashed_ngrams, lambda entry: shiftright(entry, 32)
        ),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            *alias_expressions(key=concat_ws(" ", *get_ngram(start)), start=start)
        ),
    )
    duplicate_starts = _entries_with_duplicate_keys(
        candidate_ngrams, lambda entry: entry["key"]
    )["start"]
    covered_positions = transform(
        duplicate_starts, lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return bind_once(sort_array(entries), filter_adjacent_duplicates)
