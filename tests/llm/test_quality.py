"""Tests for quality metrics (against a Python reference) and for each quality rule on a text that violates it."""

import pytest

from tallystar.llm import queries
from tallystar.llm.quality import QualityRule, assess, drop_low_quality
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows


def test_counts_match_brute_force(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    rows = read_rows(corpus, "documents", "doc_id", "text")
    assert_rows_equal(
        verdicts_df.drop("kept", "broken_rules"),
        [(doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows],
    )
    assert verdicts_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_each_rule_rejects_violating_text(docs):
    lines = [generate_text(seed, 10) for seed in range(12)]
    # Synthetic texts, keyed by the rules they deliberately violate.
    texts = {
        (): "\n".join(lines),
        ("n_words",): generate_text(1, 49),
        ("repeat_word_ratio",): " ".join([lines[0]] * 8),
        ("mean_word_length",): " ".join(f"{'long' * 6}{i} the" for i in range(40)),
        ("symbol_ratio",): generate_text(1, 80).replace(" the ", " the ### "),
        ("stop_word_ratio",): " ".join(f"item{i}" for i in range(80)),
        ("dup_line_ratio",): "\n".join([generate_text(1, 200), *["Menu"] * 5]),
        ("bullet_line_ratio",): "\n".join(f" • {line}" for line in lines),
        ("ellipsis_line_ratio",): "\n".join(f"{line}... \r" for line in lines),
    }
    df = docs(*texts.values())
    assert [
        tuple(row.broken_rules) for row in assess(df).orderBy("doc_id").collect()
    ] == list(texts)
    assert_rows_equal(drop_low_quality(df), [(0, texts[()])])


def test_custom_rules_are_validated_and_use_inclusive_bounds(docs):
    df = docs("a", "a b", "a b c", "a b c d", None)
    assert_rows_equal(
        drop_low_quality(df, [QualityRule("n_words", 2, 3)]).select("doc_id"),
        [(1,), (2,)],
    )
    assert drop_low_quality(df, []).count() == 5
    with pytest.raises(ValueError, match="unknown measures"):
        assess(df, [QualityRule("charm", lowest=1)])


def test_verdicts_match_labels(spark, ordinary):
    labelled_df = queries.quality_verdicts(spark, ordinary).join(
        queries.read_table(spark, ordinary, "labels"), "doc_id"
    )
    assert labelled_df.filter("NOT base_failed AND kept <> (quality = 1)").isEmpty()


def test_rules_run_as_projection_without_python_udfs(spark, odd):
    plan = get_physical_plan(queries.quality_verdicts(spark, odd))
    assert not any(node in plan for node in ("Exchange", "Generate", "Python", "Arrow"))
    assert plan.count(r"\S+, 0)") == 1
