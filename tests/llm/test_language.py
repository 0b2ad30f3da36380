"""Tests for the language identification model's held-out accuracy, calibration and rejection."""

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tallystar.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES_BY_LANGUAGE,
    generate_text,
    read_rows,
    write_tables,
)


def test_predicts_known_language_unless_text_has_no_letters(spark, corpus):
    rows = queries.language_predictions(spark, corpus).collect()
    documents = read_rows(corpus, "documents", "text", "lang")
    assert len(rows) == len(documents)
    for row, (text, _) in zip(rows, documents):
        has_letter = any(character.isalpha() for character in text or "")
        assert row.lang_pred in (
            {lang for _, lang in documents if lang} if has_letter else {"und"}
        )
        assert 0 <= row.score <= 1


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, ordinary, tmp_path
):
    rows = queries.language_predictions(spark, ordinary).collect()
    documents = read_rows(ordinary, "documents", "doc_id", "text", "lang")
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, (_, _, lang) in zip(rows, documents)
                if row.held_out
            ]
        )
        >= 0.99
    )
    masked_docs = [
        (doc_id, text, "xx" if row.held_out else lang)
        for row, (doc_id, text, lang) in zip(rows, documents)
    ]
    assert_rows_equal(
        queries.language_predictions(
            spark, write_tables(tmp_path, masked_docs, [], [])
        ),
        rows,
    )


def test_scores_are_calibrated_on_short_texts(spark, ordinary):
    documents = queries.read_table(spark, ordinary, "documents")
    model = fit_language_model(documents.where(~queries.held_out()))
    words = documents.where(queries.held_out()).selectExpr(
        "lang", "explode(split(text, ' ')) AS text"
    )
    predictions = identify_languages(
        words.where("text RLIKE '[a-z]'"), model
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.06
    assert (
        is_correct[~predictions.rejected].mean()
        > is_correct.mean()
        > is_correct[predictions.rejected].mean()
    )


@pytest.mark.parametrize("dimensions", [2, 16])
def test_learns_rare_language_and_rejects_unknown_script(spark, dimensions):
    rows = [
        (generate_text(n, 80, lang), lang)
        for lang, count in zip(SYLLABLES_BY_LANGUAGE, (400, 40, 4))
        for n in range(count)
    ]
    training_docs = create_inline_table(
        spark, rows, {"text": "string", "lang": "string"}
    )
    model = fit_language_model(
        training_docs, TrainingConfig(max_passages=300, dimensions=dimensions)
    )
    texts = [
        *(generate_text(999, 30, lang) for lang in SYLLABLES_BY_LANGUAGE),
        generate_text(1, 30, "yo") + " " + generate_text(2, 50_000),
        "αβγ δεζ ηθι",
    ]
    predictions = identify_languages(
        create_inline_table(spark, zip(texts), {"text": "string"}), model
    ).collect()
    assert [row.lang_pred for row in predictions[:4]] == [*SYLLABLES_BY_LANGUAGE, "xa"]
    assert [row.rejected for row in predictions] == [False] * 4 + [True]
