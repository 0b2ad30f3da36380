"""Tests for the toxicity clause grammar and supervised model fitting. All insults and threats are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest

from tallystar.llm import queries
from tallystar.llm.grammar import CASCADE, TokenKind, Symbol, clause_weights
from tallystar.llm.lexicon import Lexicon
from tallystar.llm.toxicity import fit_toxicity, score_toxicity
from tallystar.llm.words import TokenizedTexts
from tests.comparison import assert_rows_equal
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text, read_rows, write_tables


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You are an IDIOT", [1.0]),
        ("What idiots, what morons.", [0.6]),
        ("Stupid! Thank you.", [0.6]),
        ("You aren't stupid.", [0.1]),
        ("You are not stupid, just an idiot.", [1.0]),
        ('She wrote "you idiot. You moron." Idiot yourself', [0.1, 0.1, 1.0]),
        ("They called you an idiot but you are kind", [0.1]),
        ("I will kill you", [1.5]),
        ("Kill the process", []),
        ("I would never hurt you", [0.15]),
        ('An open " quote\nDu Trottel', [1.0]),
        ("", []),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    _, kinds, _ = Lexicon().classify(
        TokenizedTexts(pa.array(["he said you are not", text, "you"]))
    )
    assert clause_weights(kinds) == pytest.approx(weights)


def test_composed_transition_table_matches_transducer_cascade():
    kinds = [*random.Random(0).choices(list(TokenKind), k=20_000), TokenKind.BREAK]
    symbols = [Symbol(kind) for kind in kinds]
    weights = [0.0] * len(kinds)
    for transducer in CASCADE:
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            weights[i] += weight
    assert clause_weights(kinds) == pytest.approx(
        [weight for weight in weights if weight]
    )


def test_default_model_flags_only_direct_abuse(docs):
    texts = [
        "You idiot.",
        "I will kill you.",
        "You are not an idiot.",
        'He said "you idiot".',
        "Good day.",
        "",
        None,
    ]
    scores = [
        row.score for row in score_toxicity(docs(*texts)).orderBy("doc_id").collect()
    ]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < 0.3 and len(set(scores[4:])) == 1


def test_learns_insult_stem_and_applies_grammar_rules(table, docs):
    texts = [
        generate_text(n, 60)
        + (f" zorgl{n}x. {generate_text(-n, 9)} zorgl{n % 7}" if n % 5 == 0 else "")
        for n in range(200)
    ]
    labels_df = table(
        "doc_id long, toxic int", *((n, int(n % 5 == 0)) for n in range(200))
    )
    model = fit_toxicity(docs(*texts), labels_df)
    assert model.lexicon.insults == ["zorgl*"]
    scored_rows = (
        score_toxicity(docs("you zorglest", "you are no zorglest"), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scored_rows[0].score > 0.5 > scored_rows[1].score
    assert fit_toxicity(docs(*texts), labels_df, max_examples=3).lexicon.insults == []


def test_scores_every_row(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert len(rows) == len(read_rows(corpus, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_predicts_held_out_labels_without_leakage(spark, ordinary, tmp_path):
    rows = queries.toxicity_scores(spark, ordinary).collect()
    labels = dict(read_rows(ordinary, "labels", "doc_id", "toxic"))
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    for label, min_recall in ((0, 0.95), (1, 0.85)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall
    flipped_labels = [
        (doc_id, None, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    source_dir = write_tables(
        tmp_path,
        read_rows(ordinary, "documents", *DOCUMENTS_SCHEMA.names),
        [],
        flipped_labels,
    )
    assert_rows_equal(queries.toxicity_scores(spark, source_dir), rows)
