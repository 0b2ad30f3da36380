"""Tests for PII seed detection (against Python regexes) and bootstrapping. All addresses and keys are synthetic."""

import random

from tallystar.llm import queries
from tallystar.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
    learn_trusted_patterns,
)
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import read_rows


def test_seed_spans_match_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, brute_force.sha256(serialized_spans.encode()))
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, corpus).drop("spans"), expected
    )


def test_seed_spans_match_brute_force_on_fuzzed_text(docs):
    rng = random.Random(0)
    fragments = [
        *"0129.-+@_( aé😀\n",
        "a@b.c",
        "1.2.3",
        "255.",
        "256.",
        "0000000000001.",
    ]
    fragments += ["4111111111111111", "0000 ", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts.append("x@y.example 10.0.0.1, " * 3000)
    for row in find_personal_data(docs(*texts)).collect():
        assert [
            span[:3] for span in row.spans if not span.discovered
        ] == brute_force.find_pii_spans(texts[row.doc_id])


def test_long_repetitive_input_does_not_overflow_or_hang(docs):
    texts = [
        "7" * 10**6,
        "a" * 10**6 + "@",
        "a@" + "b." * 10**5 + "c",
        "+1" + " " * 10**6,
        "1-" * 10**5,
    ]
    rows = find_personal_data(docs(*texts)).orderBy("doc_id").collect()
    assert [len(row.spans) for row in rows] == [0, 0, 1, 0, 0]


def discovered(df, texts, config=BootstrapConfig(), known=None):
    rows = find_personal_data(df, config, known).collect()
    return {
        (span.kind, texts[doc_id][span.start : span.end], doc_id)
        for doc_id, spans in rows
        for span in spans
        if span[-1]
    }


def test_discovered_entities_bootstrap_new_patterns(docs):
    local_numbers = [f"555 01{number:02d}" for number in range(10)]
    texts = [f"Please ring {number} today" for number in local_numbers]
    texts += [f"Hotline: {number}" for number in [*local_numbers, "555 0199"]]
    texts += [f"Please ring +1 202 555 01{number:02d}" for number in range(40)]
    texts += [f"order 555 02{number:02d} shipped" for number in range(30)] + [
        "order +1 202 555 0100 shipped"
    ]
    first_iteration_matches = {
        ("phone", number, doc_id) for doc_id, number in enumerate(local_numbers)
    }
    assert (
        discovered(docs(*texts), texts, BootstrapConfig(max_iterations=1))
        == first_iteration_matches
    )
    later_matches = {
        ("phone", number, doc_id)
        for doc_id, number in enumerate([*local_numbers, "555 0199"], 10)
    }
    assert discovered(docs(*texts), texts) == first_iteration_matches | later_matches
    learned_patterns = {
        row.pattern for row in learn_trusted_patterns(docs(*texts)).collect()
    }
    assert learned_patterns == {"ring _", "please ring _", "_ today", "hotline _"}


def test_bootstrapping_converges_on_long_pattern_chain(table, docs):
    # Account numbers are synthetic. Each context word has too many unknown ones to be trusted before the previous word is.
    context_counts = {
        "alpha": 10,
        "bravo": 13,
        "charlie": 16,
        "delta": 19,
        "echo": 23,
        "foxtrot": 28,
        "golf": 34,
    }
    account_numbers = [
        f"KX{number:05d}" for number in range(max(context_counts.values()))
    ]
    texts = [
        f"{context} {number}"
        for context, count in context_counts.items()
        for number in account_numbers[:count]
    ]
    known_df = table(
        "value string, kind string",
        *((number, "account") for number in account_numbers[:8]),
    )
    expected = {
        ("account", text.split()[1], doc_id) for doc_id, text in enumerate(texts)
    }
    assert discovered(docs(*texts), texts, known=known_df) == expected


def test_learns_no_patterns_from_duplicates_or_stop_words(docs):
    texts = ["write ann@mail.example"] * 50 + [
        f"of the user{i}@mail.example" for i in range(50)
    ]
    texts += ["write version12", "of the model3000"]
    assert not discovered(docs(*texts), texts)


def test_credentials_are_detected_and_seed_context_patterns(docs):
    # All credentials in this test are synthetic.
    secrets = {
        "so {} it is": "AKIA" + "X" * 16,
        "({})": "ghp_" + "x" * 36,
        "DB_PASSWORD={}.": "madeup0001",
        'é😀 token = "{}"': "0f" * 20,
        "'api-key': '{}'": "made-up/key+1",
    }
    texts = [template.format(secret) for template, secret in secrets.items()]
    texts += [
        "password: required",
        "token = 12",
        "SLOVAKIA" + "X" * 16,
        "commit " + "0f" * 20,
    ]
    rows = find_personal_data(docs(*texts)).orderBy("doc_id").collect()
    detected = [
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in rows
        for span in spans
    ]
    assert detected == [("secret", secret) for secret in secrets.values()]

    texts = [
        "the password madeup9999 works",
        *(f"password=madeup{i:04d}" for i in range(10)),
    ]
    assert discovered(docs(*texts), texts) == {("secret", "madeup9999", 0)}


def test_known_entities_match_in_any_context_and_bootstrap_new_entities(table, docs):
    patient_ids = [f"KX{i:05d}" for i in range(10)]
    texts = [
        *(f"Patient {patient_id} was seen" for patient_id in patient_ids),
        patient_ids[0],
        "Invoice KX99999 is due",
        None,
    ]
    entities = [(patient_id, "patient") for patient_id in patient_ids[:8]]
    known_df = table(
        "value string, kind string",
        *entities,
        *entities,
        (None, "patient"),
        ("KX99999", None),
    )
    assert not discovered(docs(*texts), texts, known=known_df.limit(0))
    expected = {
        ("patient", patient_id, doc_id)
        for doc_id, patient_id in enumerate([*patient_ids, patient_ids[0]])
    }
    assert discovered(docs(*texts), texts, known=known_df) == expected
    # Confidence starts at 8 seeds / (10 values + 2 prior counts); the two non-seeds then add their inherited confidence.
    expected_patterns = [
        (pattern, "patient", (8 + 2 * 8 / 12) / 12)
        for pattern in ("patient _", "_ was seen")
    ]
    assert_rows_equal(
        learn_trusted_patterns(docs(*texts), known=known_df), expected_patterns
    )


def test_masks_all_pii_spans_and_preserves_other_content(table):
    cases = [
        (1, "é😀 ann@mail.example,\r\n10.0.0.1 😀", "é😀 [EMAIL],\r\n[IP] 😀", 2),
        (1, "bob@10.0.0.2.example", "[EMAIL]", 2),
        *[(None, "see KX00001", "see [PATIENT]", 1)] * 2,
        (2, "nothing in 2019", "nothing in 2019", 0),
        (3, "", "", 0),
        (None, None, None, 0),
        (4, "é x@y.example" * 20_000, "é [EMAIL]" * 20_000, 20_000),
    ]
    df = table(
        "doc_id long, text string, spans string",
        *[(doc_id, text, "mine") for doc_id, text, *_ in cases],
    )
    masked_df = mask_personal_data(
        df, known=table("value string, kind string", ("KX00001", "patient"))
    )
    assert_rows_equal(
        masked_df,
        [(doc_id, text, "mine", n_spans) for doc_id, _, text, n_spans in cases],
    )
    assert mask_personal_data(df.limit(0)).isEmpty()
