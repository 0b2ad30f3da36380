"""Tests that pipeline stages chain correctly and that operators are unaffected by extra input columns."""

import os

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tallystar.llm import queries
from tallystar.llm.__main__ import JOBS, main
from tallystar.llm.decontamination import drop_contaminated, find_leaks
from tallystar.llm.language import fit_language_model, identify_languages
from tallystar.llm.licenses import scan_licenses
from tallystar.llm.lines import strip_boilerplate
from tallystar.llm.packing import pack_examples
from tallystar.llm.pii import find_personal_data, mask_personal_data
from tallystar.llm.quality import assess
from tallystar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallystar.llm.substrings import remove_repeats
from tallystar.llm.toxicity import fit_toxicity, score_toxicity
from tallystar.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BENCHMARK_ITEMS,
    generate_text,
    write_tables,
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept score words lines host page row first bytes start end anchor copies fingerprint member leaks matches hashes "
    "mentions prompt toxic content rate place tie count id_hash line_hash n_lines n_words document _salt _lookup_0 a.b"
).split()
OPERATORS = {
    "assess": lambda df, read_table: assess(df),
    "strip_boilerplate": lambda df, read_table: strip_boilerplate(df, "source"),
    "near_duplicate_groups": lambda df, read_table: near_duplicate_groups(df),
    "drop_near_duplicates": lambda df, read_table: drop_near_duplicates(df),
    "find_leaks": lambda df, read_table: find_leaks(df, read_table("benchmark")),
    "drop_contaminated": lambda df, read_table: drop_contaminated(
        df, read_table("benchmark")
    ),
    "scan_licenses": lambda df, read_table: scan_licenses(df),
    "remove_repeats": lambda df, read_table: remove_repeats(df),
    "find_personal_data": lambda df, read_table: find_personal_data(df),
    "mask_personal_data": lambda df, read_table: mask_personal_data(df),
    "score_toxicity": lambda df, read_table: score_toxicity(
        df, fit_toxicity(df, read_table("labels"))
    ),
    "identify_languages": lambda df, read_table: identify_languages(
        df, fit_language_model(df)
    ),
    "pack_examples": lambda df, read_table: pack_examples(
        df,
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE),
        queries.END_ID,
    ),
    "remove_boilerplate": lambda df, read_table: corpus_pipeline.remove_boilerplate(
        df.sparkSession, df, ""
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_and_do_not_affect_results(spread, odd, name):
    def read_original(table_name: str):
        return queries.read_table(spread, odd, table_name)

    def read_with_extra_columns(table_name: str):
        extra_columns = [
            column
            for column in CONFLICTING_COLUMN_NAMES
            if column not in read_original(table_name).columns
        ]
        return read_original(table_name).select(
            "*",
            *(
                create_map(lit("mine"), lit(1)).alias(column)
                for column in extra_columns
            ),
        )

    expected_df, actual_df = (
        OPERATORS[name](read("documents"), read)
        for read in (read_original, read_with_extra_columns)
    )
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df.collect())
    if "lang" in expected_df.columns:
        passthrough_values = {
            column: {"mine": 1}
            for column in CONFLICTING_COLUMN_NAMES
            if column not in expected_df.columns
        }
        assert (
            actual_df.drop(*expected_df.columns).first().asDict() == passthrough_values
        )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(6)}
    texts = {
        doc_id: f"{generate_text(50, 40)}\n{text}"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        6: "too short",
        7: clean_texts[0].upper(),
        8: f"{generate_text(8, 60)} {BENCHMARK_ITEMS[0][1]}",
        9: generate_text(50, 40) + "\n" * 9,
    }
    rows = [(doc_id, text, "xa", "site", len(text)) for doc_id, text in texts.items()]
    source_dir = write_tables(tmp_path, rows, BENCHMARK_ITEMS, [])
    docs_df, remaining_bad_ids = queries.read_table(spark, source_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source_dir))
        assert docs_df.columns == DOCUMENTS_SCHEMA.names
        remaining_bad_ids.append(
            {row.doc_id for row in docs_df.collect()} - set(clean_texts)
        )
    assert remaining_bad_ids == [{7, 8}, {7, 8}, {8}, set()]
    assert_rows_equal(
        docs_df,
        [
            (doc_id, text, "xa", "site", len(text))
            for doc_id, text in clean_texts.items()
        ],
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, source_dir).collect()
    } == set(clean_texts)


def test_keeps_one_copy_when_duplicates_are_a_third_of_a_source(spark, tmp_path):
    texts = [generate_text(min(doc_id, 20), 80) for doc_id in range(30)]
    rows = [
        (doc_id, text, "xa", "site", len(text)) for doc_id, text in enumerate(texts)
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, BENCHMARK_ITEMS, [])
    )
    assert {row.doc_id for row in pieces_df.collect()} == set(range(21))


def test_handles_edge_case_rows_and_empty_tables(spark, odd, rowless):
    first_pieces_df = (
        corpus_pipeline.run(spark, odd).filter("start = 0").select("doc_id")
    )
    # Two distinct texts share doc_id 12, and one of them appears three times.
    assert_rows_equal(first_pieces_df, [(9,), (12,), (12,), (None,), (-(2**63),)])
    assert corpus_pipeline.run(spark, rowless).count() == 0


def test_cli_exposes_all_operators_and_writes_output(spark, odd, tmp_path):
    assert len(JOBS) == 10
    main(["quality_verdicts", "--source", odd, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        queries.quality_verdicts(spark, odd).collect(),
    )
