"""Tests for license name matching against brute force, and for edited, incomplete or near-miss license notices."""

from tallystar.llm import queries
from tallystar.llm.license_templates import TEMPLATES
from tallystar.llm.licenses import scan_licenses
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows, write_tables


def assert_license_names_match(spark, data_dir):
    findings = queries.license_findings(spark, data_dir)
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        findings.drop("labels", "score"),
        [(doc_id, *brute_force.find_license_names(text)) for doc_id, text in rows],
    )
    for row in findings.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_names_match_brute_force(spark, corpus):
    assert_license_names_match(spark, corpus)


def test_counts_all_exact_name_matches_and_ignores_near_misses(spark, tmp_path):
    texts = [
        "MIT-License mit license, mit mit license",
        "license mit",
        "mit license émit license MİT license",
        "general general public license apache_license",
        "apache the license; general public",
    ]
    assert_license_names_match(
        spark, write_tables(tmp_path, list(enumerate(texts)), [], [])
    )


def test_every_template_matches_its_own_text(docs):
    scanned = scan_licenses(
        docs(
            *(
                f"{generate_text(1, 7)}\n// {template.wording}."
                for template in TEMPLATES
            )
        )
    )
    for template, row in zip(
        TEMPLATES, scanned.orderBy("doc_id").collect(), strict=True
    ):
        assert [tuple(match) for match in row.matches].count(
            (template.label, template.wording, 7, 1.0)
        ) == 1


def test_notice_matching_requires_word_order_and_key_phrases(docs):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    expected = {
        grant.replace("any person", "any natural or legal person")
        + " associated manuals": ["mit"],
        grant.replace("free of charge", "at a charge")
        + " associated documentation files": [],
        "Permission is hereby granted, free of charge, to park in the yard on Sundays": [],
        " ".join(reversed(grant.split())): [],
        "Licensed under the Apache License, Version 1.1": ["apache"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "licensed under the GNU General Public License, version 2": ["gpl", "gpl-2.0"],
    }
    rows = scan_licenses(docs(*expected)).orderBy("doc_id").collect()
    assert [[match.label for match in row.matches] for row in rows] == list(
        expected.values()
    )
    assert 0.7 <= rows[0].matches[0].coverage < 1


def test_plan_has_no_python_udfs_or_shuffles(spark, odd):
    assert not any(
        node in get_physical_plan(queries.license_findings(spark, odd))
        for node in ("Exchange", "Python", "Arrow")
    )
