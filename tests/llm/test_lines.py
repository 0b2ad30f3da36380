"""Tests for per-site boilerplate line removal, including parity with the reference SQL."""

from tallystar.llm import queries, sql
from tallystar.llm.lines import extract_host, strip_boilerplate
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_boilerplate_removal_matches_sql(spread, corpus):
    assert_matches_sql(
        queries.texts_without_boilerplate(spread, corpus),
        corpus,
        sql.TEXTS_WITHOUT_BOILERPLATE,
    )


def test_removes_line_only_on_sites_where_it_exceeds_max_ratio(table):
    expected_by_page = {
        ("https://WWW.a.example/1", "Menu\none\n\n Menu\r"): ("one\n", 4, 2),
        ("http://a.example/2", "Menu"): ("", 1, 1),
        ("http://a.example/3", "two\ntwo\ntwo\n"): ("two\ntwo\ntwo\n", 4, 0),
        ("http://b.example/1", "Menu\n1"): ("Menu\n1", 2, 0),
        ("http://b.example/2", "Menu\n2"): ("Menu\n2", 2, 0),
        ("http://b.example/3", None): (None, 0, 0),
        ("http://b.example/4", ""): ("", 1, 0),
        ("http://c.example/1", "Menu"): ("Menu", 1, 0),
        (None, "Footer\nx"): ("x", 2, 1),
        ("not a url", "y\nFooter"): ("y", 2, 1),
    }
    stripped_df = strip_boilerplate(
        table("url string, text string", *expected_by_page),
        extract_host("url"),
        max_ratio=0.5,
        min_pages=2,
    )
    assert_rows_equal(
        stripped_df,
        [(url, *expected) for (url, _), expected in expected_by_page.items()],
    )


def test_removes_all_lines_from_long_duplicate_pages(table):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    stripped_df = strip_boilerplate(
        table("site int, text string", *[(1, long_text)] * 3, (1, "own\nline 7")),
        "site",
    )
    assert_rows_equal(stripped_df, [*[(1, "", 50_000, 50_000)] * 3, (1, "own", 2, 1)])


def test_counting_duplicates_once_preserves_content_and_still_removes_boilerplate(
    table,
):
    pages = [
        *[(1, "story\nend", "story\nend")] * 30,
        (1, "end\n\n story", "end\n\n story"),
        *[(1, f"Menu\n{i}", f"{i}") for i in range(3)],
        *[(None, "Menu", "Menu"), (None, None, None), (None, "", "")] * 3,
    ]
    df = table("site int, text string", *[page[:2] for page in pages])
    stripped_df = strip_boilerplate(
        df, "site", max_ratio=0.3, min_pages=2, count_copies=False
    )
    assert_rows_equal(
        stripped_df.select("site", "text"),
        [(site, expected_text) for site, _, expected_text in pages],
    )
