"""Line-level deduplication: remove boilerplate lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    xxhash64,
)

from tallystar.functions.names import ColumnOrName, column, alias_expressions
from tallystar.llm.frames import bind_once, count_at_most, text_or_empty
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_PADDING = " \t\r"


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(column(url), lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    *,
    count_copies: bool = True,
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a host's pages.

    Returns ``host``, ``line_hash``, ``pages`` and ``host_pages``. A line must also appear on at least ``min_pages``
    pages; otherwise every line of a small site would qualify. Only hashes are shuffled, and counts are partially
    aggregated map-side, so large hosts and very common lines do not cause skew.

    If ``count_copies`` is false, pages with the same host and set of lines count once, so duplicating a page cannot
    turn its content into boilerplate.
    """
    non_blank_lines = array_remove(
        transform(split(text_or_empty(), "\n"), _trim_line), ""
    )
    hashes = array_distinct(transform(non_blank_lines, lambda line: xxhash64(line)))
    hashed_pages = pages.select(*alias_expressions(host=column(host), hashes=hashes))
    if not count_copies:
        hashed_pages = materialize(
            hashed_pages.withColumn("hashes", sort_array("hashes")).distinct()
        )
    page_lines = hashed_pages.select(
        "host", explode_outer("hashes").alias("line_hash")
    ).filter(isnotnull("line_hash"))
    line_counts = page_lines.groupBy("host", "line_hash").agg(count("*").alias("pages"))
    frequent_lines = materialize(line_counts.filter(col("pages") >= min_pages))
    host_totals = materialize(
        hashed_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    line_stats = lookup_join(frequent_lines, host_totals, "host", null_safe=True)
    return line_stats.filter(col("pages") / col("host_pages") > max_ratio)


def strip_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    *,
    count_copies: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    Boilerplate is detected by ``find_boilerplate_lines``. Lines are split on line feeds and trimmed for comparison.
    Blank lines are kept. Every row is returned, including duplicates and pages that lose all their lines. Rows with
    a null host are grouped as one host. Null text stays null and has no lines.

    The number of boilerplate lines per host is bounded by its mean lines per page divided by ``max_ratio``, regardless
    of page count. Each page is therefore joined to its host's hash array, which avoids exploding and regrouping pages.
    """
    boilerplate_lines = find_boilerplate_lines(
        pages, host, max_ratio, min_pages, count_copies=count_copies
    )
    hashes_by_host = materialize(
        boilerplate_lines.groupBy("host").agg(
            sort_array(collect_list("line_hash")).alias("boilerplate")
        )
    )
    keyed_pages = pages.select(*alias_expressions(page=struct("*"), host=column(host)))
    # Distinguish duplicate pages by their other columns, which are cheaper to hash than the text.
    keyed_pages = keyed_pages.withColumn(
        "outline",
        col("page").withField("text", octet_length("page.text")).cast("string"),
    )
    joined = lookup_join(
        keyed_pages, hashes_by_host, "host", "left", null_safe=True, spread_by="outline"
    )

    def is_boilerplate(line_hash: Column) -> Column:
        sorted_hashes = col("boilerplate")
        return get(
            sorted_hashes, count_at_most(sorted_hashes, line_hash) - 1
        ).eqNullSafe(line_hash)

    pages_with_lines = joined.withColumn("lines", split("page.text", "\n"))
    content_lines = F.filter(
        "lines", lambda line: ~bind_once(xxhash64(_trim_line(line)), is_boilerplate)
    )
    n_before, n_after = (
        coalesce(array_size(col_name), lit(0)).cast("long")
        for col_name in ("lines", "kept")
    )
    cleaned_page = (
        col("page")
        .withField("text", array_join("kept", "\n"))
        .withField("n_lines", n_before)
        .withField("n_dropped_lines", n_before - n_after)
    )
    return (
        pages_with_lines.withColumn("kept", content_lines)
        .select(cleaned_page.alias("page"))
        .select("page.*")
    )


def _trim_line(line: Column) -> Column:
    return trim(line, lit(_PADDING))
