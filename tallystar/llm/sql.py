"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

from tallystar.llm.lines import MAX_RATIO, MIN_PAGES

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
held AS (SELECT DISTINCT page, source, trim(unnest(lines), ' ' || chr(9) || chr(13)) AS line FROM pages),
totals AS (SELECT source, count(*) AS total FROM pages GROUP BY source),
frequent AS (
    SELECT h.source, line FROM held h JOIN totals t ON h.source IS NOT DISTINCT FROM t.source
    WHERE line <> '' GROUP BY h.source, line, total HAVING count(*) >= {MIN_PAGES} AND count(*) / total > {MAX_RATIO}),
listed AS (SELECT source, list(line) AS boilerplate FROM frequent GROUP BY source),
cleaned AS (
    SELECT p.*, list_filter(lines, lambda line:
        NOT coalesce(list_contains(boilerplate, trim(line, ' ' || chr(9) || chr(13))), false)) AS kept
    FROM pages p LEFT JOIN listed l ON p.source IS NOT DISTINCT FROM l.source)
SELECT doc_id, source, coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_dropped_lines,
    CASE WHEN len(kept) = 0 THEN '' ELSE array_to_string(kept, chr(10)) END AS text
FROM cleaned"""
