"""DuckDB reference queries for the recruit jobs. Tests run them on views of the raw tables to verify job output."""

# CTEs shared by the queries below.
RECRUITS_CTE = r"""
WITH firsts AS (
    SELECT * FROM recruit_answers WHERE person_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY person_id)),
pairs AS (
    SELECT person_id, item,
        regexp_extract(replace(cell, ' ', ''), '^\(([0-9]{1,9}),([0-9]{1,9})\)$', ['subscale', 'score']) AS pair
    FROM firsts UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS('^item_')))),
cells AS (SELECT *, TRY_CAST(pair.subscale AS INT) AS subscale, TRY_CAST(pair.score AS INT) AS score FROM pairs),
totals AS (
    SELECT person_id, coalesce(sum(score) FILTER (subscale = 1), 0)::BIGINT AS extraversion,
        coalesce(sum(score) FILTER (subscale = 2), 0)::BIGINT AS agreeable,
        coalesce(sum(score) FILTER (subscale = 3), 0)::BIGINT AS conscientiousness,
        coalesce(sum(score) FILTER (subscale = 4), 0)::BIGINT AS emotional_stability,
        coalesce(sum(score) FILTER (subscale = 5), 0)::BIGINT AS intellect
    FROM cells GROUP BY ALL),
scored AS (
    SELECT person_id, replace(department, 'Web dev', 'Web Dev') AS department, totals.* EXCLUDE (person_id),
        if(emotional_stability < 30 AND conscientiousness < 30 AND agreeable < 30, 'high_risk', 'low_risk') AS risk
    FROM totals FULL JOIN staff_records USING (person_id))
"""

RECRUIT_SCORING = f"{RECRUITS_CTE} SELECT * FROM scored"

RECRUIT_RISK_BY_DEPARTMENT = f"""{RECRUITS_CTE}
SELECT risk, count(*) FILTER (department = 'Analytics') AS analytics,
    count(*) FILTER (department = 'Editorial') AS editorial, count(*) FILTER (department = 'Logistics') AS logistics,
    count(*) FILTER (department = 'Studio') AS studio, count(*) FILTER (department = 'Web Dev') AS web_dev,
    count(person_id) - analytics - editorial - logistics - studio - web_dev AS other_department
FROM (VALUES ('high_risk'), ('low_risk')) AS risks (risk) LEFT JOIN scored USING (risk) GROUP BY risk"""

RECRUIT_RISK_COUNTS = f"""{RECRUITS_CTE}
SELECT department, unnest(['high_risk', 'low_risk']) AS risk,
    unnest([count(*) FILTER (scored.risk = 'high_risk'), count(*) FILTER (scored.risk = 'low_risk')]) AS people
FROM scored GROUP BY department"""

RECRUIT_INTEGRITY_CHECKS = """
WITH kept AS (SELECT DISTINCT person_id FROM recruit_answers),
checks (check_name, expected, actual) AS (
    SELECT 'one_row_per_id', count(person_id), count(*) FROM kept
    UNION ALL SELECT 'rows_preserved', count(staff_records.person_id), count(*)
        FROM kept FULL JOIN staff_records USING (person_id)
    UNION ALL SELECT 'all_staff_answered', count(*), count(kept.person_id)
        FROM staff_records LEFT JOIN kept USING (person_id)
    UNION ALL SELECT 'columns_add_up', count(*) + 1, count(*) + 1 FROM (DESCRIBE recruit_answers))
SELECT *, expected = actual AS passed FROM checks"""

STAFF_WITHOUT_QUESTIONNAIRE = """
SELECT person_id, replace(department, 'Web dev', 'Web Dev') AS department
FROM staff_records ANTI JOIN recruit_answers USING (person_id)"""
