-- Gaps, distinct values, ranges and the commonest code per table and column.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
codes AS (
    SELECT origin, column_name, code, count(*) AS n
    FROM claims UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY ALL
),
numbers AS (
    SELECT origin, column_name, value, CASE WHEN isfinite(value) THEN value + 0 END AS finite
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^cont|^loss')))
    WHERE origin = 'train' OR column_name != 'loss'
),
wanted AS (
    SELECT 'train' AS origin, column_name FROM (DESCRIBE claims_train)
    UNION ALL SELECT 'test', column_name FROM (DESCRIBE claims_test)
)
SELECT origin, column_name, count(numbers.origin) AS n_rows, n_rows - count(value) AS n_null,
       count(value) - count(finite) AS n_nonfinite, count(DISTINCT finite) AS n_distinct,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS std_value,
       NULL::VARCHAR AS top_code, NULL::BIGINT AS top_rows
FROM wanted LEFT JOIN numbers USING (origin, column_name)
WHERE regexp_matches(column_name, '^cont|^loss') GROUP BY origin, column_name
UNION ALL
SELECT origin, column_name, coalesce(sum(n), 0)::BIGINT, coalesce(max(n) FILTER (code IS NULL), 0), 0, count(code),
       NULL, NULL, NULL, NULL,
       first(code ORDER BY n DESC, code) FILTER (code IS NOT NULL), max(n) FILTER (code IS NOT NULL)
FROM wanted LEFT JOIN codes USING (origin, column_name)
WHERE column_name LIKE 'cat%' GROUP BY origin, column_name
