-- The distance between the two tables' distributions of each attribute.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
counts AS (
    SELECT column_name, NULL AS value, count(*) FILTER (origin = 'train') AS a, count(*) FILTER (origin = 'test') AS b
    FROM claims UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat'))) GROUP BY column_name, code
    UNION ALL
    SELECT column_name, value, count(*) FILTER (origin = 'train' AND isfinite(value)),
           count(*) FILTER (origin = 'test' AND isfinite(value))
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^cont'))) GROUP BY column_name, value
),
gaps AS (
    SELECT column_name, a, b,
           abs(if(column_name LIKE 'cat%', a, sum(a) OVER below) / nullif(sum(a) OVER whole, 0)
             - if(column_name LIKE 'cat%', b, sum(b) OVER below) / nullif(sum(b) OVER whole, 0)) AS gap
    FROM counts WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, coalesce(sum(a), 0)::BIGINT AS n_train, coalesce(sum(b), 0)::BIGINT AS n_test,
       if(column_name LIKE 'cat%', sum(gap) / 2, max(gap)) AS distance
FROM (DESCRIBE claims_test) LEFT JOIN gaps USING (column_name) WHERE column_name != 'id' GROUP BY column_name
