-- Each code with its count and frequency index.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
vocabulary AS (
    SELECT column_name, code, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) - 1)::INT AS idx
    FROM claims UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
)
SELECT * FROM vocabulary
