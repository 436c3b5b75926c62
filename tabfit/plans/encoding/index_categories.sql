-- Each row's categories as frequency indexes.
WITH claims AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test)
),
vocabulary AS (
    SELECT column_name, code, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) - 1)::INT AS idx
    FROM claims UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
),
cells AS (
    SELECT row_no, origin, id, column_name, code
    FROM claims UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
)
SELECT origin, id, list(idx ORDER BY substr(column_name, 4)::INT) AS cat_indexes
FROM cells LEFT JOIN vocabulary USING (column_name, code)
GROUP BY row_no, origin, id
