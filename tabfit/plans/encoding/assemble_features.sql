-- Each complete row as its category indexes followed by its measurements.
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
),
slots AS (
    SELECT row_no, substr(column_name, 4)::INT AS place, idx::DOUBLE AS value
    FROM cells LEFT JOIN vocabulary USING (column_name, code)
    WHERE column_name NOT IN ('cat109', 'cat110', 'cat112', 'cat113', 'cat116')
    UNION ALL
    SELECT row_no, 116 + substr(column_name, 5)::INT, value
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^cont')))
)
SELECT origin, id, loss AS label, list(value ORDER BY place) AS features
FROM claims JOIN slots USING (row_no)
WHERE origin = 'test' OR isfinite(loss)
GROUP BY row_no, origin, id, loss
HAVING bool_and(coalesce(isfinite(value), false))
